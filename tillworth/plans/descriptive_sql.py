"""DuckDB reference SQL for the descriptive queries, written for clarity rather than speed."""


def build_customer_summary_sql(source: str) -> str:
    """Build the household summary query over the lines in ``source``, a table name or subquery."""
    return f"""
    WITH baskets AS (
        SELECT household_key, coalesce(sum(sales_value), 0) AS total, max(ts) AS ts
        FROM {source} WHERE household_key IS NOT NULL AND basket_id IS NOT NULL
        GROUP BY household_key, basket_id
    ), starts AS (
        SELECT household_key, strftime(min(ts), '%Y-%m') AS start_month FROM {source} GROUP BY ALL
    )
    SELECT household_key, start_month, date_sub('day', min(ts), max(ts)) AS time_days,
           count(*) AS frequency, sum(total)::DOUBLE AS total_sales,
           sum(total)::DOUBLE / count(*) AS avg_sales
    FROM baskets JOIN starts USING (household_key) GROUP BY ALL
    """


_CLV_EXPRESSIONS = """
    avg(avg_sales) AS average_sales,
    avg(frequency) AS average_purchase_freq,
    avg((frequency <= 5)::INT) AS churn_rate,
    max(time_days) AS max_days,
    0.15 * average_sales * average_purchase_freq / (churn_rate + 0.001) AS clv_churn_method,
    5 * 0.15 * average_sales * average_purchase_freq / (nullif(max_days, 0) / 365)
        AS clv_lifetime_method
"""
CHANNEL_NAME = "coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown')"

TOTAL_SALES = (
    "SELECT coalesce(sum(sales_value), 0)::DOUBLE AS total_sales FROM basket_lines"
)

SALES_RECONCILIATION = """
SELECT count(*) AS line_count,
       coalesce(sum(sales_value), 0)::DOUBLE AS total_sales,
       coalesce(sum(sales_value) FILTER (sales_value < 0), 0)::DOUBLE AS refund_sales,
       coalesce(sum(sales_value) FILTER (ts IS NOT NULL), 0)::DOUBLE AS dated_sales,
       coalesce(sum(sales_value) FILTER (household_key IS NOT NULL AND basket_id IS NOT NULL), 0)
           ::DOUBLE AS basket_sales,
       coalesce(sum(sales_value) FILTER (household_key IS NOT NULL AND ts IS NOT NULL), 0)
           ::DOUBLE AS rfm_sales
FROM basket_lines
"""

MONTH_ENDS = """
SELECT last_day(unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH)))
    AS month_end
"""

MONTHLY_SALES = f"""
SELECT month_end, coalesce(sum(sales_value), 0)::DOUBLE AS sales_value
FROM ({MONTH_ENDS} FROM basket_lines) LEFT JOIN basket_lines ON last_day(ts) = month_end
GROUP BY ALL
"""

WEEKLY_CATEGORY_SALES = """
WITH lines AS (
    SELECT commodity_desc, date_trunc('week', ts)::DATE + 6 AS week_end, ts, sales_value
    FROM basket_lines WHERE ts IS NOT NULL AND commodity_desc IS NOT NULL
), weeks AS (
    SELECT commodity_desc,
           unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM lines GROUP BY commodity_desc
)
SELECT commodity_desc, week_end, count(ts) AS line_count,
       coalesce(sum(sales_value), 0)::DOUBLE AS sales_value
FROM weeks LEFT JOIN lines USING (commodity_desc, week_end) GROUP BY ALL
"""

BASKET_TOTALS = """
SELECT household_key, basket_id, coalesce(sum(sales_value), 0)::DOUBLE AS total_sales_basket,
       max(ts) AS ts
FROM basket_lines WHERE household_key IS NOT NULL AND basket_id IS NOT NULL GROUP BY ALL
"""

CUSTOMER_SUMMARY = build_customer_summary_sql("basket_lines")

LINES_WITH_COHORT = """
SELECT household_key, basket_id, ts, commodity_desc, sales_value,
       CASE WHEN household_key IS NOT NULL
            THEN strftime(min(ts) OVER (PARTITION BY household_key), '%Y-%m') END AS start_month
FROM basket_lines
"""

POPULATION_CLV = (
    f"SELECT count(*) AS household_count, {_CLV_EXPRESSIONS} FROM ({CUSTOMER_SUMMARY})"
)

COHORT_CLV = f"""
SELECT start_month, count(*) AS cohort_size, {_CLV_EXPRESSIONS}
FROM ({CUSTOMER_SUMMARY}) WHERE start_month IS NOT NULL GROUP BY start_month
"""

COHORT_CLV_FROM_ORDERS = f"""
WITH order_lines AS (
    SELECT o_custkey AS household_key, o_orderkey AS basket_id, o_orderdate AS ts,
           try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2)) AS sales_value
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
)
SELECT start_month, count(*) AS cohort_size, {_CLV_EXPRESSIONS}
FROM ({build_customer_summary_sql("order_lines")}) WHERE start_month IS NOT NULL GROUP BY start_month
"""

CLV_SENSITIVITY = f"""
WITH thresholds AS (SELECT *, unnest([2, 5, 10]) AS churn_threshold FROM ({CUSTOMER_SUMMARY})),
     margins AS (SELECT *, unnest([10, 15, 20]) AS margin_percent FROM thresholds),
     scenarios AS (SELECT *, unnest([3, 5, 7]) AS lifetime_years FROM margins)
SELECT start_month, churn_threshold, margin_percent, lifetime_years,
       avg((frequency <= churn_threshold)::INT) AS churn_rate,
       avg(avg_sales) * avg(frequency) * margin_percent / 100 / (churn_rate + 0.001)
           AS clv_churn_method,
       lifetime_years * avg(avg_sales) * avg(frequency) * margin_percent / 100
           / (nullif(max(time_days), 0) / 365) AS clv_lifetime_method
FROM scenarios WHERE start_month IS NOT NULL
GROUP BY start_month, churn_threshold, margin_percent, lifetime_years
"""

CLV_MONTH_END_HISTORY = f"""
WITH lines AS (
    SELECT * FROM basket_lines
    WHERE household_key IS NOT NULL AND basket_id IS NOT NULL AND ts IS NOT NULL
), baskets AS (
    SELECT month_end, household_key, coalesce(sum(sales_value), 0) AS total, max(ts) AS ts
    FROM ({MONTH_ENDS} FROM lines) JOIN lines ON ts::DATE <= month_end
    GROUP BY month_end, household_key, basket_id
), customers AS (
    SELECT month_end, count(*) AS frequency, sum(total)::DOUBLE / count(*) AS avg_sales,
           date_sub('day', min(ts), max(ts)) AS time_days
    FROM baskets GROUP BY month_end, household_key
)
SELECT month_end, count(*) AS household_count, {_CLV_EXPRESSIONS} FROM customers GROUP BY month_end
"""

COHORT_VALUE_CURVE = """
WITH lines AS (
    SELECT household_key, sales_value, min(ts) OVER (PARTITION BY household_key) AS first_ts,
           strftime(first_ts, '%Y-%m') AS start_month,
           date_diff('month', first_ts, ts) AS months_since,
           date_diff('month', first_ts, max(ts) OVER ()) AS months_observed
    FROM basket_lines WHERE household_key IS NOT NULL AND ts IS NOT NULL
), months AS (
    SELECT start_month, count(DISTINCT household_key) AS cohort_size,
           unnest(generate_series(0, max(months_observed))) AS months_since
    FROM lines GROUP BY start_month
), activity AS (
    SELECT start_month, months_since, cohort_size,
           count(DISTINCT household_key) AS active_households,
           coalesce(sum(sales_value), 0) AS sales
    FROM months LEFT JOIN lines USING (start_month, months_since) GROUP BY ALL
)
SELECT start_month, months_since::INT AS months_since, cohort_size, active_households,
       active_households / cohort_size AS retention, sales::DOUBLE AS sales_value,
       0.15 * (sum(sales) OVER (PARTITION BY start_month ORDER BY months_since))::DOUBLE
           / cohort_size AS profit_per_household
FROM activity
"""

CHANNEL_CLV_NET_OF_COST = f"""
SELECT {CHANNEL_NAME} AS channel, count(*) AS household_count, {_CLV_EXPRESSIONS},
       avg(acquisition_cost) AS average_cost,
       clv_churn_method - average_cost AS net_churn_method,
       clv_lifetime_method - average_cost AS net_lifetime_method
FROM ({CUSTOMER_SUMMARY}) LEFT JOIN households USING (household_key) GROUP BY 1
"""

CHANNEL_PAYBACK = f"""
WITH running AS (
    SELECT household_key, ts::DATE AS day,
           sum(coalesce(sales_value, 0)) OVER (PARTITION BY household_key ORDER BY day) AS sales
    FROM basket_lines WHERE ts IS NOT NULL
), members AS (
    SELECT household_key, {CHANNEL_NAME} AS channel,
           min(day) FILTER (15 * sales >= 100 * acquisition_cost::DECIMAL(38, 2)) - min(day) AS days
    FROM households LEFT JOIN running USING (household_key)
    WHERE acquisition_cost IS NOT NULL GROUP BY 1, 2
)
SELECT channel, count(*) AS household_count, count(days) AS paid_back,
       count(days) / count(*) AS paid_back_share, median(days::DOUBLE) AS median_payback_days
FROM members GROUP BY ALL
"""

CLV_BY_FIRST_CATEGORY = f"""
WITH entries AS (
    SELECT household_key, commodity_desc AS first_category
    FROM basket_lines WHERE ts IS NOT NULL AND commodity_desc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY household_key ORDER BY ts, sales_value DESC NULLS LAST, commodity_desc) = 1
)
SELECT first_category, count(*) AS cohort_size, {_CLV_EXPRESSIONS}
FROM ({CUSTOMER_SUMMARY}) JOIN entries USING (household_key) GROUP BY first_category
"""

CUSTOMER_VALUE_DECILES = """
WITH totals AS (
    SELECT household_key, coalesce(sum(sales_value), 0) AS sales
    FROM basket_lines WHERE household_key IS NOT NULL AND basket_id IS NOT NULL GROUP BY ALL
)
SELECT household_key, sales::DOUBLE AS total_sales, row_number() OVER best_first AS sales_rank,
       (10 * (sales_rank - 1) // count(*) OVER () + 1)::INT AS decile,
       (sum(sales) OVER best_first)::DOUBLE / nullif(sum(sales) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM totals WINDOW best_first AS (ORDER BY sales DESC, household_key)
"""

RFM_SEGMENTS = """
WITH habits AS (
    SELECT household_key, (SELECT max(ts)::DATE FROM basket_lines) - max(ts)::DATE AS days_silent,
           count(DISTINCT ts::DATE) AS purchase_days, coalesce(sum(sales_value), 0) AS sales,
           count(*) OVER () AS everyone
    FROM basket_lines WHERE household_key IS NOT NULL AND ts IS NOT NULL GROUP BY household_key
)
SELECT household_key, days_silent, purchase_days, sales::DOUBLE AS total_sales,
       (1 + 5 * (rank() OVER (ORDER BY days_silent DESC) - 1) // everyone)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // everyone)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY sales) - 1) // everyone)::INT AS m_score,
       concat(r_score, f_score, m_score) AS segment
FROM habits
"""

HOUSEHOLD_TOP_CATEGORIES = """
WITH totals AS (
    SELECT household_key, commodity_desc, count(*) AS line_count,
           coalesce(sum(sales_value), 0) AS sales
    FROM basket_lines WHERE household_key IS NOT NULL AND commodity_desc IS NOT NULL GROUP BY ALL
)
SELECT household_key, commodity_desc, line_count, sales::DOUBLE AS sales_value,
       row_number() OVER (PARTITION BY household_key ORDER BY line_count DESC, commodity_desc)
           AS count_rank,
       row_number() OVER (PARTITION BY household_key ORDER BY sales DESC, commodity_desc)
           AS sales_rank
FROM totals QUALIFY count_rank <= 3 OR sales_rank <= 3
"""
