"""DuckDB reference SQL for the probabilistic queries, using the formulas as published.

The purchase model has r = 0.243, alpha = 30.898, a = 0.793 and b = 2.426, and the spend model
p = 6.25, q = 3.74 and v = 15.44.
"""


def _build_rfm_sql(lines_table: str, end_date: str) -> str:
    return f"""
    WITH dated AS (
        SELECT household_key, ts::DATE AS day, sales_value,
               min(ts::DATE) OVER (PARTITION BY household_key) AS first_day
        FROM {lines_table} WHERE household_key IS NOT NULL AND ts::DATE <= {end_date}
    )
    SELECT household_key, count(DISTINCT day) - 1 AS frequency, max(day) - min(day) AS recency,
           {end_date} - min(day) AS age_days,
           coalesce(sum(sales_value) FILTER (day > first_day), 0) AS repeat_sales,
           if(frequency = 0, 0, repeat_sales::DOUBLE / frequency) AS monetary_value,
           strftime(min(day), '%Y-%m') AS start_month
    FROM dated GROUP BY household_key
    """


_RFM_COLUMNS = "household_key, frequency, recency, age_days, monetary_value"
_LAST_DATE = "(SELECT max(ts)::DATE FROM basket_lines)"
_HOUSEHOLD_RFM = _build_rfm_sql("basket_lines", _LAST_DATE)
_REPEAT_BUYER_RFM = f"SELECT * FROM ({_HOUSEHOLD_RFM}) WHERE monetary_value > 0"

_RAW_PROBABILITY_ALIVE_EXPR = """
    1 / (1 + 0.793 / (2.426 + frequency - 1)
             * pow((30.898 + age_days) / (30.898 + recency), 0.243 + frequency))
"""
_PROBABILITY_ALIVE_EXPR = f"CASE WHEN frequency = 0 THEN 1 WHEN {_RAW_PROBABILITY_ALIVE_EXPR} < 1e-300 THEN 0 ELSE {_RAW_PROBABILITY_ALIVE_EXPR} END"
_EXPECTED_AVERAGE_SALES_EXPR = (
    "6.25 * (15.44 + frequency * monetary_value) / (6.25 * frequency + 3.74 - 1)"
)


def _build_expected_purchases_sql(rfm_sql: str, horizons_expr: str) -> str:
    """Build SQL for expected purchases per household and horizon.

    Sums the Gaussian hypergeometric series with the factor (1 - z)^(r + x) applied to each term.
    """
    return f"""
    WITH cases AS (SELECT *, unnest({horizons_expr})::INT AS horizon_days FROM ({rfm_sql})),
    series AS (
        SELECT *, horizon_days / (30.898 + age_days + horizon_days) AS z,
               0.243::DOUBLE + frequency AS f_a, 2.426::DOUBLE + frequency AS f_b,
               0.793::DOUBLE + 2.426 + frequency - 1 AS f_c
        FROM cases
    )
    SELECT *, ({_PROBABILITY_ALIVE_EXPR}) * f_c / (0.793 - 1) * (1 - list_sum([
                  exp(lgamma(f_a + n) - lgamma(f_a) + lgamma(f_b + n) - lgamma(f_b)
                      - lgamma(f_c + n) + lgamma(f_c) - lgamma(n + 1) + n * ln(z) + f_a * ln(1 - z))
                  FOR n IN range(3 * horizon_days + 60)
              ])) AS expected_purchases
    FROM series
    """


def _build_monthly_revenue_sql(months: int) -> str:
    return f"""
    SELECT *, horizon_days // 30 AS month,
           ({_EXPECTED_AVERAGE_SALES_EXPR}) * (expected_purchases - lag(expected_purchases, 1, 0)
               OVER (PARTITION BY household_key ORDER BY horizon_days)) AS revenue
    FROM ({_build_expected_purchases_sql(_REPEAT_BUYER_RFM, f"generate_series(30, {30 * months}, 30)")})
    """


RFM_SUMMARY = f"SELECT {_RFM_COLUMNS} FROM ({_HOUSEHOLD_RFM})"

RFM_FROM_EVENTS = f"""
WITH purchases AS (
    SELECT user_id AS household_key, ts, try_cast(value::VARCHAR AS DECIMAL(18, 2)) AS sales_value
    FROM events WHERE event_type = 'purchase'
)
SELECT {_RFM_COLUMNS} FROM ({_build_rfm_sql("purchases", "(SELECT max(ts)::DATE FROM purchases)")})
"""

RFM_CALIBRATION_HOLDOUT = f"""
WITH holdout AS (
    SELECT household_key, count(DISTINCT ts::DATE) AS days, sum(sales_value) AS sales
    FROM basket_lines WHERE ts::DATE > {_LAST_DATE} - 90 GROUP BY ALL
)
SELECT {_RFM_COLUMNS}, coalesce(days, 0) AS holdout_frequency,
       coalesce(sales, 0)::DOUBLE AS holdout_sales
FROM ({_build_rfm_sql("basket_lines", f"({_LAST_DATE} - 90)")}) LEFT JOIN holdout USING (household_key)
"""

POSITIVE_MONETARY = f"SELECT {_RFM_COLUMNS} FROM ({_REPEAT_BUYER_RFM})"

NONPOSITIVE_MONETARY = f"""
SELECT *, CASE WHEN frequency = 0 THEN 'no_repeat' WHEN monetary_value = 0 THEN 'zero_spend'
               ELSE 'net_refund' END AS reason
FROM ({RFM_SUMMARY}) WHERE monetary_value <= 0
"""

FREQUENCY_SPEND_CORRELATION = f"""
WITH buyers AS (SELECT *, (repeat_sales * 100)::HUGEINT // frequency AS cents FROM ({_REPEAT_BUYER_RFM})),
ranked AS (
    SELECT frequency, monetary_value,
           rank() OVER (ORDER BY frequency) + (count(*) OVER (PARTITION BY frequency) - 1) / 2 AS x,
           rank() OVER (ORDER BY cents) + (count(*) OVER (PARTITION BY cents) - 1) / 2 AS y
    FROM buyers
)
SELECT count(*) AS household_count, nullif(corr(frequency, monetary_value), 'NaN') AS pearson,
       nullif(corr(x, y), 'NaN') AS spearman
FROM ranked
"""

RFM_SCORES = (
    f"SELECT *, {_PROBABILITY_ALIVE_EXPR} AS probability_alive FROM ({RFM_SUMMARY})"
)

PROBABILITY_ALIVE = f"SELECT * EXCLUDE (monetary_value) FROM ({RFM_SCORES})"

PROBABILITY_ALIVE_MATRIX = f"""
WITH frequencies AS (
    SELECT unnest(generate_series(0, max(frequency))) AS frequency, max(age_days) AS age_days
    FROM ({_REPEAT_BUYER_RFM})
), grid AS (SELECT *, unnest(generate_series(0, age_days)) AS recency FROM frequencies)
SELECT frequency, recency, {_PROBABILITY_ALIVE_EXPR} AS probability_alive FROM grid
"""

EXPECTED_AVERAGE_SALES = f"""
SELECT household_key, frequency, monetary_value, {_EXPECTED_AVERAGE_SALES_EXPR} AS predicted_avg_sales
FROM ({_REPEAT_BUYER_RFM})
"""

EXPECTED_PURCHASES = f"""
SELECT household_key, horizon_days, expected_purchases
FROM ({_build_expected_purchases_sql(_HOUSEHOLD_RFM, "[30, 60, 90]")})
"""

DISCOUNTED_CLV = f"""
SELECT household_key, any_value({_PROBABILITY_ALIVE_EXPR}) AS probability_alive,
       any_value({_EXPECTED_AVERAGE_SALES_EXPR}) AS predicted_avg_sales,
       sum(revenue / pow(1.01, month)) AS predicted_clv_3mo,
       0.15 * predicted_clv_3mo AS predicted_profit_3mo
FROM ({_build_monthly_revenue_sql(3)}) GROUP BY household_key
"""

CUSTOMER_EQUITY_SCENARIOS = f"""
WITH horizons AS (SELECT *, unnest([3, 6, 12]) AS horizon_months FROM ({_build_monthly_revenue_sql(12)})),
     scenarios AS (SELECT *, unnest([0, 1, 2]) AS discount_percent FROM horizons)
SELECT start_month, horizon_months, discount_percent,
       count(DISTINCT household_key) AS household_count,
       sum(revenue / pow(1 + discount_percent / 100, month)) AS total_clv,
       0.15 * total_clv / household_count AS profit_per_household
FROM scenarios WHERE month <= horizon_months GROUP BY 1, 2, 3
"""

ACTIVE_BASE_HISTORY = f"""
WITH months AS (
    SELECT least(max(ts)::DATE, last_day(
        unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH))
    )) AS as_of_date
    FROM basket_lines
), known AS (
    SELECT as_of_date, count(DISTINCT ts::DATE) - 1 AS frequency,
           max(ts)::DATE - min(ts)::DATE AS recency, as_of_date - min(ts)::DATE AS age_days
    FROM months JOIN basket_lines ON ts::DATE <= as_of_date
    WHERE household_key IS NOT NULL GROUP BY as_of_date, household_key
)
SELECT as_of_date, count(frequency) AS household_count,
       coalesce(sum({_PROBABILITY_ALIVE_EXPR}), 0) AS expected_alive,
       count(*) FILTER ({_PROBABILITY_ALIVE_EXPR} < 0.5) AS likely_lost
FROM months LEFT JOIN known USING (as_of_date) GROUP BY ALL
"""

WIN_BACK_LIST = f"""
WITH categories AS (
    SELECT household_key, commodity_desc, coalesce(sum(sales_value), 0) AS sales
    FROM basket_lines WHERE ts IS NOT NULL GROUP BY ALL
), spending AS (
    SELECT household_key, sum(sales) AS all_sales,
           first(commodity_desc ORDER BY sales DESC, commodity_desc)
               FILTER (commodity_desc IS NOT NULL) AS top_category
    FROM categories GROUP BY ALL
)
SELECT household_key, probability_alive, age_days - recency AS days_silent,
       all_sales::DOUBLE AS total_sales, top_category,
       row_number() OVER (ORDER BY all_sales DESC, household_key) AS win_back_rank
FROM ({RFM_SCORES}) JOIN spending USING (household_key)
WHERE monetary_value > 0 AND probability_alive < 0.5
"""

MODEL_LOG_LIKELIHOOD = f"""
WITH terms AS (
    SELECT household_key, frequency::DOUBLE AS x, monetary_value AS m,
           -(0.243 + x) * ln(30.898 + age_days) AS stayed,
           ln(0.793 / (2.426 + x - 1)) - (0.243 + x) * ln(30.898 + recency) AS went
    FROM ({_HOUSEHOLD_RFM})
)
SELECT household_key,
       lgamma(0.243 + x) - lgamma(0.243) + 0.243 * ln(30.898) + lgamma(2.426 + x) - lgamma(2.426)
           + lgamma(0.793 + 2.426) - lgamma(0.793 + 2.426 + x)
           + if(x = 0, stayed, went + ln(1 + exp(stayed - went))) AS purchase_log_likelihood,
       CASE WHEN m > 0 THEN
           lgamma(6.25 * x + 3.74) - lgamma(6.25 * x) - lgamma(3.74) + 3.74 * ln(15.44)
           + (6.25 * x - 1) * ln(m) + 6.25 * x * ln(x) - (6.25 * x + 3.74) * ln(x * m + 15.44)
       END AS spend_log_likelihood
FROM terms
"""
