"""DuckDB reference SQL for the feature queries."""

LAST_TS = "(SELECT max(ts) FROM basket_lines)"
_CUTOFF = f"({LAST_TS} - INTERVAL 90 DAY)"


def build_training_table_sql(cutoff: str) -> str:
    """Build the query for features and targets as of ``cutoff``, a SQL timestamp expression."""
    return f"""
    WITH history AS (SELECT * FROM basket_lines WHERE ts < {cutoff}),
    features AS (
        SELECT household_key, -date_sub('day', max(ts), (SELECT max(ts) FROM history)) AS recency,
               count(*) AS frequency, coalesce(sum(sales_value), 0)::DOUBLE AS sales_value_sum,
               coalesce(sum(sales_value)::DOUBLE / count(sales_value), 0) AS sales_value_mean,
               count(DISTINCT ts) FILTER (ts >= {cutoff} - INTERVAL 28 DAY)
                   AS transactions_last_month,
               count(DISTINCT ts) FILTER (ts >= {cutoff} - INTERVAL 14 DAY)
                   AS transactions_last_2weeks
        FROM history WHERE household_key IS NOT NULL GROUP BY household_key
    ), recent AS (
        SELECT household_key, sum(sales_value) AS recent_sales
        FROM (SELECT DISTINCT household_key, ts, sales_value FROM history)
        WHERE ts >= {cutoff} - INTERVAL 14 DAY GROUP BY ALL
    ), targets AS (
        SELECT household_key, sum(sales_value) AS later_sales, 1 AS came
        FROM basket_lines WHERE ts BETWEEN {cutoff} AND {cutoff} + INTERVAL 90 DAY GROUP BY 1
    )
    SELECT features.*, coalesce(recent_sales, 0)::DOUBLE AS sales_value_last_2weeks,
           coalesce(later_sales, 0)::DOUBLE AS sales_90_value, coalesce(came, 0) AS sales_90_flag
    FROM features LEFT JOIN recent USING (household_key) LEFT JOIN targets USING (household_key)
    """


TRAINING_TABLE = build_training_table_sql(_CUTOFF)

TEMPORAL_CUTOFFS = """
SELECT max(ts) AS max_date, max_date - INTERVAL 90 DAY AS cutoff,
       cutoff - INTERVAL 28 DAY AS cutoff_28d, cutoff - INTERVAL 14 DAY AS cutoff_14d
FROM basket_lines
"""

TEMPORAL_SPLIT = f"""
SELECT if(ts < {_CUTOFF}, 'calibration', 'holdout') AS split_name, {_CUTOFF} AS cutoff,
       household_key, basket_id, ts, commodity_desc, sales_value
FROM basket_lines
WHERE ts < {_CUTOFF}
   OR ts >= {_CUTOFF}
      AND household_key IN (SELECT household_key FROM basket_lines WHERE ts < {_CUTOFF})
"""

RECENT_ACTIVITY_FEATURES = f"""
WITH lookbacks AS (SELECT *, unnest([14, 28]) AS lookback_days FROM basket_lines),
recent AS (
    SELECT *, row_number() OVER (PARTITION BY household_key, lookback_days, ts, sales_value) AS copy
    FROM lookbacks
    WHERE household_key IS NOT NULL AND ts >= {_CUTOFF} - to_days(lookback_days) AND ts < {_CUTOFF}
)
SELECT household_key, lookback_days, count(DISTINCT ts) AS transaction_count,
       coalesce(sum(sales_value) FILTER (copy = 1), 0)::DOUBLE AS distinct_sales,
       coalesce(sum(sales_value), 0)::DOUBLE AS full_sales
FROM recent GROUP BY ALL
"""

RECENCY_FEATURES = f"SELECT household_key, recency FROM ({TRAINING_TABLE})"

FREQUENCY_FEATURES = f"SELECT household_key, frequency FROM ({TRAINING_TABLE})"

MONETARY_FEATURES = f"""
SELECT household_key, sales_value_sum, sales_value_mean FROM ({TRAINING_TABLE})
"""

TRANSACTIONS_LAST_MONTH = f"""
SELECT household_key, transactions_last_month FROM ({TRAINING_TABLE})
WHERE transactions_last_month > 0
"""

TRANSACTIONS_LAST_2WEEKS = f"""
SELECT household_key, transactions_last_2weeks FROM ({TRAINING_TABLE})
WHERE transactions_last_2weeks > 0
"""

SALES_LAST_2WEEKS = f"""
SELECT household_key, sales_value_last_2weeks FROM ({TRAINING_TABLE})
WHERE transactions_last_2weeks > 0
"""

COMBINED_FEATURES = f"""
SELECT * EXCLUDE (sales_90_value, sales_90_flag) REPLACE (
    nullif(transactions_last_month, 0) AS transactions_last_month,
    nullif(transactions_last_2weeks, 0) AS transactions_last_2weeks,
    if(transactions_last_2weeks > 0, sales_value_last_2weeks, NULL) AS sales_value_last_2weeks
)
FROM ({TRAINING_TABLE})
"""

HOLDOUT_TARGETS = f"""
SELECT household_key, sales_90_value, sales_90_flag FROM ({TRAINING_TABLE}) WHERE sales_90_flag = 1
"""
