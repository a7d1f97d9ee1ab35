"""DuckDB reference SQL that computes the expected streaming results in batch over full tables."""

from tillworth.plans.maintenance_sql import EXPORT_RECORDS
from tillworth.plans.scoring_sql import ALL_SCORES

INGESTED_RECORDS = f"""
SELECT * EXCLUDE (raw_text, status) FROM ({EXPORT_RECORDS}) WHERE status = 'accepted'
"""

MONTHLY_AND_LATE_SALES = """
SELECT last_day(ts) AS month_end, count(*) AS line_count,
       coalesce(sum(value), 0)::DOUBLE AS sales_value, count(*) FILTER (late) AS late_lines,
       coalesce(sum(value) FILTER (late), 0)::DOUBLE AS late_sales
FROM (SELECT ts, sales_value AS value, loaded_at > ts + INTERVAL 24 HOUR AS late FROM basket_lines)
WHERE ts IS NOT NULL GROUP BY ALL
"""

TRAILING_ACTIVITY = """
WITH items AS (
    SELECT DISTINCT household_key, ts, sales_value FROM basket_lines
    WHERE household_key IS NOT NULL AND ts IS NOT NULL
), ahead AS (SELECT *, unnest(generate_series(1, 28))::INT AS days_ahead FROM items)
SELECT household_key, ts::DATE + days_ahead AS window_end,
       count(DISTINCT ts) AS transactions_last_month,
       count(DISTINCT ts) FILTER (days_ahead <= 14) AS transactions_last_2weeks,
       coalesce(sum(sales_value) FILTER (days_ahead <= 14), 0)::DOUBLE AS sales_value_last_2weeks
FROM ahead WHERE (window_end - DATE '1970-01-01') % 14 = 0 GROUP BY ALL
"""

FORECAST_VS_ACTUAL_SALES = f"""
SELECT (10 * (spend_rank - 1) // everyone + 1)::INT AS decile, count(*) AS household_count,
       sum(predicted_spend) AS predicted_revenue, sum(sales_90_flag)::BIGINT AS buyers,
       fsum(sales_90_value) AS actual_revenue
FROM ({ALL_SCORES}) GROUP BY ALL
"""

LAPSE_ALERTS = """
SELECT household_key, ts AS last_purchase_at, ts + INTERVAL 90 DAY AS lapsed_at,
       lead(ts) OVER (PARTITION BY household_key ORDER BY ts) AS returned_at
FROM (SELECT DISTINCT household_key, ts FROM basket_lines)
WHERE household_key IS NOT NULL AND ts IS NOT NULL
QUALIFY coalesce(returned_at, (SELECT max(ts) FROM basket_lines)) > lapsed_at
"""
