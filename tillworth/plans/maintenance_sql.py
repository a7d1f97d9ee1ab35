"""DuckDB reference SQL that computes the expected state of the stored tables from scratch."""

from tillworth.operators.features import FEATURES
from tillworth.plans.descriptive_sql import build_customer_summary_sql
from tillworth.plans.features_sql import LAST_TS, build_training_table_sql
from tillworth.plans.scoring_sql import build_scores_sql

_AS_OF_DATE = f"({LAST_TS}::DATE + 1)"
_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5)
_FIELD_EXPRESSIONS = ", ".join(
    f"regexp_extract(raw_text, '^{_RECORD_PATTERN}$', {group_index})"
    for group_index in range(1, 6)
)

EXPORT_RECORDS = f"""
WITH once AS (SELECT DISTINCT * FROM export_rows),
split AS (
    SELECT *, [{_FIELD_EXPRESSIONS}] AS quoted
    FROM once
), unquoted AS (
    SELECT *, [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN quoted] AS fields
    FROM split
)
SELECT file_name, line_no, raw_text,
       try_cast(fields[1] AS BIGINT) AS household_key, try_cast(fields[2] AS BIGINT) AS basket_id,
       try_cast(fields[3] AS TIMESTAMP) AS ts, fields[4] AS commodity_desc,
       try_cast(fields[5] AS DECIMAL(18, 2)) AS sales_value,
       CASE WHEN coalesce(raw_text, '')
                 IN ('', 'household_key,basket_id,timestamp,commodity_desc,sales_value')
                THEN 'skipped'
            WHEN NOT regexp_full_match(raw_text, '{_RECORD_PATTERN}') THEN 'bad_layout'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}')
              OR NOT regexp_full_match(fields[2], '[0-9]{{1,18}}') THEN 'bad_key'
            WHEN fields[3] IS NOT NULL AND NOT coalesce(year(ts) >= 1 AND fields[3] IN (
                     strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m-%d %H:%M:%S'),
                     strftime(ts, '%Y-%m-%dT%H:%M:%S')), false) THEN 'bad_time'
            WHEN NOT regexp_full_match(fields[5], 'NaN|-?[0-9]{{1,16}}([.][0-9]{{1,2}})?')
                THEN 'bad_value'
            ELSE 'accepted' END AS status
FROM unquoted
"""

INGESTED_LINES = f"""
SELECT file_name, household_key, basket_id, ts, commodity_desc, sales_value
FROM ({EXPORT_RECORDS}) WHERE status = 'accepted'
"""

EXPORT_VALIDATION_REPORT = f"""
WITH files AS (
    SELECT file_name, count(*) - count(DISTINCT line_no) AS repeated_rows
    FROM export_rows GROUP BY ALL
)
SELECT file_name, repeated_rows,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'bad_layout') AS bad_layout,
       count(*) FILTER (status = 'bad_key') AS bad_key,
       count(*) FILTER (status = 'bad_time') AS bad_time,
       count(*) FILTER (status = 'bad_value') AS bad_value,
       count(*) FILTER (status = 'accepted') AS accepted,
       coalesce(sum(sales_value) FILTER (status = 'accepted'), 0)::DOUBLE AS accepted_sales
FROM files JOIN ({EXPORT_RECORDS}) USING (file_name) GROUP BY ALL
"""

MERGED_HISTORY = """
SELECT * FROM basket_lines ANTI JOIN restated_lines USING (household_key, basket_id)
UNION ALL
SELECT * FROM restated_lines WHERE household_key IS NOT NULL AND basket_id IS NOT NULL
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY household_key, basket_id)
"""

REFRESHED_CUSTOMER_SUMMARY = f"""
WITH merged AS ({MERGED_HISTORY})
SELECT *, EXISTS (
    SELECT 1 FROM restated_lines AS restated
    WHERE restated.household_key = summary.household_key AND basket_id IS NOT NULL
) AS restated
FROM ({build_customer_summary_sql("merged")}) AS summary
"""

CURRENT_HOUSEHOLD_SCORES = f"""
SELECT {_AS_OF_DATE} AS as_of_date, household_key, {", ".join(FEATURES)},
       predicted_spend, purchase_probability
FROM ({build_scores_sql(build_training_table_sql(f"{_AS_OF_DATE}::TIMESTAMP"))})
"""

ROLLING_TRAINING_SNAPSHOTS = " UNION ALL ".join(
    f"SELECT {cutoff} AS cutoff, * FROM ({build_training_table_sql(cutoff)})"
    for cutoff in (f"({LAST_TS} - INTERVAL {days} DAY)" for days in (90, 180, 270, 360))
)

LOAD_HISTORY = """
SELECT loaded_at, count(*) AS line_count, coalesce(sum(sales_value), 0)::DOUBLE AS sales_value,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM basket_lines GROUP BY ALL
"""


def _build_drift_values_sql(cutoff: str, is_baseline: bool) -> str:
    return f"""
    SELECT {is_baseline} AS is_baseline, variable_name, value FROM (
        SELECT {", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES if "mean" not in name)},
               coalesce((cents - (cents % valued + valued) % valued) // valued / 100, 0)
                   AS sales_value_mean,
               predicted_spend, log_odds AS purchase_log_odds
        FROM ({build_scores_sql(build_training_table_sql(cutoff))}) JOIN (
            SELECT household_key, (sum(sales_value) * 100)::HUGEINT AS cents,
                   nullif(count(sales_value), 0) AS valued
            FROM basket_lines WHERE ts < {cutoff} GROUP BY 1
        ) USING (household_key)
    ) UNPIVOT (value FOR variable_name IN (COLUMNS(*)))
    """


SCORING_DRIFT = f"""
WITH sides AS MATERIALIZED (
    {_build_drift_values_sql(f"({LAST_TS} - INTERVAL 90 DAY)", True)}
    UNION ALL {_build_drift_values_sql(f"{_AS_OF_DATE}::TIMESTAMP", False)}
), gaps AS (
    SELECT *, abs(count_if(is_baseline) OVER so_far / count_if(is_baseline) OVER everyone
        - count_if(NOT is_baseline) OVER so_far / count_if(NOT is_baseline) OVER everyone) AS gap
    FROM sides WINDOW everyone AS (PARTITION BY variable_name),
                      so_far AS (PARTITION BY variable_name ORDER BY value)
), variables AS (
    SELECT variable_name, count(*) FILTER (is_baseline) AS baseline_count,
           count(*) FILTER (NOT is_baseline) AS current_count,
           avg(value) FILTER (is_baseline) AS baseline_mean,
           avg(value) FILTER (NOT is_baseline) AS current_mean, max(gap) AS ks_distance,
           list(value ORDER BY value) FILTER (is_baseline) AS ascending
    FROM gaps GROUP BY 1 HAVING baseline_count > 0 AND current_count > 0
), edges AS (
    SELECT variable_name, list_distinct(list_select(
        ascending, [(k * baseline_count + 9) // 10 FOR k IN range(1, 10)])) AS edges
    FROM variables
), binned AS (
    SELECT variable_name, is_baseline, len([edge FOR edge IN edges IF edge < value]) AS bin
    FROM sides JOIN edges USING (variable_name)
    UNION ALL SELECT variable_name, NULL, unnest(range(len(edges) + 1)) FROM edges
), shares AS (
    SELECT variable_name, before / sum(before) OVER bins AS b, now / sum(now) OVER bins AS c
    FROM (
        SELECT variable_name, bin, count(*) FILTER (is_baseline) + 0.5 AS before,
               count(*) FILTER (NOT is_baseline) + 0.5 AS now
        FROM binned GROUP BY 1, 2
    ) WINDOW bins AS (PARTITION BY variable_name)
)
SELECT * EXCLUDE (ascending) FROM variables
JOIN (SELECT variable_name, sum((c - b) * ln(c / b)) AS psi FROM shares GROUP BY 1)
USING (variable_name)
"""
