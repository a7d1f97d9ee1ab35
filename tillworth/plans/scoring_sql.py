"""DuckDB reference SQL for queries on the supplied ensembles, traversing each tree node by node."""

from tillworth.operators.features import FEATURES
from tillworth.plans.features_sql import TRAINING_TABLE

_FEATURE_NAMES = str(list(FEATURES))
_FEATURE_VALUES = f"[{', '.join(FEATURES)}]::DOUBLE[]"
_TREE_NODES = """
SELECT tree_id, model_name, generate_subscripts(nodes, 1) - 1 AS place,
       unnest(nodes, recursive := true)
FROM model_trees
"""


def build_scores_sql(features_sql: str) -> str:
    return f"""
    WITH RECURSIVE subjects AS ({features_sql}),
    tree_nodes AS ({_TREE_NODES}),
    walk AS (
        SELECT household_key, {_FEATURE_VALUES} AS inputs, 0 AS place,
               unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id
        FROM subjects
        UNION ALL
        SELECT household_key, inputs,
               if(inputs[list_position({_FEATURE_NAMES}, feature)] < threshold,
                  left_child, right_child),
               tree_id
        FROM walk JOIN tree_nodes USING (tree_id, place) WHERE feature IS NOT NULL
    ), sums AS (
        SELECT household_key, sum(leaf_value) FILTER (model_name = 'spend') AS spend,
               sum(leaf_value) FILTER (model_name = 'purchase') AS purchase
        FROM walk JOIN tree_nodes USING (tree_id, place) GROUP BY ALL
    )
    SELECT subjects.*, coalesce(spend, 0) AS predicted_spend, coalesce(purchase, 0) AS log_odds,
           1 / (1 + exp(-log_odds)) AS purchase_probability, (log_odds > 0)::INT AS predicted_flag,
           row_number() OVER (ORDER BY predicted_spend DESC, household_key) AS spend_rank,
           row_number() OVER (ORDER BY log_odds DESC, household_key) AS purchase_rank,
           count(*) OVER () AS everyone
    FROM subjects LEFT JOIN sums USING (household_key)
    """


ALL_SCORES = build_scores_sql(TRAINING_TABLE)
_SCORES_BY_COHORT = f"""
SELECT *, unnest([strftime(first_ts, '%Y-%m'), 'all']) AS cohort
FROM ({ALL_SCORES})
JOIN (SELECT household_key, min(ts) AS first_ts FROM basket_lines GROUP BY 1) USING (household_key)
"""

HOUSEHOLD_SCORES = f"""
SELECT household_key, sales_90_value, sales_90_flag, predicted_spend, purchase_probability,
       predicted_flag, spend_rank, purchase_rank
FROM ({ALL_SCORES})
"""

# Feature coalitions are encoded as bitmasks. A leaf contributes 0 to a coalition's value if a split
# on a coalition feature routes away from it. Otherwise it contributes its value times the cover
# fractions of the splits along its path on features outside the coalition.
SHAPLEY_ATTRIBUTIONS = f"""
WITH RECURSIVE tree_nodes AS ({_TREE_NODES}),
edges AS (
    SELECT *, unnest([left_child, right_child]) AS child,
           list_position({_FEATURE_NAMES}, feature) AS player
    FROM tree_nodes WHERE feature IS NOT NULL
), climb AS (
    SELECT tree_id, place AS leaf, place FROM tree_nodes WHERE feature IS NULL
    UNION ALL
    SELECT tree_id, leaf, edges.place FROM climb JOIN edges USING (tree_id)
    WHERE child = climb.place
), steps AS (
    SELECT tree_id, leaf, player, edges.threshold, child = edges.left_child AS goes_left,
           below.cover / edges.cover AS share
    FROM climb JOIN tree_nodes AS below USING (tree_id, place) JOIN edges USING (tree_id)
    WHERE child = climb.place
), subjects AS (SELECT household_key, {_FEATURE_VALUES} AS inputs FROM ({TRAINING_TABLE})),
patterns AS (
    SELECT household_key, tree_id, leaf,
           bit_or(((inputs[player] < threshold) <> goes_left)::INT << (player - 1)) AS elsewhere
    FROM (SELECT *, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id FROM subjects)
    JOIN steps USING (tree_id) GROUP BY ALL
), shares AS (
    SELECT tree_id, leaf, known, product(if(known >> (player - 1) & 1 = 1, 1, share)) AS share
    FROM (SELECT *, unnest(range(128)) AS known FROM steps) GROUP BY ALL
), worths AS (
    SELECT *, if(known & elsewhere = 0, share, 0) AS worth, bit_count(known)::INT AS size,
           unnest(generate_series(1, 7)) AS player
    FROM (SELECT DISTINCT tree_id, leaf, elsewhere FROM patterns) JOIN shares USING (tree_id, leaf)
), parts AS (
    SELECT tree_id, leaf, elsewhere, player,
           sum(worth * if(known >> (player - 1) & 1 = 1, gamma(size) * gamma(8 - size),
                          -gamma(size + 1) * gamma(7 - size))) / gamma(8) AS part
    FROM worths WHERE (tree_id, leaf, player) IN (SELECT (tree_id, leaf, player) FROM steps)
    GROUP BY ALL
), totals AS (
    SELECT model_name, household_key, player, sum(part * leaf_value) AS attribution
    FROM patterns JOIN parts USING (tree_id, leaf, elsewhere)
    JOIN (SELECT *, place AS leaf FROM tree_nodes) USING (tree_id, leaf) GROUP BY ALL
), models AS (
    SELECT model_name,
           sum(list_sum([n.leaf_value * n.cover FOR n IN nodes]) / nodes[1].cover) AS base_value
    FROM model_trees GROUP BY ALL
), wanted AS (
    SELECT *, unnest(generate_series(1, 7)) AS player
    FROM (SELECT *, unnest((SELECT list(model_name) FROM models)) AS model_name FROM subjects)
)
SELECT model_name, household_key, {_FEATURE_NAMES}[player] AS feature,
       inputs[player] AS feature_value, base_value, coalesce(attribution, 0) AS attribution
FROM wanted JOIN models USING (model_name)
LEFT JOIN totals USING (model_name, household_key, player)
"""

FEATURE_IMPORTANCE = f"""
SELECT model_name, feature, avg(abs(attribution)) AS mean_abs_attribution,
       (row_number() OVER (PARTITION BY model_name ORDER BY mean_abs_attribution DESC, feature))
           ::INT AS importance_rank,
       CASE WHEN least(max(feature_value) - min(feature_value), max(attribution) - min(attribution))
                 >= 1e-9 THEN corr(feature_value, attribution) END AS direction
FROM ({SHAPLEY_ATTRIBUTIONS}) GROUP BY model_name, feature
"""

REGRESSION_METRICS = f"""
WITH outcomes AS (
    SELECT cohort, sales_90_value AS y, predicted_spend AS f FROM ({_SCORES_BY_COHORT})
)
SELECT cohort, count(*) AS household_count, avg(abs(y - f)) AS mae, avg((y - f) ^ 2) AS mse,
       sqrt(mse) AS rmse, CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) END AS r2,
       sqrt(avg((ln(1 + abs(y)) - ln(1 + abs(f))) ^ 2)) AS rmsle,
       avg(abs(y - f) / abs(y)) FILTER (y <> 0) AS mape
FROM outcomes GROUP BY cohort
"""

CLASSIFICATION_METRICS = f"""
WITH ranked AS (
    SELECT cohort, sales_90_flag AS y, predicted_flag AS f,
           rank() OVER (PARTITION BY cohort ORDER BY log_odds)
               + (count(*) OVER (PARTITION BY cohort, log_odds) - 1) / 2 AS mean_rank
    FROM ({_SCORES_BY_COHORT})
), counts AS (
    SELECT cohort, count(*) AS household_count, sum(y * mean_rank) AS buyer_ranks,
           sum(y * f)::DOUBLE AS tp, sum((1 - y) * f)::DOUBLE AS fp,
           sum((1 - y) * (1 - f))::DOUBLE AS tn, sum(y * (1 - f))::DOUBLE AS fn
    FROM ranked GROUP BY ALL
)
SELECT cohort, household_count, (tp + tn) / household_count AS accuracy,
       (buyer_ranks - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS auc,
       tp / nullif(tp + fn, 0) AS recall, tp / nullif(tp + fp, 0) AS precision_score,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       2 * (tp * tn - fp * fn) / nullif((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn), 0) AS kappa,
       (tp * tn - fp * fn) / nullif(sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc
FROM counts
"""

PURCHASE_GAINS = f"""
WITH deciles AS (
    SELECT (10 * (purchase_rank - 1) // everyone + 1)::INT AS decile, count(*) AS household_count,
           sum(sales_90_flag)::BIGINT AS buyers, avg(purchase_probability) AS mean_probability
    FROM ({ALL_SCORES}) GROUP BY ALL
)
SELECT *, buyers / household_count AS purchase_rate,
       purchase_rate / (nullif(sum(buyers) OVER (), 0) / sum(household_count) OVER ()) AS lift,
       sum(buyers) OVER (ORDER BY decile) / nullif(sum(buyers) OVER (), 0) AS cumulative_capture
FROM deciles
"""

TOP_CUSTOMERS = f"""
SELECT cohort, place AS spend_rank, household_key, predicted_spend
FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY spend_rank) AS place
    FROM ({_SCORES_BY_COHORT})
) WHERE place <= 20
"""

TOP_CUSTOMER_LINES = f"""
SELECT household_key, basket_id, ts, commodity_desc, sales_value FROM basket_lines
WHERE household_key IN (SELECT household_key FROM ({ALL_SCORES}) WHERE spend_rank <= 20)
"""

TOP_CUSTOMER_CATEGORIES = f"""
WITH totals AS (
    SELECT commodity_desc, count(*) AS line_count, coalesce(sum(sales_value), 0) AS sales
    FROM ({TOP_CUSTOMER_LINES}) WHERE commodity_desc IS NOT NULL GROUP BY ALL
)
SELECT commodity_desc, line_count, sales::DOUBLE AS sales_value,
       row_number() OVER (ORDER BY line_count DESC, commodity_desc) AS count_rank,
       row_number() OVER (ORDER BY sales DESC, commodity_desc) AS sales_rank
FROM totals
"""

CATEGORIES_BY_FREQUENCY = f"""
SELECT commodity_desc, line_count FROM ({TOP_CUSTOMER_CATEGORIES}) ORDER BY count_rank
"""

CATEGORIES_BY_SALES = f"""
SELECT commodity_desc, sales_value FROM ({TOP_CUSTOMER_CATEGORIES}) ORDER BY sales_rank
"""

CATEGORY_LIFT_BY_VALUE = f"""
WITH marked AS (SELECT *, spend_rank <= ceil(everyone / 10) AS is_top FROM ({ALL_SCORES})),
categories AS (
    SELECT commodity_desc, count(*) AS all_lines, count(*) FILTER (is_top) AS top_lines,
           count(DISTINCT household_key) FILTER (is_top) AS top_households
    FROM basket_lines JOIN marked USING (household_key) WHERE commodity_desc IS NOT NULL GROUP BY 1
)
SELECT *,
       top_lines / nullif(sum(top_lines) OVER (), 0) / (all_lines / sum(all_lines) OVER ()) AS lift
FROM categories
"""

REVENUE_UPLIFT = f"""
SELECT count(*) AS household_count, coalesce(sum(predicted_spend), 0) AS predicted_revenue,
       coalesce(fsum(sales_90_value), 0) AS actual_revenue,
       predicted_revenue * 0.10 * 4 AS yearly_uplift
FROM ({ALL_SCORES})
"""
