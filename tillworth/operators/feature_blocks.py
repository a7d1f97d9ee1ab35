"""Individual feature blocks for assembling a training table with custom columns.

Each block is a DataFrame keyed by ``household_key`` that omits households with no matching lines.
For the standard columns, ``features.build_training_table`` returns the same rows in one step.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, count_distinct, lit

from tillworth.functions.dates import timestamp_ntz_literal, full_days_between
from tillworth.functions.money import safe_mean, total
from tillworth.operators.features import (
    FEATURES,
    PURCHASE_TARGET,
    SPEND_TARGET,
    build_training_snapshots,
)
from tillworth.operators.lines import filter_not_null, get_max_timestamp
from tillworth.operators.periods import (
    TWO_WEEK_LOOKBACK_DAYS,
    MONTH_LOOKBACK_DAYS,
    lookback_window,
)


def recency_features(calibration: DataFrame) -> DataFrame:
    """Compute whole days from the latest line overall to each household's latest (always <= 0)."""
    max_ts = timestamp_ntz_literal(get_max_timestamp(calibration))
    return _aggregate_by_household(
        calibration, recency=full_days_between(max_ts, F.max("ts"))
    )


def frequency_features(calibration: DataFrame) -> DataFrame:
    """Count the lines per household."""
    return _aggregate_by_household(calibration, frequency=count("ts"))


def monetary_features(calibration: DataFrame) -> DataFrame:
    """Compute the sum and mean of non-null sales values per household."""
    return _aggregate_by_household(
        calibration,
        sales_value_sum=total("sales_value"),
        sales_value_mean=safe_mean(F.sum("sales_value"), count("sales_value")),
    )


def count_recent_transactions(
    lines: DataFrame, cutoff: datetime | None, lookback_days: int, output_col: str
) -> DataFrame:
    """Count distinct purchase timestamps in the lookback window, as column ``output_col``."""
    recent_lines = lookback_window(lines, cutoff, lookback_days)
    return _aggregate_by_household(recent_lines, **{output_col: count_distinct("ts")})


def transactions_last_month(lines: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Count distinct purchase timestamps in the 28 days before the cutoff."""
    return count_recent_transactions(
        lines, cutoff, MONTH_LOOKBACK_DAYS, "transactions_last_month"
    )


def transactions_last_2weeks(lines: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Count distinct purchase timestamps in the 14 days before the cutoff."""
    return count_recent_transactions(
        lines, cutoff, TWO_WEEK_LOOKBACK_DAYS, "transactions_last_2weeks"
    )


def sales_last_2weeks(
    lines: DataFrame, cutoff: datetime | None, dedupe: bool = True
) -> DataFrame:
    """Sum sales in the 14 days before the cutoff, optionally deduplicated by timestamp and value."""
    recent_lines = lookback_window(lines, cutoff, TWO_WEEK_LOOKBACK_DAYS)
    if dedupe:
        recent_lines = recent_lines.select(
            "household_key", "ts", "sales_value"
        ).distinct()
    return _aggregate_by_household(
        recent_lines, sales_value_last_2weeks=total("sales_value")
    )


def build_standard_feature_blocks(
    lines: DataFrame, cutoff: datetime | None
) -> list[DataFrame]:
    """Build the seven standard features in one scan, returning one block per time window."""
    features = build_training_snapshots(lines, [cutoff], horizon_days=0)
    *rfm_cols, visits_28d_col, visits_14d_col, sales_14d_col = FEATURES
    return [
        features.select("household_key", *rfm_cols),
        features.where(col(visits_28d_col) > 0).select("household_key", visits_28d_col),
        features.where(col(visits_14d_col) > 0).select(
            "household_key", visits_14d_col, sales_14d_col
        ),
    ]


def holdout_targets(holdout: DataFrame) -> DataFrame:
    """Return total spend and a purchase flag of 1 for each household in the holdout period."""
    targets = {SPEND_TARGET: total("sales_value"), PURCHASE_TARGET: lit(1)}
    return _aggregate_by_household(holdout, **targets)


def combine_features(*blocks: DataFrame) -> DataFrame:
    """Merge feature blocks on ``household_key``, keeping households that appear in any block.

    Equivalent to a multi-way full outer join, implemented as one aggregation over their union.
    """
    feature_names = [
        name for block in blocks for name in block.columns if name != "household_key"
    ]
    if len(set(feature_names)) < len(feature_names):
        raise ValueError(
            f"two blocks have a column of the same name among {feature_names}"
        )
    unioned = reduce(
        lambda acc, block: acc.unionByName(block, allowMissingColumns=True), blocks
    )
    agg_exprs = [
        any_value(name, ignoreNulls=True).alias(name) for name in feature_names
    ]
    return unioned.groupBy("household_key").agg(*agg_exprs)


def attach_targets(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Left join the targets and fill nulls with 0, so inactive households get zero targets."""
    return features.join(targets, "household_key", "left").fillna(0)


def _aggregate_by_household(lines: DataFrame, **aggs: Column) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    return (
        filter_not_null(lines, "household_key").groupBy("household_key").agg(*agg_exprs)
    )
