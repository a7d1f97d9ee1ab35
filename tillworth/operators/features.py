"""Feature engineering for the ML models: seven purchase features and two targets per household.

Features, from the lines before the cutoff:

- ``recency``: negated whole days from the household's latest line to the latest line overall
- ``frequency``: line count
- ``sales_value_sum`` and ``sales_value_mean``: sum and mean of non-null sales values
- ``transactions_last_month`` and ``transactions_last_2weeks``: number of distinct purchase
  timestamps in the last 28 and 14 days
- ``sales_value_last_2weeks``: sales in the last 14 days, deduplicated by timestamp and value

Targets, from the cutoff to the end of the horizon, both inclusive:

- ``sales_90_value``: total sales
- ``sales_90_flag``: 1 if the household has any line

Missing values default to 0. ``feature_blocks`` provides the same columns individually.
"""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tillworth.functions.dates import (
    days_interval,
    month_label,
    timestamp_ntz_literal,
    full_days_between,
)
from tillworth.functions.money import safe_mean, total
from tillworth.operators.lines import filter_not_null
from tillworth.operators.periods import (
    TWO_WEEK_LOOKBACK_DAYS,
    MONTH_LOOKBACK_DAYS,
    lookback_window,
    scoring_cutoff,
    training_cutoff,
)
from tillworth.scratch import materialize
from tillworth.settings import HORIZON_DAYS

FEATURES = (
    "recency",
    "frequency",
    "sales_value_sum",
    "sales_value_mean",
    "transactions_last_month",
    "transactions_last_2weeks",
    "sales_value_last_2weeks",
)
SPEND_TARGET = "sales_90_value"
PURCHASE_TARGET = "sales_90_flag"
TARGETS = (SPEND_TARGET, PURCHASE_TARGET)


def build_training_table(
    lines: DataFrame, horizon_days: int = HORIZON_DAYS, cutoff: datetime | None = None
) -> DataFrame:
    """Build features and targets at ``cutoff``, by default one horizon before the data ends."""
    return build_training_snapshots(
        lines, [cutoff or training_cutoff(lines, horizon_days)], horizon_days
    )


def build_scoring_features(
    lines: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Build features for scoring, by default as of the midnight after the latest line."""
    cutoffs = [cutoff or scoring_cutoff(lines)]
    return build_training_snapshots(lines, cutoffs, horizon_days=0).drop(*TARGETS)


def build_training_snapshots(
    lines: DataFrame,
    cutoffs: Sequence[datetime | None],
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build features, targets and ``start_month`` per ``cutoff`` and household seen before it.

    Lines are pre-aggregated once regardless of the number of cutoffs, and all columns come from a
    single aggregation with no join. That aggregation is materialized, so the result is cheap to
    reuse.
    """
    cutoff_literals = [timestamp_ntz_literal(cutoff) for cutoff in cutoffs]
    cutoff = col("cutoff")
    is_history = col("ts") < cutoff
    is_visit = isnull("recent_value")
    in_last_month = _in_any_lookback(MONTH_LOOKBACK_DAYS, [cutoff])
    in_last_2weeks = _in_any_lookback(TWO_WEEK_LOOKBACK_DAYS, [cutoff])
    past_sales = total("sales", where=is_history)
    snapshots = materialize(
        _preaggregate_lines(lines, cutoff_literals, horizon_days)
        .select("*", posexplode(array(cutoff_literals)).alias("snapshot", "cutoff"))
        .where(col("ts") <= cutoff + days_interval(horizon_days))
        .groupBy("snapshot", "household_key")
        .agg(
            month_label(F.min("first_ts")).alias("start_month"),
            F.max(when(is_history, col("ts"))).alias("last_ts"),
            total("lines", where=is_history).alias("frequency"),
            past_sales.alias("sales_value_sum"),
            safe_mean(past_sales, total("valued_lines", where=is_history)).alias(
                "sales_value_mean"
            ),
            count_if(in_last_month & is_visit).alias("transactions_last_month"),
            count_if(in_last_2weeks & is_visit).alias("transactions_last_2weeks"),
            total("recent_value", where=in_last_2weeks).alias(
                "sales_value_last_2weeks"
            ),
            total("sales", where=~is_history).alias(SPEND_TARGET),
            (count_if(~is_history) > 0).cast("int").alias(PURCHASE_TARGET),
        )
        .where(col("frequency") > 0)
    )
    # Null household keys are kept until now because they count towards the latest timestamp.
    max_ts_by_snapshot = dict(
        snapshots.groupBy("snapshot").agg(F.max("last_ts")).collect()
    )
    history_end = _snapshot_timestamp(
        [max_ts_by_snapshot.get(i) for i in range(len(cutoffs))]
    )
    return (
        filter_not_null(snapshots, "household_key")
        .withColumn("cutoff", _snapshot_timestamp(cutoffs))
        .withColumn("recency", full_days_between(history_end, col("last_ts")))
        .select("cutoff", "household_key", "start_month", *FEATURES, *TARGETS)
    )


def recent_activity_features(
    lines: DataFrame,
    cutoff: datetime | None,
    lookbacks: Sequence[int] = (TWO_WEEK_LOOKBACK_DAYS, MONTH_LOOKBACK_DAYS),
) -> DataFrame:
    """Compute visits and spend per active household and lookback, with and without deduplication.

    As in the spend feature, ``distinct_sales`` counts different items with the same timestamp and
    price once. The difference from ``full_sales`` is the amount that feature excludes.
    """
    return (
        lookback_window(lines, cutoff, max(lookbacks))
        .groupBy("household_key", "ts", "sales_value")
        .agg(F.sum("sales_value").alias("with_repeats"))
        .withColumn("lookback_days", explode(lit(list(lookbacks))))
        .where(
            col("ts")
            >= timestamp_ntz_literal(cutoff) - days_interval(col("lookback_days"))
        )
        .groupBy("household_key", "lookback_days")
        .agg(
            count_distinct("ts").alias("transaction_count"),
            total("sales_value").alias("distinct_sales"),
            total("with_repeats").alias("full_sales"),
        )
    )


def unpivot_features(**extra_cols: Column | Sequence[Column]) -> Column:
    """Generate one row per feature with its name, value and element from each of ``extra_cols``."""
    return inline(
        array(
            [
                struct(
                    lit(feature).alias("feature"),
                    col(feature).cast("double").alias("feature_value"),
                    *[values[i].alias(name) for name, values in extra_cols.items()],
                )
                for i, feature in enumerate(FEATURES)
            ]
        )
    )


def _preaggregate_lines(
    lines: DataFrame, cutoffs: Sequence[Column], horizon_days: int
) -> DataFrame:
    """Pre-aggregate each household's lines to a grain that preserves all features and targets.

    Cutoffs and horizon ends split time into buckets, so a group's latest timestamp, ``ts``, can
    represent all its lines. Within a lookback window, each timestamp is a separate group. Within a
    two-week lookback, so is each ``recent_value``, alongside one group with a null value that
    represents the visit.
    """
    ts = col("ts")
    horizon = days_interval(horizon_days)
    time_bucket = sum(
        (ts >= cutoff).cast("int") + (ts > cutoff + horizon).cast("int")
        for cutoff in cutoffs
    )
    visit_ts = when(_in_any_lookback(MONTH_LOOKBACK_DAYS, cutoffs), ts)
    recent_value = when(
        _in_any_lookback(TWO_WEEK_LOOKBACK_DAYS, cutoffs), col("sales_value")
    )
    # Emit lines with a recent value twice: once for the totals and once for deduplicated sales.
    counted_flags = when(recent_value.isNull(), lit([True])).otherwise(
        lit([True, False])
    )
    is_counted = col("counted")
    counted_value = when(is_counted, col("sales_value"))
    return (
        lines.where(ts <= array_max(array(cutoffs)) + horizon)
        .withColumn("counted", explode(counted_flags))
        .groupBy(
            "household_key",
            time_bucket.alias("stretch"),
            visit_ts.alias("visit"),
            when(~is_counted, col("sales_value")).alias("recent_value"),
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("ts"),
            count_if(is_counted).alias("lines"),
            count(counted_value).alias("valued_lines"),
            F.sum(counted_value).alias("sales"),
        )
    )


def _in_any_lookback(lookback_days: int, cutoffs: Sequence[Column]) -> Column:
    """Check whether ``ts`` falls within the lookback window of any cutoff."""
    ts = col("ts")
    lookback = days_interval(lookback_days)
    return reduce(
        operator.or_, [(ts >= cutoff - lookback) & (ts < cutoff) for cutoff in cutoffs]
    )


def _snapshot_timestamp(timestamps: Sequence[datetime | None]) -> Column:
    return array([timestamp_ntz_literal(ts) for ts in timestamps])[col("snapshot")]
