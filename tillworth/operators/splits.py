"""Deterministic household train/test splits, feature scaling and split summaries.

Assignment is based on a hash of the household key and the seed, so splits do not depend on row
order, partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    stddev_pop,
    when,
)

from tillworth.functions.statistics import value_range, deterministic_uniform
from tillworth.operators.features import FEATURES, unpivot_features
from tillworth.operators.ranking import with_rank
from tillworth.settings import SEED, TRAIN_FRACTION


def train_test_split(
    households: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Flag approximately ``train_share`` of the households as ``is_train``, without a shuffle.

    A household's assignment is stable when other households are added or removed.
    """
    return households.withColumn(
        "is_train", deterministic_uniform(seed, "household_key") < train_share
    )


def stratified_split(
    households: DataFrame,
    label_col: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag ``train_share`` of each class as ``is_train``, rounded to the nearest household."""
    train_size = F.round(col("_class_size") * lit(Decimal(str(train_share))))
    return (
        _with_random_rank(households, [label_col], seed)
        .withColumn("is_train", col("_place") <= train_size)
        .drop("_place", "_class_size")
    )


def assign_folds(
    split_df: DataFrame,
    num_folds: int,
    strata_cols: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Assign each stratum's training households round-robin to ``fold`` 1 to ``num_folds``.

    Test households get fold 0.
    """
    fold = when(col("is_train"), (col("_place") - 1) % num_folds + 1).otherwise(0)
    return (
        _with_random_rank(split_df, ["is_train", *strata_cols], seed + 1)
        .withColumn("fold", fold.cast("int"))
        .drop("_place", "_class_size")
    )


def experiment_summary(
    split_df: DataFrame, task: str, target_col: str, seed: int = SEED
) -> DataFrame:
    """Summarise a task's setup in one row, with the row count and target mean of each split."""
    target = col(target_col).cast("double")
    is_train = col("is_train")
    return split_df.agg(
        lit(task).alias("task"),
        lit(target_col).alias("target_name"),
        lit(seed).alias("seed"),
        lit(len(FEATURES)).alias("feature_count"),
        count("*").alias("total_rows"),
        avg(target).alias("target_mean"),
        count_if(is_train).alias("train_rows"),
        count_if(~is_train).alias("test_rows"),
        avg(when(is_train, target)).alias("train_mean"),
        avg(when(~is_train, target)).alias("test_mean"),
    )


@dataclass(frozen=True)
class ScalerStats:
    """A column's mean and population standard deviation; ``mean`` is None if it has no values."""

    column: str
    mean: float | None
    deviation: float

    @property
    def z_score(self) -> str:
        """The standardised column, as a SQL expression."""
        if self.mean is None:
            return "CAST(NULL AS DOUBLE)"
        return f"(CAST(`{self.column}` AS DOUBLE) - ({self.mean!r}D)) / {self.deviation!r}D"


def compute_scaler_stats(df: DataFrame, columns: Sequence[str]) -> list[ScalerStats]:
    """Compute each column's mean and standard deviation (1 if constant) in a single pass."""
    agg_exprs = []
    for name in columns:
        value = col(name).cast("double")
        agg_exprs.append(
            when(
                value_range(value) > 0, array(avg(value), stddev_pop(value))
            ).otherwise(array(F.min(value), lit(1.0)))
        )
    return [
        ScalerStats(name, *stats)
        for name, stats in zip(columns, df.agg(*agg_exprs).first())
    ]


def normalize_features(split_df: DataFrame) -> DataFrame:
    """Return one row per household and feature, standardised using training set statistics only."""
    scaler_stats = compute_scaler_stats(split_df.where("is_train"), FEATURES)
    unpivot_expr = unpivot_features(
        z_score=[expr(stats.z_score) for stats in scaler_stats]
    )
    return split_df.select("household_key", "is_train", unpivot_expr).select(
        "household_key", "feature", "feature_value", "is_train", "z_score"
    )


def _with_random_rank(
    households: DataFrame, partition_cols: Sequence[str], seed: int
) -> DataFrame:
    order_by = [deterministic_uniform(seed, "household_key"), "household_key"]
    return with_rank(
        households, "_place", order_by, partition_cols, count_as="_class_size"
    )
