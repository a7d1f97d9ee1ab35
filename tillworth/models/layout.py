"""Partition training data for MLlib's iterative algorithms."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillworth.scratch import materialize
from tillworth.settings import ROWS_PER_TASK

# Conservative estimate of how many rows can be cached in one core's share of memory.
CACHED_ROWS_PER_CORE = 1_000_000


def repartition_for_training(
    households: DataFrame, count: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Repartition ``count`` households by key, sort within partitions and truncate the lineage.

    MLlib's sampling depends on partitioning and row order. Here both depend only on the keys and
    ``rows_per_task``, so samples are reproducible across clusters and input file layouts.
    """
    partitioned = households.repartition(
        max(math.ceil(count / rows_per_task), 1), "household_key"
    )
    return materialize(partitioned.sortWithinPartitions("household_key"))


def fits_at_once(spark: SparkSession, count: int) -> int:
    """Return how many fits the cluster can run concurrently if each caches ``count`` rows."""
    return max(
        spark.sparkContext.defaultParallelism * CACHED_ROWS_PER_CORE // max(count, 1), 1
    )
