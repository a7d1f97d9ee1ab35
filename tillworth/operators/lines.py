"""Common helpers for filtering and splitting purchase lines."""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, percentile_approx

from tillworth.functions.dates import days_interval, timestamp_ntz_literal


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.where(reduce(operator.and_, map(isnotnull, columns)))


def get_max_timestamp(lines: DataFrame, column: str = "ts") -> datetime | None:
    """Return the latest timestamp, or None if there are no non-null timestamps.

    The collected value can be used as a literal in later filters, which enables file skipping.
    """
    return lines.agg(F.max(column)).first()[0]


def filter_loaded_after(lines: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the lines loaded after ``watermark``, or all lines if it is None."""
    return (
        lines
        if watermark is None
        else lines.where(col("loaded_at") > timestamp_ntz_literal(watermark))
    )


def get_cumulative_snapshots(lines: DataFrame, num_snapshots: int) -> list[DataFrame]:
    """Return cumulative snapshots of the table, a roughly equal number of loads apart."""
    quantiles = [(i - 0.01) / num_snapshots for i in range(1, num_snapshots)]
    load_times = lines.select("loaded_at").distinct()
    cutoffs = load_times.agg(percentile_approx("loaded_at", quantiles)).first()[0] or []
    return [
        *(lines.where(col("loaded_at") <= timestamp_ntz_literal(ts)) for ts in cutoffs),
        lines,
    ]


def split_by_load_time(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split rows into equal ``loaded_at`` intervals, oldest first, keeping each load together."""
    min_ts, max_ts = df.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if min_ts is None:
        return []
    starts = [
        timestamp_ntz_literal(min_ts + (max_ts - min_ts) * i / num_splits)
        for i in range(num_splits)
    ]
    ends = [*starts[1:], timestamp_ntz_literal(max_ts) + days_interval(1)]
    loaded_at = col("loaded_at")
    return [
        df.where((loaded_at >= start) & (loaded_at < end))
        for start, end in zip(starts, ends)
    ]
