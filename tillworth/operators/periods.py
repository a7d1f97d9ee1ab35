"""Temporal splits: features use data before a cutoff, and targets use data at or after it.

Cutoffs are literal values, so their filters are pushed down to the file scan. If no line has a
timestamp, the cutoff is None and both sides of the split are empty.
"""

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillworth.functions.dates import days_interval, timestamp_ntz_literal
from tillworth.operators.joins import lookup_join
from tillworth.operators.lines import filter_not_null, get_max_timestamp
from tillworth.scratch import materialize
from tillworth.settings import HORIZON_DAYS

MONTH_LOOKBACK_DAYS = 28
TWO_WEEK_LOOKBACK_DAYS = 14


def training_cutoffs(
    lines: DataFrame, num_cutoffs: int, horizon_days: int = HORIZON_DAYS
) -> list[datetime | None]:
    """Return cutoffs one horizon apart, newest first, starting one horizon before the data ends."""
    max_ts = get_max_timestamp(lines)
    return [
        max_ts and max_ts - timedelta(days=horizon_days * i)
        for i in range(1, num_cutoffs + 1)
    ]


def training_cutoff(
    lines: DataFrame, horizon_days: int = HORIZON_DAYS
) -> datetime | None:
    """Return the latest cutoff that is followed by a full horizon of data."""
    return training_cutoffs(lines, 1, horizon_days)[0]


def scoring_cutoff(lines: DataFrame) -> datetime | None:
    """Return the midnight after the latest timestamp, so all lines precede the cutoff."""
    max_ts = get_max_timestamp(lines)
    return max_ts and datetime.combine(max_ts.date() + timedelta(days=1), time())


def temporal_cutoffs(
    lines: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    lookbacks: Sequence[int] = (MONTH_LOOKBACK_DAYS, TWO_WEEK_LOOKBACK_DAYS),
    cutoff: datetime | None = None,
) -> DataFrame:
    """Return a single row with the latest timestamp, the cutoff and each lookback window start."""
    cutoff_ts = (
        timestamp_ntz_literal(cutoff)
        if cutoff
        else F.max("ts") - days_interval(horizon_days)
    )
    return lines.agg(
        F.max("ts").alias("max_date"),
        cutoff_ts.alias("cutoff"),
        *[
            (cutoff_ts - days_interval(days)).alias(f"cutoff_{days}d")
            for days in lookbacks
        ],
    )


def calibration_window(lines: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the lines before the cutoff."""
    return lines.where(col("ts") < timestamp_ntz_literal(cutoff))


def lookback_window(
    lines: DataFrame, cutoff: datetime | None, lookback_days: int
) -> DataFrame:
    """Return the lines with a household key in the ``lookback_days`` before the cutoff."""
    history = filter_not_null(calibration_window(lines, cutoff), "household_key")
    return history.where(
        col("ts") >= timestamp_ntz_literal(cutoff) - days_interval(lookback_days)
    )


def holdout_window(lines: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the lines at or after the cutoff for households seen before it."""
    known_households = materialize(
        calibration_window(lines, cutoff).select("household_key").distinct()
    )
    holdout_lines = filter_not_null(lines, "household_key").where(
        col("ts") >= timestamp_ntz_literal(cutoff)
    )
    return lookup_join(holdout_lines, known_households, ["household_key"], "semi")


def temporal_split(lines: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Union the calibration and holdout windows, labeled by ``split_name``."""
    calibration, holdout = (
        window_filter(lines, cutoff).select(
            lit(name).alias("split_name"),
            timestamp_ntz_literal(cutoff).alias("cutoff"),
            "*",
        )
        for name, window_filter in (
            ("calibration", calibration_window),
            ("holdout", holdout_window),
        )
    )
    return calibration.unionByName(holdout)
