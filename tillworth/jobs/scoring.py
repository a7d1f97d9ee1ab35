"""Date-partitioned tables: nightly scores and training snapshots at historical cutoffs."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from tillworth.models.ensembles import score_households
from tillworth.operators.features import (
    FEATURES,
    TARGETS,
    build_scoring_features,
    build_training_snapshots,
)
from tillworth.reporting import format_output
from tillworth.settings import HORIZON_DAYS
from tillworth.sources.outputs import overwrite_partitions


def store_scores(
    lines: DataFrame,
    model_trees: DataFrame,
    output_dir: str,
    as_of_date: date | None = None,
) -> DataFrame:
    """Score every household as of the start of a date, by default the day after the last line.

    Overwrites that date's partition of the ``scores`` table and returns the full table.
    """
    features = build_scoring_features(
        lines, as_of_date and datetime.combine(as_of_date, time())
    )
    scores = score_households(features, model_trees).withColumn(
        "as_of_date", to_date("cutoff")
    )
    columns = (
        "as_of_date",
        "household_key",
        *FEATURES,
        "predicted_spend",
        "purchase_probability",
    )
    return overwrite_partitions(
        format_output(scores, *columns), f"{output_dir}/scores", "as_of_date"
    )


def store_training_snapshots(
    lines: DataFrame,
    cutoffs: Sequence[datetime | None],
    output_dir: str,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute features and targets at each cutoff, for training and out-of-time validation.

    Overwrites those cutoffs' partitions of the ``snapshots`` table and returns the full table.
    """
    snapshots = build_training_snapshots(
        lines, list(dict.fromkeys(cutoffs)), horizon_days
    )
    output_df = format_output(snapshots, "cutoff", "household_key", *FEATURES, *TARGETS)
    return overwrite_partitions(output_df, f"{output_dir}/snapshots", "cutoff")
