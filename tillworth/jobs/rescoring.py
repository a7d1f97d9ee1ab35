"""Score new or restated transactions with the validated models from a predictive job run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from tillworth.models.ensembles import score_households
from tillworth.operators.features import FEATURES, build_training_table
from tillworth.reporting import format_output
from tillworth.settings import HORIZON_DAYS
from tillworth.sources.outputs import write_outputs


def run_rescoring_job(
    lines: DataFrame, run_path: str, output_path: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Write and return ``rescored``: new household scores joined to those in ``run_path``.

    No models are trained. ``change_kind`` indicates whether a household is new or has unchanged or
    changed features. A rerun overwrites only this table.
    """
    spark = lines.sparkSession
    households = build_training_table(lines, horizon_days)
    trees = spark.read.parquet(f"{run_path}/model_trees")
    if trees.select("model_name").distinct().count() < 2 and not households.isEmpty():
        raise LookupError(
            f"the run that wrote {run_path} had no households to learn from"
        )
    score_cols = ("predicted_spend", "purchase_probability")
    scores = format_output(
        score_households(households, trees), "household_key", *FEATURES, *score_cols
    )
    previous_scores = spark.read.parquet(f"{run_path}/predictions").select(
        "household_key",
        struct(*FEATURES).alias("job_features"),
        struct("*").alias("job"),
    )
    change_kind = (
        when(isnull("job"), "new")
        .when(col("job_features") == struct(*FEATURES), "same")
        .otherwise("changed")
    )
    rescored = scores.join(previous_scores, "household_key", "left").select(
        "household_key",
        *FEATURES,
        change_kind.alias("change_kind"),
        "job.spend_is_train",
        "job.purchase_is_train",
        col("job.predicted_spend").alias("job_spend"),
        col("job.purchase_probability").alias("job_probability"),
        *score_cols,
    )
    write_outputs(spark, output_path, {"rescored": rescored})
    return spark.read.parquet(f"{output_path}/rescored")
