"""Queries that build the ML model inputs: time windows, features, targets and splits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworth.models.boosting import create_learners
from tillworth.operators import feature_blocks, features, periods, splits
from tillworth.operators.features import (
    FEATURES,
    PURCHASE_TARGET,
    SPEND_TARGET,
    TARGETS,
)
from tillworth.reporting import format_output
from tillworth.settings import LearningSettings
from tillworth.sources.warehouse import LINE_COLUMNS, read_lines


def temporal_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timestamp, the cutoff 90 days earlier and both lookback start times."""
    return periods.temporal_cutoffs(read_lines(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines into the calibration window and the 90-day holdout window."""
    return periods.temporal_split(*_load_lines_and_cutoff(spark, data_dir))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each household's seven pre-cutoff features and post-cutoff spend and purchase flag."""
    training_df = features.build_training_table(read_lines(spark, data_dir))
    return format_output(training_df, "household_key", *FEATURES, *TARGETS)


def recent_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, total spend and deduplicated spend for both lookback windows."""
    return format_output(
        features.recent_activity_features(*_load_lines_and_cutoff(spark, data_dir))
    )


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's purchase recency in days at the end of the calibration window."""
    return feature_blocks.recency_features(_load_calibration_window(spark, data_dir))


def frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each household's lines in the calibration window."""
    return feature_blocks.frequency_features(_load_calibration_window(spark, data_dir))


def monetary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's total and mean line sales in the calibration window."""
    return format_output(
        feature_blocks.monetary_features(_load_calibration_window(spark, data_dir))
    )


def transactions_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct purchase timestamps per active household in the 28 days before the cutoff."""
    return feature_blocks.transactions_last_month(
        *_load_lines_and_cutoff(spark, data_dir)
    )


def transactions_last_2weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct purchase timestamps per active household in the 14 days before the cutoff."""
    return feature_blocks.transactions_last_2weeks(
        *_load_lines_and_cutoff(spark, data_dir)
    )


def sales_last_2weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum household spend in the 14 days before the cutoff, deduplicated by timestamp and price."""
    return format_output(
        feature_blocks.sales_last_2weeks(*_load_lines_and_cutoff(spark, data_dir))
    )


def combine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feature blocks into seven features, leaving nulls where a household was inactive."""
    blocks = feature_blocks.build_standard_feature_blocks(
        *_load_lines_and_cutoff(spark, data_dir)
    )
    return format_output(feature_blocks.combine_features(*blocks))


def holdout_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute targets for existing households that purchased in the holdout window."""
    holdout = periods.holdout_window(*_load_lines_and_cutoff(spark, data_dir))
    return format_output(feature_blocks.holdout_targets(holdout))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spend model's deterministic 80/20 split, dropping the purchase target."""
    return splits.train_test_split(
        training_table(spark, data_dir).drop(PURCHASE_TARGET)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase model's 80/20 split, stratified by the purchase target."""
    training_df = training_table(spark, data_dir).drop(SPEND_TARGET)
    return splits.stratified_split(training_df, PURCHASE_TARGET)


def normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the spend model's features using training set statistics."""
    return splits.normalize_features(train_test_split(spark, data_dir))


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the target, seed, split sizes and target means of both learning tasks."""
    targets_df = training_table(spark, data_dir).select("household_key", *TARGETS)
    spend_summary, purchase_summary = (
        learner.describe(learner.split(targets_df))
        for learner in create_learners(LearningSettings())
    )
    return spend_summary.unionByName(purchase_summary)


def _load_lines_and_cutoff(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, datetime | None]:
    lines = read_lines(spark, data_dir).select(*LINE_COLUMNS)
    return lines, periods.training_cutoff(lines)


def _load_calibration_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.calibration_window(*_load_lines_and_cutoff(spark, data_dir))
