"""Test feature and target generation, train/test splits and feature scaling."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.made_up import SMALL_SHOP
from tests.support import assert_same_rows, make_line, create_lines_df, rows_of
from tillworth.operators import feature_blocks, periods, splits
from tillworth.operators.features import (
    FEATURES,
    TARGETS,
    build_scoring_features,
    build_training_table,
)
from tillworth.plans import features as plans
from tillworth.reporting import format_output
from tillworth.sources.warehouse import read_lines

COLUMNS = ("household_key", *FEATURES, *TARGETS)
CUTOFF = datetime(2024, 3, 31, 12)


def assert_train_fraction(is_train) -> None:
    assert abs(is_train.sum() - 0.8 * len(is_train)) <= 1 + 1.6 * math.sqrt(
        len(is_train)
    )


def test_training_table_matches_expected_rows(small_shop):
    expected = [
        (1, 0, 6, 51.0, 8.5, 3, 2, 12.0, 120.0, 1),
        (2, 0, 5, 27.0, 5.4, 2, 2, 18.0, 0.0, 0),
        (3, -29, 1, 40.0, 40.0, 0, 0, 0.0, 0.0, 0),
        (4, -23, 2, 12.0, 6.0, 2, 0, 0.0, 0.0, 0),
    ]
    assert periods.training_cutoff(small_shop) == CUTOFF
    assert_same_rows(
        format_output(build_training_table(small_shop), *COLUMNS), expected
    )


def test_lines_at_or_after_cutoff_do_not_leak_into_features(spark, small_shop):
    future_lines = [
        make_line(key, 9, ts)
        for key in (2, 3, 9, None)
        for ts in (CUTOFF, "2024-05-01")
    ]
    training_df = build_training_table(
        create_lines_df(spark, SMALL_SHOP + future_lines), cutoff=CUTOFF
    )
    assert_same_rows(
        training_df.drop(*TARGETS), build_training_table(small_shop).drop(*TARGETS)
    )


def test_scoring_features_include_new_households(small_shop):
    features = build_scoring_features(small_shop).select(
        "cutoff", "household_key", "frequency"
    )
    counts = [(1, 8), (2, 5), (3, 1), (4, 2), (5, 1)]
    assert_same_rows(features, [(datetime(2024, 6, 30), *count) for count in counts])


def test_combined_feature_blocks_match_training_table(spark, dirty_dir):
    lines = read_lines(spark, dirty_dir)
    cutoff = periods.training_cutoff(lines)
    features = feature_blocks.combine_features(
        *feature_blocks.build_standard_feature_blocks(lines, cutoff)
    )
    targets = feature_blocks.holdout_targets(periods.holdout_window(lines, cutoff))
    assembled = feature_blocks.attach_targets(features, targets)
    assert_same_rows(assembled, build_training_table(lines).select(*COLUMNS))


def test_combine_features_matches_full_outer_join(small_shop):
    counts = feature_blocks.frequency_features(small_shop.where("household_key > 1"))
    recent_sales = feature_blocks.sales_last_2weeks(small_shop, CUTOFF)
    combined = feature_blocks.combine_features(counts, recent_sales)
    assert_same_rows(combined, counts.join(recent_sales, "household_key", "full"))
    with pytest.raises(ValueError, match="same name"):
        feature_blocks.combine_features(counts, counts)


def test_recent_sales_include_duplicates_when_dedupe_is_disabled(small_shop):
    spend = feature_blocks.sales_last_2weeks(small_shop, CUTOFF, dedupe=False)
    assert rows_of(spend) == [(1, 16), (2, 18)]


def test_random_split_is_unbiased(spark, medium_dir):
    split = plans.train_test_split(spark, medium_dir).toPandas()
    assert "sales_90_flag" not in split
    assert_train_fraction(split.is_train)
    assert_train_fraction(
        split.is_train[split.household_key < split.household_key.median()]
    )
    assert_train_fraction(split.is_train[split.sales_90_value > 0])


def test_stratified_split_has_exact_train_count_per_class(
    spark, medium_dir, as_if_large
):
    split = plans.stratified_split(spark, medium_dir).toPandas()
    assert "sales_90_value" not in split
    for _, is_train in split.groupby("sales_90_flag").is_train:
        assert is_train.sum() == round(0.8 * len(is_train))
    assert_train_fraction(
        split.is_train[split.household_key < split.household_key.median()]
    )


@pytest.mark.parametrize(
    "split",
    [
        splits.train_test_split,
        lambda df, seed: splits.stratified_split(df, "flag", seed=seed),
    ],
)
def test_splits_depend_on_seed_not_partitioning_or_row_order(spark, as_if_large, split):
    households = spark.range(500).selectExpr(
        "id AS household_key", "int(id < 100) AS flag"
    )
    shuffled = households.repartition(5).sortWithinPartitions(desc("household_key"))
    assignments = rows_of(split(households, seed=1))
    assert assignments == rows_of(split(shuffled, seed=1))
    assert assignments != rows_of(split(households, seed=2))


def test_scaling_uses_training_set_statistics_only(spark, sample_dir):
    scaled = plans.normalize_features(spark, sample_dir).toPandas()
    assignments = dict(
        plans.train_test_split(spark, sample_dir)["household_key", "is_train"].collect()
    )
    assert len(scaled) == len(FEATURES) * len(assignments)
    assert (scaled.is_train == scaled.household_key.map(assignments)).all()
    for _, rows in scaled.groupby("feature"):
        train = rows.feature_value[rows.is_train]
        expected = (rows.feature_value - train.mean()) / train.std(ddof=0)
        assert list(rows.z_score) == pytest.approx(list(expected))


def test_scaling_only_centres_constant_features_and_is_null_without_training_rows(
    small_shop,
):
    training_df = build_training_table(small_shop)
    single_train_df = splits.normalize_features(
        training_df.withColumn("is_train", col("household_key") == 3)
    )
    frequencies = single_train_df.where("feature = 'frequency'").select(
        "household_key", "z_score"
    )
    assert rows_of(frequencies) == [(1, 5), (2, 4), (3, 0), (4, 1)]
    no_train_df = splits.normalize_features(
        training_df.withColumn("is_train", lit(False))
    )
    assert {row.z_score for row in no_train_df.collect()} == {None}


def test_experiment_summary_reports_both_splits(spark, sample_dir):
    expected = []
    for task, target, query in (
        ("regression", "sales_90_value", plans.train_test_split),
        ("classification", "sales_90_flag", plans.stratified_split),
    ):
        split = query(spark, sample_dir).toPandas()
        train = split[target][split.is_train]
        test = split[target][~split.is_train]
        split_stats = len(train), len(test), train.mean(), test.mean()
        expected.append(
            (task, target, 123, 7, len(split), split[target].mean(), *split_stats)
        )
    assert_same_rows(plans.experiment_summary(spark, sample_dir), expected)


def test_experiment_summary_reports_zero_counts_for_empty_input(spark, empty_dir):
    report = plans.experiment_summary(spark, empty_dir).collect()
    assert [row[4:] for row in report] == [(0, None, 0, 0, None, None)] * 2
