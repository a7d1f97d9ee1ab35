"""Tests for the ML models: holdout accuracy, data leakage, and evaluation reports."""

import logging
from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import avg, col, expr, floor, lit, when, xxhash64

from tests.shapley_by_definition import compute_reference_shapley, pivot_explanation
from tests.support import assert_same_rows, rows_of, run_sql
from tillworth.models import layout
from tillworth.models.boosting import (
    NoTrainingDataError,
    PurchaseLearner,
    SpendLearner,
    create_learners,
)
from tillworth.models.clusters import CLUSTER_FEATURES, cluster_households
from tillworth.models.ensembles import (
    feature_importance,
    read_ensembles,
    score_households,
)
from tillworth.models.experiments import cross_validate, run_experiment
from tillworth.models.export import export_trees
from tillworth.models.selection import tune_tree_hyperparameters
from tillworth.models.valuation import fit_value_models
from tillworth.operators.features import FEATURES, build_training_table
from tillworth.operators.periods import calibration_window, training_cutoff
from tillworth.operators.rfm import filter_positive_monetary, rfm_summary
from tillworth.plans import learning, probabilistic
from tillworth.plans.descriptive_sql import build_customer_summary_sql
from tillworth.plans.maintenance_sql import CURRENT_HOUSEHOLD_SCORES
from tillworth.settings import LearningSettings
from tillworth.sources.warehouse import read_lines

SMALL_MODEL_SETTINGS = LearningSettings(trees=3, depth=2)
parametrize_learners = pytest.mark.parametrize(
    "learner", create_learners(SMALL_MODEL_SETTINGS), ids=["spend", "purchase"]
)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def assert_ranked(pdf: pd.DataFrame, rank_col: str, score_col: str) -> None:
    sorted_pdf = pdf.sort_values([score_col, "household_key"], ascending=[False, True])
    assert list(sorted_pdf[rank_col]) == list(range(1, len(pdf) + 1))


@pytest.fixture(scope="module")
def spend(spark, medium_dir) -> pd.DataFrame:
    return learning.predict_spend(spark, medium_dir).toPandas()


@pytest.fixture(scope="module")
def purchase(spark, medium_dir) -> pd.DataFrame:
    return learning.predict_purchase(spark, medium_dir).toPandas()


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic households where spend depends on past sales and the purchase label on recency."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.integers(0, 50, (2000, 7)).astype(float), columns=FEATURES)
    pdf["household_key"] = pdf.index
    pdf["sales_90_value"] = 3 * pdf.sales_value_sum + rng.normal(0, 5, len(pdf))
    pdf["sales_90_flag"] = (pdf.recency + rng.normal(0, 5, len(pdf)) > 25).astype(int)
    return spark.createDataFrame(pdf)


def test_spend_predictions_beat_mean_baseline_on_test_set(spend):
    test = spend[~spend.is_train]
    train_mean = spend.sales_90_value[spend.is_train].mean()
    errors = (test.predicted_spend - test.sales_90_value).abs()
    assert test.predicted_spend.rank().corr(test.sales_90_value.rank()) > 0.5
    assert errors.median() < (train_mean - test.sales_90_value).abs().median() / 2
    assert_ranked(spend, "spend_rank", "predicted_spend")


def test_purchase_predictions_separate_classes_on_test_set(purchase):
    test = purchase[~purchase.is_train]
    assert roc_auc(test.sales_90_flag, test.purchase_probability) > 0.85
    np.testing.assert_allclose(
        purchase.purchase_probability + purchase.no_purchase_probability, 1
    )
    assert (purchase.predicted_flag == (purchase.purchase_probability > 0.5)).all()
    assert_ranked(purchase, "purchase_rank", "purchase_probability")


def test_spend_attributions_sum_to_predictions(spark, medium_dir, spend, caplog):
    with caplog.at_level(logging.INFO, "tillworth"):
        households = (
            learning.explain_spend(spark, medium_dir)
            .toPandas()
            .groupby("household_key")
        )
    expected = spend.sort_values("household_key").predicted_spend
    assert set(households.size()) == {7} and "importance_rank=7" in caplog.text
    np.testing.assert_allclose(households.predicted_spend.first(), expected)
    reconstructed = households.base_value.first() + households.attribution.sum()
    np.testing.assert_allclose(reconstructed, expected)


def test_purchase_attributions_sum_to_log_odds(spark, medium_dir, purchase):
    households = (
        learning.explain_purchase(spark, medium_dir).toPandas().groupby("household_key")
    )
    log_odds = households.base_value.first() + households.attribution.sum()
    expected = purchase.sort_values("household_key").purchase_probability
    np.testing.assert_allclose(1 / (1 + np.exp(-log_odds)), expected)


def test_trained_trees_are_weighted_by_training_row_counts(planted):
    learner = PurchaseLearner(SMALL_MODEL_SETTINGS)
    experiment = run_experiment(learner, learner.split(planted))
    explanation = experiment.attributions().toPandas()
    [exported] = read_ensembles(experiment.trees())
    base_value, expected = compute_reference_shapley(
        exported["purchase"], pivot_explanation(explanation, "feature_value").T
    )
    assert base_value == pytest.approx(
        explanation.log_odds[explanation.is_train].mean()
    )
    np.testing.assert_allclose(
        pivot_explanation(explanation, "attribution"), expected, atol=1e-10
    )


def test_exported_trees_match_model_predictions(spark, medium_dir, spend, purchase):
    trees = learning.fit_spend_model(spark, medium_dir)
    trees = trees.unionByName(learning.fit_purchase_model(spark, medium_dir))
    scores = score_households(
        build_training_table(read_lines(spark, medium_dir)), trees
    )
    for output_col, pdf in (
        ("predicted_spend", spend),
        ("purchase_probability", purchase),
    ):
        assert_same_rows(
            scores["household_key", output_col], zip(pdf.household_key, pdf[output_col])
        )


@parametrize_learners
def test_exported_trees_match_model_at_split_thresholds(spark, planted, learner):
    even_df = planted.withColumns({name: floor(col(name) / 2) * 2 for name in FEATURES})
    default_learner = type(learner)()
    model = default_learner.fit(even_df)
    columns = [
        "household_key",
        "predicted_spend" if learner.name == "spend" else "log_odds",
    ]
    exported_scores = score_households(
        planted, export_trees(spark, {learner.name: model})
    )
    assert_same_rows(
        exported_scores[columns], default_learner.predict(model, planted)[columns]
    )


@parametrize_learners
def test_informative_feature_has_highest_importance(planted, learner):
    experiment = run_experiment(learner, learner.split(planted))
    top = feature_importance(experiment.attributions(test_only=True)).where(
        "importance_rank = 1"
    )
    expected = {"spend": "sales_value_sum", "purchase": "recency"}[learner.name]
    assert rows_of(top.select("feature", col("direction") > 0.8)) == [(expected, True)]


@parametrize_learners
def test_model_is_independent_of_test_set_and_row_order(planted, learner):
    split_df = learner.split(planted)
    masked_columns = {
        name: when(col("is_train"), col(name)).otherwise(1)
        for name in (*FEATURES, learner.target)
    }
    models = [
        run_experiment(learner, df).model
        for df in (split_df, split_df.withColumns(masked_columns).repartition(3))
    ]
    first, second = (rows_of(learner.predict(model, planted)) for model in models)
    assert first == second


@pytest.mark.parametrize("only_class", [0, 1])
def test_single_class_training_data_gives_constant_prediction(planted, only_class):
    learner = PurchaseLearner(SMALL_MODEL_SETTINGS)
    model = learner.fit(planted.where(col("sales_90_flag") == only_class))
    predicted_labels = (
        learner.predict(model, planted).select("predicted_flag").distinct()
    )
    assert rows_of(predicted_labels) == [(only_class,)]


@parametrize_learners
def test_empty_training_set_gives_no_model_and_null_predictions(planted, learner):
    with pytest.raises(NoTrainingDataError):
        learner.fit(planted.where("false"))
    experiment = run_experiment(learner, planted.withColumn("is_train", lit(False)))
    outputs = experiment.predictions.select(*learner.outputs)
    assert experiment.trees().isEmpty() and outputs.dropna("all").isEmpty()
    assert dict(learner.predict(learner.fit(planted), planted).dtypes[10:]) == dict(
        outputs.dtypes
    )


def test_multi_partition_fit_is_independent_of_core_count(spark):
    feature_cols = [
        (xxhash64("id", lit(name)) % 10_000).alias(name) for name in FEATURES
    ]
    households = spark.range(60_000).select(
        col("id").alias("household_key"), *feature_cols
    )
    households = households.withColumn(
        "sales_90_value", expr("abs(recency) + frequency")
    )
    learner = SpendLearner(replace(SMALL_MODEL_SETTINGS, rows_per_task=20_000))
    predictions = []
    for cores in (2, 64):
        with mock.patch.object(SparkContext, "defaultParallelism", cores):
            assert learner.lay_out(households, 60_000).rdd.getNumPartitions() == 3
            model = learner.fit(households.repartition(cores))
        predictions.append(rows_of(learner.predict(model, households.limit(2000))))
    assert predictions[0] == predictions[1]


def test_cross_validation_prepares_training_data_once(planted):
    learner = SpendLearner(replace(SMALL_MODEL_SETTINGS, folds=3))
    with mock.patch.object(learner, "lay_out", wraps=learner.lay_out) as lay_out_spy:
        cross_validate(learner, learner.split(planted))
    assert lay_out_spy.call_count == 1


def test_candidate_loss_matches_standalone_cross_validation(planted):
    learner = SpendLearner(SMALL_MODEL_SETTINGS)
    split_df = learner.split(planted)
    candidates = tune_tree_hyperparameters(
        learner, split_df, [1], [1]
    ).comparison.collect()
    param_grid = [(row.tree_count, row.max_depth) for row in candidates]
    assert param_grid == [(3, 2), (1, 2), (3, 1), (1, 1)]
    for row in candidates[:2]:
        standalone = SpendLearner(
            LearningSettings(trees=row.tree_count, depth=row.max_depth, folds=3)
        )
        losses = dict(
            cross_validate(standalone, split_df).report.select("fold", "rmse").collect()
        )
        assert row.cv_loss == pytest.approx(losses["mean"])
        assert row.test_loss == (
            pytest.approx(losses["test"]) if row.candidate_rank == 1 else None
        )


def test_best_purchase_model_is_evaluated_with_log_loss(planted):
    learner = PurchaseLearner(SMALL_MODEL_SETTINGS)
    split_df = learner.split(planted)
    tuned = tune_tree_hyperparameters(learner, split_df, [1], [2])
    predictions = learner.predict(tuned.model, split_df.where("NOT is_train"))
    best = tuned.comparison.first()
    loss = predictions.agg(avg(learner.loss())).first()[0]
    assert (best.household_count, best.train_rows) == (2000, 1600)
    assert best.test_loss == pytest.approx(loss)


def test_spend_cross_validation_report(spark, medium_dir, spend):
    report = (
        learning.cross_validate_spend(spark, medium_dir).toPandas().set_index("fold")
    )
    folds = report.loc[[str(n) for n in range(1, 11)]]
    test = spend[~spend.is_train]
    assert len(report) == 13 and np.ptp(folds.household_count) <= 1
    assert report.household_count.sum() == len(spend)
    assert report.actual_sales.sum() == pytest.approx(spend.sales_90_value.sum())
    errors = (test.predicted_spend - test.sales_90_value).abs()
    assert report.mae["test"] == pytest.approx(errors.mean())
    metrics = list(SpendLearner.metric_columns)
    np.testing.assert_allclose(report.loc["mean", metrics], folds[metrics].mean())
    np.testing.assert_allclose(report.loc["std", metrics], folds[metrics].std(ddof=0))


def test_purchase_cross_validation_uses_stratified_folds(spark, medium_dir, purchase):
    report = (
        learning.cross_validate_purchase(spark, medium_dir).toPandas().set_index("fold")
    )
    folds = report.loc[[str(n) for n in range(1, 11)]]
    test = purchase[~purchase.is_train]
    assert (
        np.ptp(folds.buyers) <= 1 and np.ptp(folds.household_count - folds.buyers) <= 1
    )
    assert report.buyers.sum() == purchase.sales_90_flag.sum()
    assert report.auc["mean"] > 0.85
    pairwise_auc = roc_auc(test.sales_90_flag, test.purchase_probability)
    assert report.auc["test"] == pytest.approx(pairwise_auc)


@parametrize_learners
def test_empty_folds_are_reported_with_null_metrics(small_shop, learner):
    report = cross_validate(
        learner, learner.split(build_training_table(small_shop))
    ).report.toPandas()
    assert len(report) == 13 and report.household_count.sum() == 4
    assert (
        report[report.household_count == 0][list(learner.metric_columns)]
        .isna()
        .all(axis=None)
    )


def test_fit_parallelism_decreases_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(layout, "CACHED_ROWS_PER_CORE", 100)
    capacity = 100 * spark.sparkContext.defaultParallelism
    assert [
        layout.fits_at_once(spark, row_count)
        for row_count in (capacity // 4, capacity * 3)
    ] == [4, 1]


def test_forecast_is_higher_for_active_households(spark, medium_dir):
    forecast = learning.forecast_next_90_days(spark, medium_dir)
    features_sql = (
        f"SELECT household_key, {', '.join(FEATURES)} FROM ({CURRENT_HOUSEHOLD_SCORES})"
    )
    assert_same_rows(
        forecast.select("household_key", *FEATURES), run_sql(medium_dir, features_sql)
    )
    pdf = forecast.toPandas()
    active = pdf[pdf.transactions_last_month > 0]
    inactive = pdf[pdf.recency < -180]
    for output_col in ("predicted_spend", "purchase_probability"):
        assert active[output_col].median() > 3 * inactive[output_col].median()


def test_compared_forecasts_use_pre_cutoff_history(spark, medium_dir, spend):
    comparison = learning.clv_method_comparison(spark, medium_dir)
    lines = read_lines(spark, medium_dir)
    cutoff = training_cutoff(lines)

    history_sql = f"(SELECT * FROM basket_lines WHERE ts < TIMESTAMP '{cutoff}')"
    cohort_forecast_sql = f"""
        WITH cohorts AS (
            SELECT start_month, avg(avg_sales) * avg(frequency) * 90 / max(time_days) AS forecast
            FROM ({build_customer_summary_sql(history_sql)}) GROUP BY ALL HAVING max(time_days) > 0
        ), starts AS (
            SELECT household_key, strftime(min(ts), '%Y-%m') AS start_month
            FROM {history_sql} WHERE household_key IS NOT NULL GROUP BY ALL
        )
        SELECT household_key, forecast FROM starts JOIN cohorts USING (start_month)
    """
    buyers = filter_positive_monetary(rfm_summary(calibration_window(lines, cutoff)))
    fitted = fit_value_models(buyers)
    model_forecast = (
        fitted.purchases.expected_purchases(90) * fitted.spend.expected_average_sales()
    )
    expected = {
        "cohort_forecast": run_sql(medium_dir, cohort_forecast_sql),
        "probabilistic_forecast": buyers.select(
            "household_key", model_forecast.alias("forecast")
        ),
        "learned_forecast": zip(spend.household_key, spend.predicted_spend),
    }
    for method, rows in expected.items():
        assert_same_rows(comparison.select("household_key", method).dropna(), rows)


@pytest.mark.parametrize("warehouse", ["sample_dir", "medium_dir"])
def test_clusters_are_compact_converged_and_ordered_by_spend(spark, request, warehouse):
    pdf = probabilistic.household_clusters(
        spark, request.getfixturevalue(warehouse)
    ).toPandas()
    points = np.log1p(pdf[list(CLUSTER_FEATURES)])
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(pdf.cluster_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.cluster_id - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() > 0.98
    assert assigned_sq_distances.sum() < 0.4 * (points**2).sum(axis=0).sum()
    assert pdf.groupby("cluster_id").monetary_value.mean().is_monotonic_decreasing


def test_fewer_households_than_clusters(small_shop):
    buyers = filter_positive_monetary(rfm_summary(small_shop))
    assert rows_of(cluster_households(buyers)["household_key", "cluster_id"]) == [
        (1, 1),
        (2, 2),
    ]
    assert cluster_households(buyers.where("household_key = 2")).first().cluster_id == 1


@pytest.mark.parametrize(
    "query",
    [
        learning.fit_purchase_model,
        learning.select_tree_settings,
        learning.predict_spend,
        learning.predict_purchase,
        learning.explain_spend,
        learning.forecast_next_90_days,
        learning.clv_method_comparison,
        learning.scheduled_model_retraining,
        probabilistic.household_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_features_are_assembled_once_for_all_fits(spark):
    learner = SpendLearner(LearningSettings(trees=1, depth=1))
    decimal_cols = {
        name: col("id").cast("decimal(38,2)") for name in (*FEATURES, learner.target)
    }
    households = (
        spark.range(20)
        .withColumns(decimal_cols)
        .withColumnRenamed("id", "household_key")
    )
    prepared_df = learner.lay_out(households, 20)
    assert [dtype for _, dtype in prepared_df.dtypes] == ["bigint", "double", "vector"]
    predictions = learner.predict(learner.fit_laid_out(prepared_df), households)
    expected = [(key, 4.5 if key < 10 else 14.5) for key in range(20)]
    assert_same_rows(predictions.select("household_key", "predicted_spend"), expected)
