"""Test the jobs end to end through the CLI."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from tests.support import assert_matches_sql, assert_same_rows, rows_of, run_sql
from tillworth.cli import QUERIES, main
from tillworth.jobs.history import PurchaseHistory
from tillworth.jobs.ingest import ExportStore
from tillworth.jobs.probabilistic import read_value_models
from tillworth.jobs.rescoring import run_rescoring_job
from tillworth.jobs.retraining import ModelRegistry
from tillworth.models.valuation import discounted_clv
from tillworth.operators.features import FEATURES, TARGETS
from tillworth.plans import (
    descriptive_sql,
    features_sql,
    learning,
    maintenance_sql,
    probabilistic,
    probabilistic_sql,
    streams_sql,
)
from tillworth.settings import LearningSettings
from tillworth.sources.csv_lines import write_transactions
from tillworth.sources.exports import HEADER
from tillworth.sources.warehouse import read_lines
from tillworth.streaming.forecast_tracking import ForecastTrackingStream

SMALL_MODEL_SETTINGS = LearningSettings(trees=3, depth=2)


def run(*words: str, **options) -> None:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*words, *flags])


@pytest.fixture(scope="module")
def sample_csv(spark, sample_dir, tmp_path_factory) -> Path:
    csv_dir = tmp_path_factory.mktemp("input") / "csv"
    write_transactions(read_lines(spark, sample_dir), str(csv_dir), lines_per_file=2000)
    return csv_dir


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_descriptive_job_overwrites_only_its_own_tables(
    sample_dir, sample_csv, tmp_path, written
):
    (tmp_path / "notes.txt").write_text("not the job's")
    run("descriptive", input=sample_csv, output=tmp_path, margin=0.3)
    high_margin_clv = written("population_clv").first().clv_churn_method
    run("descriptive", input=sample_csv, output=tmp_path)
    for name, sql in {
        "total_sales": descriptive_sql.SALES_RECONCILIATION,
        "monthly_sales": descriptive_sql.MONTHLY_SALES,
        "customer_summary": descriptive_sql.CUSTOMER_SUMMARY,
        "population_clv": descriptive_sql.POPULATION_CLV,
        "cohort_clv": descriptive_sql.COHORT_CLV,
    }.items():
        assert_matches_sql(written(name), sample_dir, sql)
    assert high_margin_clv == pytest.approx(
        2 * written("population_clv").first().clv_churn_method
    )
    columns = rows_of(
        written("profile").select("column_position", "column_name", "is_extra")
    )
    header = enumerate([*HEADER.split(","), "loaded_at"], start=1)
    assert columns == [(position, name, position == 6) for position, name in header]
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("job", ["descriptive", "probabilistic", "predictive"])
def test_malformed_timestamp_fails_job_before_writing(spark, tmp_path, job):
    # The second timestamp is intentionally malformed.
    (tmp_path / "lines.csv").write_text(
        f"{HEADER}\n1,1,2024-01-01,MILK,1\n,,yesterday,MILK,1\n"
    )
    with pytest.raises(Exception, match="malformed timestamp: yesterday"):
        run(job, input=tmp_path / "lines.csv", output=tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_probabilistic_job_scores_with_fitted_models(
    spark, sample_dir, sample_csv, tmp_path, written
):
    run("probabilistic", input=sample_csv, output=tmp_path)
    assert_matches_sql(
        written("set_aside"), sample_dir, probabilistic_sql.NONPOSITIVE_MONETARY
    )
    assert_same_rows(
        written("purchase_model"), probabilistic.fit_bgnbd(spark, sample_dir)
    )
    convergence_df = written("convergence").select("model_name", "converged")
    assert rows_of(convergence_df) == [("BgNbd", True), ("GammaGamma", True)]

    models = read_value_models(spark, str(tmp_path))
    purchase_model = models.purchases
    spend_model = models.spend
    raw_fit_df = probabilistic.fit_gamma_gamma(spark, sample_dir).where(
        "variant = 'raw'"
    )
    assert_same_rows(
        raw_fit_df["p", "q", "v"], [(spend_model.p, spend_model.q, spend_model.v)]
    )
    buyers = probabilistic.positive_monetary(spark, sample_dir)
    assert_same_rows(
        written("scored_households"),
        discounted_clv(buyers, purchase_model, spend_model),
    )
    max_frequency, max_age = buyers.agg(F.max("frequency"), F.max("age_days")).first()
    assert written("probability_alive_matrix").count() == (max_frequency + 1) * (
        max_age + 1
    )


def test_probabilistic_job_handles_no_repeat_buyers(tmp_path, written):
    (tmp_path / "lines.csv").write_text(f"{HEADER}\n1,1,2024-01-01,MILK,1\n")
    run("probabilistic", input=tmp_path / "lines.csv", output=tmp_path)
    assert written("set_aside").first().reason == "no_repeat"
    for name in (
        "purchase_model",
        "spend_model",
        "probability_alive_matrix",
        "scored_households",
    ):
        assert written(name).isEmpty()


def test_predictive_job_writes_consistent_tables(
    sample_dir, sample_csv, tmp_path, written
):
    run(
        "predictive",
        input=sample_csv,
        output=tmp_path,
        trees=3,
        depth=2,
        folds=2,
        lift=0.2,
    )
    training_df = written("predictions").select("household_key", *FEATURES, *TARGETS)
    assert_matches_sql(training_df, sample_dir, features_sql.TRAINING_TABLE)
    predictions = written("predictions").toPandas()
    for model, score in (
        ("spend", "predicted_spend"),
        ("purchase", "purchase_probability"),
    ):
        assert predictions.sort_values(f"{model}_rank")[score].is_monotonic_decreasing
        test_rows = (~predictions[f"{model}_is_train"]).sum()
        assert written(f"{model}_setup").first().test_rows == test_rows
        tables = ("cross_validation", "metrics", "attributions", "feature_importance")
        assert [written(f"{model}_{name}").count() for name in tables] == [
            5,
            2,
            7 * test_rows,
            7,
        ]

    uplift = written("revenue_uplift").first().yearly_uplift
    assert uplift == pytest.approx(predictions.predicted_spend.sum() * 0.2 * 4)
    top_household_keys = tuple(predictions.household_key[predictions.spend_rank <= 20])
    category_counts_sql = f"""
        SELECT commodity_desc, count(*) FROM basket_lines
        WHERE household_key IN {top_household_keys} AND commodity_desc IS NOT NULL GROUP BY ALL
    """
    counts = written("top_categories").select("commodity_desc", "line_count")
    assert_same_rows(counts, run_sql(sample_dir, category_counts_sql))

    run("restate", warehouse=sample_dir, store=tmp_path)
    for _ in range(2):
        run("rescore", models=tmp_path, store=tmp_path, output=tmp_path)
    rescored = written("rescored").toPandas().groupby("change_kind")
    same, changed, new = map(rescored.get_group, ("same", "changed", "new"))
    assert list(same.predicted_spend) == pytest.approx(list(same.job_spend))
    assert list(same.purchase_probability) == pytest.approx(list(same.job_probability))
    join_keys = ["household_key", *FEATURES]
    assert [len(rows.merge(predictions, on=join_keys)) for rows in (same, changed)] == [
        len(same),
        0,
    ]
    assert new.job_spend.isna().all() and new.predicted_spend.notna().all()


def test_insufficient_history_produces_no_model(spark, small_shop, tmp_path, written):
    march_lines = small_shop.where("month(ts) = 3")
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    assert registry.retrain(march_lines) == []
    with pytest.raises(LookupError, match="no models"):
        registry.serving_paths()

    write_transactions(march_lines, str(tmp_path / "csv"))
    run("predictive", input=tmp_path / "csv", output=tmp_path, folds=2)
    assert written("model_trees").isEmpty() and written("predictions").isEmpty()
    with pytest.raises(LookupError, match="no households to learn from"):
        run_rescoring_job(small_shop, str(tmp_path), str(tmp_path))


def test_tuning_writes_best_models_and_hyperparameters(sample_dir, tmp_path, written):
    run("tune", warehouse=sample_dir, output=tmp_path, trees=2, depths=1)
    tree_counts = written("model_trees").groupBy("model_name").count()
    assert written("candidates").count() == 8
    assert_same_rows(
        tree_counts, written("settings").select("model_name", "tree_count")
    )


def test_clv_jobs_support_string_keys(small_shop, tmp_path, written):
    keys = {key: concat(lit("K"), key) for key in ("household_key", "basket_id")}
    write_transactions(small_shop.withColumns(keys), str(tmp_path / "csv"))
    options = {"input": tmp_path / "csv", "output": tmp_path, "key_type": "string"}
    run("descriptive", **options)
    run("probabilistic", **options)
    run("predictive", **options, trees=1, depth=1, folds=2)
    for name, count in (
        ("customer_summary", 5),
        ("scored_households", 2),
        ("predictions", 4),
    ):
        expected = [(f"K{number}",) for number in range(1, count + 1)]
        assert rows_of(written(name).select("household_key")) == expected


def test_worse_model_is_registered_but_not_promoted(spark, medium_dir, tmp_path):
    lines = read_lines(spark, medium_dir)
    registry = ModelRegistry(spark, str(tmp_path))
    baseline_settings = replace(SMALL_MODEL_SETTINGS, trees=1, depth=0)
    registry.retrain(lines, baseline_settings, as_of=datetime(2025, 3, 1))
    promoted_entries = registry.retrain(
        lines, SMALL_MODEL_SETTINGS, as_of=datetime(2025, 5, 1)
    )
    registry.retrain(lines, baseline_settings)
    assert registry.retrain(lines, SMALL_MODEL_SETTINGS) == []
    with pytest.raises(ValueError, match="another split"):
        registry.retrain(lines, replace(SMALL_MODEL_SETTINGS, seed=1))

    log = registry.log.read()
    decisions = [(1, True, 1), (2, True, 2), (3, False, 2)]
    assert_same_rows(
        log.select("version", "promoted", "serving_version"), decisions * 2
    )
    assert registry.serving_paths() == {
        entry.model_name: entry.path for entry in promoted_entries
    }
    assert all(Path(row.path, "metadata").exists() for row in log.collect())


def test_scheduled_retraining_uses_point_in_time_data(spark, sample_dir):
    log = learning.scheduled_model_retraining(spark, sample_dir).collect()
    assert sorted(row.version for row in log) == [1, 1, 2, 2, 3, 3]
    for row in log:
        count_sql = f"""
            WITH loaded AS (FROM basket_lines WHERE loaded_at <= TIMESTAMP '{row.loaded_through}')
            SELECT count(DISTINCT household_key) FROM loaded
            WHERE ts < (SELECT max(ts) - INTERVAL 90 DAY FROM loaded)
        """
        assert rows_of(run_sql(sample_dir, count_sql)) == [
            (row.train_rows + row.test_rows,)
        ]
        assert row.promoted == (row.version == 1 or row.loss < row.serving_loss)


def test_forecast_and_nightly_scoring_can_use_serving_models(
    sample_dir, tmp_path, written
):
    paths = {"warehouse": sample_dir, "store": tmp_path / "registry"}
    with pytest.raises(LookupError, match="retrain first"):
        run("forecast", **paths, output=tmp_path)
    run("retrain", **paths, trees=2, depth=2)
    run("forecast", **paths, output=tmp_path)
    households_sql = f"SELECT household_key FROM ({probabilistic_sql.RFM_SUMMARY})"
    assert_matches_sql(
        written("forecast").dropna().select("household_key"), sample_dir, households_sql
    )

    run("score", warehouse=sample_dir, store=tmp_path, registry=paths["store"])
    assert_same_rows(written("scores").drop("as_of_date"), written("forecast"))


def test_maintenance_commands_populate_stores(spark, dirty_dir, tmp_path, written):
    run("ingest", warehouse=dirty_dir, store=tmp_path)
    lines = ExportStore(spark, str(tmp_path)).read()
    assert_matches_sql(lines, dirty_dir, streams_sql.INGESTED_RECORDS)

    run("restate", "--compact", warehouse=dirty_dir, store=tmp_path)
    history = PurchaseHistory(spark, str(tmp_path / "history"))
    assert all(len(table.commits()) == 1 for table in history.tables)
    assert_matches_sql(history.read(), dirty_dir, maintenance_sql.MERGED_HISTORY)

    run("score", warehouse=dirty_dir, store=tmp_path, as_of="2024-06-01")
    run("snapshots", warehouse=dirty_dir, store=tmp_path, quarters=2)
    assert (tmp_path / "scores" / "as_of_date=2024-06-01").exists()
    assert written("snapshots").select("cutoff").distinct().count() == 2


def test_export_file_ingestion_is_idempotent(spark, tmp_path):
    # The last record is intentionally malformed.
    (tmp_path / "north.csv").write_text(
        f"{HEADER}\n1,1,2024-01-01,MILK,1\n1,1,never,MILK,1\n"
    )
    for _ in range(2):
        run("ingest", input=tmp_path / "north.csv", store=tmp_path / "store")
    store = ExportStore(spark, str(tmp_path / "store"))
    assert rows_of(store.lines.read()["file_name", "line_no"]) == [("north.csv", 2)]
    assert rows_of(store.quarantine.read()["line_no", "reason"]) == [(3, "bad_time")]


@pytest.mark.parametrize(
    "job, option",
    [
        ("probabilistic", "months"),
        ("predictive", "folds"),
        ("predictive", "horizon_days"),
    ],
)
def test_rejects_invalid_settings_before_reading_input(spark, tmp_path, job, option):
    with pytest.raises(ValueError, match=option):
        run(job, input=tmp_path / "missing", output=tmp_path, **{option: 0})


def test_stream_command_tracks_actuals_against_frozen_forecast(
    spark, sample_dir, tmp_path
):
    store_dir = tmp_path / "store"
    input_dir = tmp_path / "inbox"
    read_lines(spark, sample_dir).repartition(2).write.parquet(str(input_dir))
    cutoff = run_sql(sample_dir, features_sql.TEMPORAL_CUTOFFS)["cutoff"][0].as_py()
    run("fix-forecast", warehouse=sample_dir, store=store_dir, cutoff=cutoff)
    run(
        "stream",
        "forecast-tracking",
        input=input_dir,
        store=store_dir,
        files_per_batch=1,
    )
    result = ForecastTrackingStream(spark, str(store_dir)).result()
    assert_matches_sql(result, sample_dir, streams_sql.FORECAST_VS_ACTUAL_SALES)


def test_query_command_prints_or_saves_results(sample_dir, tmp_path, written, capsys):
    run("query", "population_clv", warehouse=sample_dir)
    assert "clv_churn_method" in capsys.readouterr().out
    run("query", "cohort_clv", warehouse=sample_dir, save_as=tmp_path / "cohorts")
    assert_matches_sql(written("cohorts"), sample_dir, descriptive_sql.COHORT_CLV)


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__}" in help_text for name, query in QUERIES.items()
    )
