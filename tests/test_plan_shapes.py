"""Tests for the physical plan properties that determine whether a query scales."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.support import configured
from tillworth.cli import QUERIES
from tillworth.plans import descriptive, estimates, features, probabilistic, scoring

READ_ONLY_MODULES = {
    module.__name__
    for module in (descriptive, probabilistic, features, scoring, estimates)
}
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
SINGLE_PARTITION_WINDOW = re.compile(
    r"Window \[.*\n(?:.*Sort \[.*\n)?.*Exchange SinglePartition"
)


def scanned_columns(plans: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", scan)
        for scan in re.findall(r"ReadSchema: struct<(.*)>", plans)
    ]


@pytest.fixture
def plans_of(spark, sample_dir, monkeypatch, capsys) -> Callable[[Callable], str]:
    """Capture the physical plans of a query's result and its intermediate checkpoints and collects."""
    dataframe_class = type(spark.range(1))

    def wrap_with_explain(action: Callable) -> Callable:
        return lambda df, *args: df.explain() or action(df, *args)

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            dataframe_class, name, wrap_with_explain(getattr(dataframe_class, name))
        )

    def capture_plans(query: Callable[..., DataFrame]) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return capture_plans


def test_pattern_detects_single_partition_window(plans_of):
    window_expr = "row_number() OVER (ORDER BY -id)"
    assert SINGLE_PARTITION_WINDOW.search(
        plans_of(lambda spark, _: spark.range(9).selectExpr(window_expr))
    )


@pytest.mark.parametrize(
    "query", [q for q in QUERIES.values() if q.__module__ in READ_ONLY_MODULES]
)
def test_no_cross_join_row_wise_udf_or_single_partition_window(plans_of, query):
    plans = plans_of(query)
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plans] == []
    assert not SINGLE_PARTITION_WINDOW.search(plans)
    assert "EvalPython" not in plans or query.__module__ == scoring.__name__


@pytest.mark.parametrize(
    "query, columns",
    [
        (descriptive.monthly_sales, "ts sales_value"),
        (descriptive.cohort_clv, "household_key basket_id ts sales_value"),
        (descriptive.clv_sensitivity, "household_key basket_id ts sales_value"),
        (descriptive.clv_month_end_history, "household_key basket_id ts sales_value"),
        (descriptive.customer_value_deciles, "household_key basket_id sales_value"),
        (descriptive.rfm_segments, "household_key ts sales_value"),
        (probabilistic.active_base_history, "household_key ts"),
        (probabilistic.bgnbd_penalty_sweep, "household_key ts sales_value"),
        (estimates.approx_trailing_households, "household_key ts"),
        (estimates.approx_heavy_households, "household_key"),
        (estimates.clv_bootstrap_interval, "household_key basket_id sales_value"),
    ],
)
def test_lines_are_scanned_once_with_column_pruning(plans_of, query, columns):
    assert scanned_columns(plans_of(query)) == [columns.split()]


@pytest.mark.parametrize("query", [features.training_table, features.combine_features])
def test_features_use_one_scan_after_cutoff_lookup_and_no_join(plans_of, query):
    plans = plans_of(query)
    assert scanned_columns(plans) == [["ts"], ["household_key", "ts", "sales_value"]]
    assert "Join" not in plans


@pytest.mark.parametrize(
    "query", [descriptive.customer_value_deciles, scoring.top_customer_categories]
)
def test_two_rankings_share_one_range_shuffle(plans_of, query):
    assert plans_of(query).count("Exchange rangepartitioning") == 1


def test_lookback_filter_is_pushed_down_to_file_scan(plans_of):
    plans = plans_of(features.recent_activity_features)
    assert re.search(r"PushedFilters: .*LessThan\(ts,.*GreaterThanOrEqual\(ts,", plans)


def test_top_n_limit_is_applied_before_shuffle(plans_of):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial", plans_of(scoring.top_customers)
    )
    assert "TakeOrderedAndProject(limit=20" in plans_of(scoring.customer_transactions)


@pytest.mark.parametrize(
    "query, walks",
    [
        (scoring.score_households, 2),
        (scoring.revenue_uplift, 1),
        (scoring.feature_importance, 2),
    ],
)
def test_each_required_ensemble_is_evaluated_once(plans_of, query, walks):
    assert len(re.findall(r"(?:leaf_sum|attributions)\(", plans_of(query))) == walks
