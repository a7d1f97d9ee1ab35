"""Test approximate metrics against exact results."""

import math

import numpy as np
import pytest

from tests.support import assert_same_rows, rows_of, run_sql
from tillworth.operators import sketches
from tillworth.plans import estimates
from tillworth.plans.descriptive_sql import (
    BASKET_TOTALS,
    CUSTOMER_SUMMARY,
    POPULATION_CLV,
)

EXACT_ACTIVE_SQL = """
SELECT commodity_desc, period_name, count(*), count(DISTINCT household_key)
FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS period_name
      FROM basket_lines)
WHERE household_key IS NOT NULL AND ts IS NOT NULL AND commodity_desc IS NOT NULL GROUP BY ALL
"""
EXACT_TRAILING_SQL = """
WITH visits AS (
    SELECT DISTINCT household_key, ts::DATE AS day FROM basket_lines WHERE household_key IS NOT NULL
), dates AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS as_of FROM visits
), windows AS (SELECT as_of, unnest([14, 28, 90]) AS days FROM dates)
SELECT as_of, days, count(DISTINCT household_key)
FROM windows LEFT JOIN visits ON day <= as_of AND day > as_of - days GROUP BY ALL
"""


@pytest.fixture(params=["medium_dir", "dirty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query, sql",
    [
        (estimates.approx_active_households, EXACT_ACTIVE_SQL),
        (estimates.approx_trailing_households, EXACT_TRAILING_SQL),
    ],
    ids=["active", "trailing"],
)
def test_approx_distinct_households_are_within_tolerance(spark, data_dir, query, sql):
    estimated = rows_of(query(spark, data_dir))
    exact = rows_of(run_sql(data_dir, sql))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, count) in zip(estimated, exact):
        assert abs(estimate - count) <= 0.05 * count


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    baskets = run_sql(data_dir, BASKET_TOTALS).to_pandas().dropna(subset="ts")
    by_month = baskets.total_sales_basket.groupby(baskets.ts.dt.strftime("%Y-%m"))
    groups = {"all": baskets.total_sales_basket, **dict(list(by_month))}
    rows = estimates.approx_basket_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(groups)
    for period, percentile, count, value in rows:
        totals = groups[period]
        rank_tolerance = 1 + 0.001 * count
        assert count == len(totals) and (totals == value).any()
        assert (totals < value).sum() + 1 - rank_tolerance <= count * percentile / 100
        assert (totals <= value).sum() + rank_tolerance >= count * percentile / 100


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "IF(id % 3 = 0, -1, IF(id % 300 < 3, -2, IF(id % 300 = 4, -3, id)))"
    lines = spark.range(600_000, numPartitions=6).selectExpr(
        f"{key_expr} AS household_key"
    )
    heavy_hitters = {
        row.household_key: row
        for row in sketches.approx_heavy_hitter_households(lines).collect()
    }
    assert set(heavy_hitters) == {-1, -2}
    for key, expected_lines in ((-1, 200_000), (-2, 4_000)):
        assert heavy_hitters[key].total_lines == 600_000
        assert abs(heavy_hitters[key].approx_lines - expected_lines) <= 0.0003 * 600_000


def test_heavy_hitters_match_reference_sql(spark, data_dir):
    sql = """
        SELECT household_key, count(*) AS lines, (sum(lines) OVER ())::BIGINT AS everything
        FROM basket_lines WHERE household_key IS NOT NULL GROUP BY 1
        QUALIFY lines >= 0.0045 * everything
    """
    assert_same_rows(
        estimates.approx_heavy_households(spark, data_dir), run_sql(data_dir, sql)
    )


@pytest.mark.parametrize("warehouse", ["sample_dir", "medium_dir"])
def test_confidence_intervals_match_reference_bootstrap(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    customers = run_sql(data_dir, CUSTOMER_SUMMARY).to_pandas()
    indices = np.random.default_rng(1).integers(
        len(customers), size=(4000, len(customers))
    )
    sales = customers.avg_sales.to_numpy()[indices]
    baskets = customers.frequency.to_numpy()[indices]
    churn = (baskets <= 5).mean(1)
    resampled = {
        "average_sales": sales.mean(1),
        "average_purchase_freq": baskets.mean(1),
        "churn_rate": churn,
        "clv_churn_method": 0.15 * sales.mean(1) * baskets.mean(1) / (churn + 0.001),
    }
    exact = run_sql(data_dir, POPULATION_CLV).to_pylist()[0]
    rows = rows_of(estimates.clv_bootstrap_interval(spark, data_dir))
    assert [row[0] for row in rows] == sorted(resampled)
    for metric, estimate, std_error, lower, upper in rows:
        assert math.isclose(estimate, exact[metric], rel_tol=1e-12)
        assert std_error == pytest.approx(resampled[metric].std(), rel=0.12)
        assert (lower, upper) == pytest.approx(
            (estimate - 1.96 * std_error, estimate + 1.96 * std_error)
        )
    assert rows == rows_of(estimates.clv_bootstrap_interval(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_active_households,
        estimates.approx_trailing_households,
        estimates.approx_basket_quantiles,
        estimates.approx_heavy_households,
        estimates.clv_bootstrap_interval,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
