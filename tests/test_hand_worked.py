"""Test queries against results calculated by hand from their definitions. All data is synthetic."""

import math
from collections.abc import Callable
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import DataFrame

from tests.made_up import SMALL_SHOP
from tests.support import assert_same_rows, make_line, parse_timestamp, write_warehouse
from tillworth.operators.metrics import classification_metrics, regression_metrics
from tillworth.plans import descriptive, features, probabilistic, scoring
from tillworth.reporting import create_small_dataframe

# Household 4 is missing from the households table, and household 6 has no purchases.
REGISTER = [
    (1, " Web ", Decimal("5.25")),
    (2, "WEB", Decimal("0.00")),
    (3, "", None),
    (5, "flyer", Decimal("3.76")),
    (6, "flyer", Decimal("0.00")),
]


def make_stump(model_name: str, left_value: float, right_value: float) -> tuple:
    """Build a decision stump that separates households 1 and 2 (frequency >= 5) from 3 and 4."""
    split = {
        "feature": "frequency",
        "threshold": 5.0,
        "left_child": 1,
        "right_child": 2,
    }
    leaves = [{"cover": 1, "leaf_value": value} for value in (left_value, right_value)]
    return len(model_name), model_name, [split | {"cover": 2}, *leaves]


def expected_formula_row(
    sales: float, baskets: float, churn: float, days: int
) -> tuple:
    """Return the CLV formula inputs followed by the expected churn- and lifetime-based CLV.

    SMALL_SHOP's mean basket values are 28.50, 5.40, 40, 6 and 25, over 6, 5, 1, 2 and 1 baskets.
    """
    profit = 0.15 * sales * baskets
    lifetime_clv = 5 * profit / (days / 365) if days else None
    return (
        float(sales),
        float(baskets),
        float(churn),
        days,
        profit / (churn + 0.001),
        lifetime_clv,
    )


def probability_alive(frequency: int, recency: int, age: int) -> float:
    odds = (
        0.793
        / (1.426 + frequency)
        * ((30.898 + age) / (30.898 + recency)) ** (0.243 + frequency)
    )
    return 1 / (1 + odds)


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    def run_query(query: Callable, **overrides: list) -> DataFrame:
        trees = [
            make_stump("spend", 1.0, 9.0),
            make_stump("purchase", 0.0, math.log(3)),
        ]
        default_tables = {
            "basket_lines": SMALL_SHOP,
            "households": REGISTER,
            "model_trees": trees,
        }
        return query(spark, write_warehouse(tmp_path, **default_tables | overrides))

    return run_query


def test_weekly_category_sales(run):
    lines = [
        make_line(1, 1, "2024-01-07 23:59:59", "MILK", "2.00"),
        *[make_line(None, None, "2024-01-15", "MILK", "-0.50")] * 2,
        make_line(1, 1, "2024-01-08", "milk", None),
        make_line(1, 1, "2024-01-08", None),
        make_line(1, 1, None, "BREAD"),
    ]
    expected = [
        ("MILK", date(2024, 1, 7), 1, 2.0),
        ("MILK", date(2024, 1, 14), 0, 0.0),
        ("MILK", date(2024, 1, 21), 2, -1.0),
        ("milk", date(2024, 1, 14), 1, 0.0),
    ]
    assert_same_rows(
        run(descriptive.weekly_category_sales, basket_lines=lines), expected
    )


def test_channel_clv_net_of_cost(run):
    web = expected_formula_row(16.95, 5.5, 0.5, 179)
    flyer = expected_formula_row(25, 1, 1, 0)
    expected = [
        ("web", 2, *web, 2.625, web[4] - 2.625, web[5] - 2.625),
        ("flyer", 1, *flyer, 3.76, flyer[4] - 3.76, None),
        ("unknown", 2, *expected_formula_row(23, 1.5, 1, 1), None, None, None),
    ]
    assert_same_rows(run(descriptive.channel_clv_net_of_cost), expected)


def test_channel_payback(run):
    # Household 1 breaks even exactly after 62 days, 2 pays back immediately, and 5 is a cent short.
    expected = [("web", 2, 2, 1.0, 31.0), ("flyer", 2, 0, 0.0, None)]
    assert_same_rows(run(descriptive.channel_payback), expected)


def test_clv_by_first_category(run):
    # Ties for the first line go to the highest sales value; a line with no basket ID adds no sales.
    tied = [
        make_line(3, None, "2024-03-01 08:00", *item)
        for item in (("ALE", "39.00"), ("A", None))
    ]
    expected = [
        ("MILK", 3, *expected_formula_row((28.5 + 5.4 + 25) / 3, 4, 2 / 3, 179)),
        ("WINE", 1, *expected_formula_row(40, 1, 1, 0)),
        ("BREAD", 1, *expected_formula_row(6, 2, 1, 1)),
    ]
    result = run(descriptive.clv_by_first_category, basket_lines=SMALL_SHOP + tied)
    assert_same_rows(result, expected)


def test_clv_sensitivity(run):
    cohorts = {
        "2024-01": (16.95 * 5.5, 179, {2: 0.0, 5: 0.5, 10: 1.0}),
        "2024-03": (23 * 1.5, 1, {2: 1.0, 5: 1.0, 10: 1.0}),
        "2024-04": (25, 0, {2: 1.0, 5: 1.0, 10: 1.0}),
    }
    expected = []
    for month, threshold, margin, years in product(
        cohorts, (2, 5, 10), (10, 15, 20), (3, 5, 7)
    ):
        sales, days, churn = cohorts[month]
        profit = sales * margin / 100
        rate = churn[threshold]
        clv_values = profit / (rate + 0.001), (
            years * profit * 365 / days if days else None
        )
        expected.append((month, threshold, margin, years, rate, *clv_values))
    assert_same_rows(run(descriptive.clv_sensitivity), expected)


def test_cohort_clv_from_orders(run):
    dates = ["2024-01-31 12:00", "2024-02-10 11:00", None, "2024-03-01", "2020-01-01"]
    orders = [
        (key, 8 if key == 4 else 7, parse_timestamp(text))
        for key, text in enumerate(dates, start=1)
    ]
    prices = [
        (1, 0.125),
        (1, 0.125),
        (2, math.nan),
        (3, 5.74),
        (4, -0.125),
        (4, 1e16),
        (9, 50.0),
    ]
    expected = [
        ("2024-01", 1, *expected_formula_row(2, 3, 1, 9)),
        ("2024-03", 1, *expected_formula_row(-0.13, 1, 1, 0)),
    ]
    result = run(descriptive.cohort_clv_from_orders, orders=orders, lineitem=prices)
    assert_same_rows(result, expected)


def test_rfm_segments(run):
    expected = [
        (1, 0, 6, 171.0, 5, 5, 5, "555"),
        (2, 92, 3, 27.0, 3, 4, 3, "343"),
        (3, 120, 1, 40.0, 1, 1, 4, "114"),
        (4, 114, 2, 12.0, 2, 3, 1, "231"),
        (5, 75, 1, 25.0, 4, 1, 2, "412"),
    ]
    assert_same_rows(run(descriptive.rfm_segments), expected)


def test_recent_activity_features(run):
    expected = [
        (1, 14, 2, 12.0, 16.0),
        (1, 28, 3, 32.0, 36.0),
        (2, 14, 2, 18.0, 18.0),
        (2, 28, 2, 18.0, 18.0),
        (4, 28, 2, 12.0, 12.0),
    ]
    assert_same_rows(run(features.recent_activity_features), expected)


def test_rfm_from_events(run):
    events = [
        ("2024-01-01 23:00", 1, "purchase", 99.0),
        *[("2024-01-02 01:00", 1, "purchase", 0.125)] * 2,
        ("2024-01-05", 1, "purchase", math.nan),
        ("2024-01-03", 2, "purchase", 4.0),
        ("2024-01-11", None, "purchase", 1.0),
        ("2024-02-01", 2, "Purchase", 1.0),
        (None, 3, "purchase", 1.0),
    ]
    rows = [(1, parse_timestamp(ts), *rest) for ts, *rest in events]
    expected = [(1, 2, 4, 10, 0.13), (2, 0, 0, 8, 0.0)]
    assert_same_rows(run(probabilistic.rfm_from_events, events=rows), expected)


def test_frequency_spend_correlation(run):
    # Frequencies 1, 1, 4 rank as 1.5, 1.5, 3, and mean spends 1, 3, 2 rank as 1, 3, 2.
    # The second case uses mean spends 1, 2, 6.
    def make_purchase_lines(means: tuple) -> list:
        return [
            make_line(key, day, f"2024-01-0{day + 1}", value=mean)
            for key, (frequency, mean) in enumerate(zip((1, 1, 4), means))
            for day in range(frequency + 1)
        ]

    for means, expected in {
        ("1", "3", "2"): (3, 0.0, 0.0),
        ("1", "2", "6"): (3, 9 / math.sqrt(6 * 14), 1.5 / math.sqrt(1.5 * 2)),
        ("1", "2", "0"): (2, None, None),
    }.items():
        result = run(
            probabilistic.frequency_spend_correlation,
            basket_lines=make_purchase_lines(means),
        )
        assert_same_rows(result, [expected])


def test_active_base_history(run):
    visits = [
        (None, "2023-12-31"),
        (1, "2024-01-21"),
        (1, "2024-01-23"),
        (2, "2024-04-10"),
    ]
    lines = [make_line(household, 1, ts) for household, ts in visits]
    expected = [
        (date(2023, 12, 31), 0, 0.0, 0),
        (date(2024, 1, 31), 1, probability_alive(1, 2, 10), 0),
        (date(2024, 2, 29), 1, probability_alive(1, 2, 39), 0),
        (date(2024, 3, 31), 1, probability_alive(1, 2, 70), 1),
        (date(2024, 4, 10), 2, probability_alive(1, 2, 80) + 1, 1),
    ]
    assert_same_rows(
        run(probabilistic.active_base_history, basket_lines=lines), expected
    )


def test_win_back_list(run):
    categories_by_household = {7: ("MILK", "BREAD"), 6: (None, None)}
    lines = [
        make_line(None, 1, "2024-04-10"),
        make_line(8, 1, "2024-01-01", value="99.00"),
    ] + [
        make_line(key, 1, ts, category, "5.00")
        for key, categories in categories_by_household.items()
        for ts, category in zip(("2024-01-01", "2024-01-03"), categories)
    ]
    p_alive = probability_alive(1, 2, 100)
    expected = [(6, p_alive, 98, 10.0, None, 1), (7, p_alive, 98, 10.0, "BREAD", 2)]
    assert_same_rows(run(probabilistic.win_back_list, basket_lines=lines), expected)


def test_customer_equity_scenarios(run):
    def expected_purchases(days: int) -> float:
        z, term, series = days / (40.898 + days), 1.0, 0.0
        for n in range(2000):
            series += term
            term *= (1.243 + n) * (3.426 + n) / (3.219 + n) * z / (n + 1)
        return (
            probability_alive(1, 10, 10)
            * 3.219
            / -0.207
            * (1 - (1 - z) ** 1.243 * series)
        )

    dates = ("2024-01-01", "2024-01-11")
    lines = [make_line(key, 1, day, value="20.00") for key in (1, 2) for day in dates]
    spend = 6.25 * (15.44 + 20) / (6.25 + 2.74)
    expected = []
    for months, discount_pct in product((3, 6, 12), (0, 1, 2)):
        discounted_sales = spend * sum(
            (expected_purchases(30 * month) - expected_purchases(30 * month - 30))
            / (1 + discount_pct / 100) ** month
            for month in range(1, months + 1)
        )
        expected.append(
            (
                "2024-01",
                months,
                discount_pct,
                2,
                2 * discounted_sales,
                0.15 * discounted_sales,
            )
        )
    one_time_purchase = make_line(3, 1, "2023-12-01")
    result = run(
        probabilistic.customer_equity_scenarios,
        basket_lines=[*lines, one_time_purchase],
    )
    assert_same_rows(result, expected)


def test_purchase_gains(run):
    # Only household 1 purchases in the holdout period; it ties with 2 on score and ranks first.
    expected = [
        (1, 1, 1, 0.75, 1.0, 4.0, 1.0),
        (3, 1, 0, 0.75, 0.0, 0.0, 1.0),
        (6, 1, 0, 0.5, 0.0, 0.0, 1.0),
        (8, 1, 0, 0.5, 0.0, 0.0, 1.0),
    ]
    assert_same_rows(run(scoring.purchase_gains), expected)
    no_repeat_lines = [make_line(1, 1, "2024-01-01"), make_line(None, 1, "2024-12-01")]
    result = run(scoring.purchase_gains, basket_lines=no_repeat_lines)
    assert_same_rows(result, [(1, 1, 0, 0.5, 0.0, None, None)])


def test_category_lift_by_value(run):
    # Household 1 is the top decile, with 8 of the 15 lines that have a category.
    expected = [
        ("MILK", 6, 4, 1, (4 / 8) / (6 / 15)),
        ("BREAD", 5, 2, 1, (2 / 8) / (5 / 15)),
        ("EGGS", 2, 1, 1, (1 / 8) / (2 / 15)),
        ("WINE", 2, 1, 1, (1 / 8) / (2 / 15)),
    ]
    assert_same_rows(run(scoring.category_lift_by_value), expected)


def test_scoring_drift(run):
    # Frequencies shift from 1, 2, 5, 6 to 1, 1, 2, 5, 8; the bin edges are the baseline values.
    bin_counts = zip((1.5, 1.5, 1.5, 1.5, 0.5), (2.5, 1.5, 1.5, 0.5, 1.5))
    psi = sum(
        (c / 7.5 - b / 6.5) * math.log(c / 7.5 / (b / 6.5)) for b, c in bin_counts
    )
    result = run(scoring.scoring_drift_report).where("variable_name = 'frequency'")
    assert_same_rows(result, [("frequency", 4, 5, 3.5, 3.4, 0.2, psi)])


def test_kappa_and_mcc(spark):
    outcomes = {
        "mixed": [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4,
        "all": [(1, 1)] * 2,
    }
    rows = [
        (group, *pair, float(pair[1]))
        for group, pairs in outcomes.items()
        for pair in pairs
    ]
    schema = "group string, sales_90_flag int, predicted_flag int, log_odds double"
    metrics = classification_metrics(
        create_small_dataframe(spark, rows, schema), ["group"]
    )
    expected = [
        ("mixed", (0.7 - 0.5) / (1 - 0.5), 10 / math.sqrt(600)),
        ("all", None, None),
    ]
    assert_same_rows(metrics.select("group", "kappa", "mcc"), expected)


def test_rmsle_and_mape(spark):
    rows = [
        ("mixed", 3.0, 1.0),
        ("mixed", -1.0, -7.0),
        ("mixed", 0.0, 1.0),
        ("none", 0.0, -3.0),
    ]
    schema = "group string, sales_90_value double, predicted_spend double"
    metrics = regression_metrics(create_small_dataframe(spark, rows, schema), ["group"])
    expected = [
        ("mixed", math.sqrt(2) * math.log(2), (2 / 3 + 6) / 2),
        ("none", math.log(4), None),
    ]
    assert_same_rows(metrics.select("group", "rmsle", "mape"), expected)
