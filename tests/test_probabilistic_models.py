"""Tests for the model formulas against worked examples and an 80-digit reference implementation."""

import math
from dataclasses import astuple, replace
from datetime import date
from decimal import Decimal, localcontext

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull

from tests.support import assert_same_rows
from tillworth.functions.special import log_gamma
from tillworth.models import valuation
from tillworth.models.bgnbd import BgNbd
from tillworth.models.gamma_gamma import GammaGamma
from tillworth.models.newton import log_gamma_derivatives
from tillworth.models.valuation import PUBLISHED_PURCHASE_MODEL, PUBLISHED_SPEND_MODEL
from tillworth.operators.rfm import RFM_COLUMNS, filter_positive_monetary, rfm_summary
from tillworth.reporting import create_small_dataframe
from tillworth.settings import ProbabilisticSettings

HISTORY_SCHEMA = "frequency bigint, recency double, age_days double"
WEEKLY_MODEL = BgNbd(r=0.243, alpha=4.414, a=0.793, b=2.426)


def exact_purchases_if_alive(model: BgNbd, x: int, age: float, days: int) -> float:
    """Evaluate the BG/NBD paper's formula by directly summing the Gauss hypergeometric series."""
    with localcontext(prec=80):
        r, alpha, a, b = map(Decimal, astuple(model))
        a += Decimal("1e-30")
        z = days / (alpha + Decimal(age) + days)
        c = a + b + x - 1
        term, series, n = Decimal(1), Decimal(0), 0
        while abs(term) > abs(series) * Decimal("1e-55"):
            series += term
            term *= (r + x + n) * (b + x + n) / ((c + n) * (n + 1)) * z
            n += 1
        return float(c / (a - 1) * (1 - (1 - z) ** (r + x) * series))


def test_rfm_summary_matches_expected_values(small_shop):
    expected = [
        (1, 5, 180, 180, 31.2),
        (2, 2, 79, 171, 9.0),
        (3, 0, 0, 120, 0.0),
        (4, 1, 2, 116, 0.0),
        (5, 0, 0, 75, 0.0),
    ]
    assert_same_rows(rfm_summary(small_shop).select(*RFM_COLUMNS), expected)


def test_rfm_summary_excludes_lines_after_observation_end(small_shop):
    expected = [(1, 1, 62, 63, 20.0), (2, 0, 0, 54, 0.0), (3, 0, 0, 3, 0.0)]
    assert_same_rows(
        rfm_summary(small_shop, date(2024, 3, 4)).select(*RFM_COLUMNS), expected
    )


def test_log_gamma_over_many_orders_of_magnitude(spark):
    points = [(10.0 ** (power / 2),) for power in range(-20, 17)]
    df = create_small_dataframe(spark, points, "z double").withColumn(
        "value", log_gamma(col("z"))
    )
    expected = [(z, math.lgamma(z)) for (z,) in points]
    assert_same_rows(df, expected, relative=1e-14, absolute=1e-13)


def test_log_gamma_derivatives_at_known_points():
    _, digamma, trigamma = log_gamma_derivatives(np.array([0.5, 1.0]))
    assert digamma == pytest.approx(
        [-np.euler_gamma - math.log(4), -np.euler_gamma], rel=1e-12
    )
    assert trigamma == pytest.approx([math.pi**2 / 2, math.pi**2 / 6], rel=1e-12)


def test_purchase_model_on_worked_examples(spark):
    expected = [
        (2, 30.43, 38.86, -9.4586063, 0.7265786, 1.2260282),
        (1, 1.71, 38.86, -4.4690933, 0.2121010, 0.2031870),
        (0, 0.0, 38.86, -0.5547133, 1.0, 0.1950981),
        (7, 29.43, 38.86, -21.8632763, 0.6417563, 3.3370533),
    ]
    scored = create_small_dataframe(
        spark, [row[:3] for row in expected], HISTORY_SCHEMA
    ).select(
        "*",
        WEEKLY_MODEL.log_likelihood(),
        WEEKLY_MODEL.probability_alive(),
        WEEKLY_MODEL.expected_purchases(39),
    )
    assert_same_rows(scored, expected, absolute=1e-7)


def test_spend_model_on_worked_examples(spark):
    expected = [
        (2, 22.35, -3.5513168, 24.6637139),
        (1, 11.77, -3.7377097, 18.9168521),
        (7, 73.74, -6.0548673, 71.4696709),
    ]
    schema = "frequency int, monetary_value double"
    spend_df = create_small_dataframe(spark, [row[:2] for row in expected], schema)
    model = PUBLISHED_SPEND_MODEL
    scored = spend_df.select(
        "*", model.log_likelihood(), model.expected_average_sales()
    )
    assert_same_rows(scored, expected, absolute=1e-7)


@pytest.mark.parametrize(
    "model",
    [
        PUBLISHED_PURCHASE_MODEL,
        replace(PUBLISHED_PURCHASE_MODEL, a=1.0),
        BgNbd(r=0.8, alpha=0.5, a=0.25, b=0.75),
        BgNbd(r=1.2, alpha=290.0, a=1e-10, b=1e-4),
        BgNbd(r=2.0, alpha=10.0, a=50.0, b=500.0),
        BgNbd(r=11.9, alpha=20.0, a=0.1, b=0.3),
        BgNbd(r=400.0, alpha=800.0, a=0.5, b=9.0),
    ],
    ids=str,
)
def test_expected_purchases_match_reference_for_extreme_inputs(spark, model):
    households = [(0, 0.0), (0, 900.0), (1, 1.0), (30, 30.0), (5000, 5000.0)]
    cases = [(x, age, days) for x, age in households for days in (1, 90, 1095)]
    df = create_small_dataframe(
        spark, cases, "frequency bigint, age_days double, days int"
    )
    expected = [(*case, exact_purchases_if_alive(model, *case)) for case in cases]
    assert_same_rows(
        df.select("*", model.expected_purchases_if_alive(col("days"))), expected
    )


def test_expected_purchases_are_zero_for_zero_horizon(spark):
    df = create_small_dataframe(spark, [(3, 5.0, 9.0)], HISTORY_SCHEMA)
    assert df.select(WEEKLY_MODEL.expected_purchases(0)).first()[0] == 0


def test_churned_daily_buyer_has_finite_scores(spark):
    model = PUBLISHED_PURCHASE_MODEL
    p_alive, purchases, log_likelihood = (
        create_small_dataframe(spark, [(5000, 5000.0, 9000.0)], HISTORY_SCHEMA)
        .select(
            model.probability_alive(),
            model.expected_purchases(90),
            model.log_likelihood(),
        )
        .first()
    )
    assert p_alive == purchases == 0
    assert math.isfinite(log_likelihood)


def test_discounted_clv_matches_expected_values(small_shop):
    buyers = filter_positive_monetary(rfm_summary(small_shop)).select(*RFM_COLUMNS)
    scored = valuation.discounted_clv(
        buyers, PUBLISHED_PURCHASE_MODEL, PUBLISHED_SPEND_MODEL
    )
    expected = [
        (1, 5, 180, 180, 31.2, 0.890151, 31.523978, 54.949257, 8.242388),
        (2, 2, 79, 171, 9.0, 0.524757, 13.713911, 6.397296, 0.959594),
    ]
    assert_same_rows(scored, expected, absolute=1e-6)


def test_clv_is_null_when_mean_spend_is_undefined(small_shop):
    buyers = filter_positive_monetary(rfm_summary(small_shop))
    spend_model = GammaGamma(p=0.3, q=0.1, v=1.0)
    settings = ProbabilisticSettings(months=12)
    scored = valuation.discounted_clv(
        buyers, PUBLISHED_PURCHASE_MODEL, spend_model, settings
    )
    null_flags = scored.select("frequency", isnull("predicted_profit_12mo"))
    assert_same_rows(null_flags, [(5, False), (2, True)])


def test_probability_alive_matrix_respects_explicit_bounds(small_shop):
    grid = valuation.probability_alive_matrix(
        rfm_summary(small_shop), WEEKLY_MODEL, 1, 2
    )
    expected = [(frequency, recency) for frequency in range(2) for recency in range(3)]
    assert_same_rows(grid.drop("probability_alive"), expected)


def test_probability_alive_matrix_is_empty_without_households(small_shop):
    empty_rfm = rfm_summary(small_shop.where("false"))
    assert (
        valuation.probability_alive_matrix(
            empty_rfm, WEEKLY_MODEL, max_frequency=3
        ).collect()
        == []
    )
