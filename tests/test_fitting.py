"""Test distributed model fitting against reference objectives computed per household."""

import logging
import math
from dataclasses import astuple

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, run_sql
from tillworth.models import newton
from tillworth.models.bgnbd import BgNbd, fit_bgnbd, fit_bgnbd_many
from tillworth.models.gamma_gamma import fit_gamma_gamma
from tillworth.models.valuation import PUBLISHED_PURCHASE_MODEL, PUBLISHED_SPEND_MODEL
from tillworth.operators.rfm import filter_positive_monetary, rfm_summary
from tillworth.plans import probabilistic
from tillworth.plans.descriptive_sql import CHANNEL_NAME
from tillworth.plans.probabilistic_sql import POSITIVE_MONETARY
from tillworth.reporting import create_small_dataframe
from tillworth.sources.warehouse import lines_from_orders, read_table

lgamma = np.vectorize(math.lgamma)


def purchase_log_likelihood(theta, x, t, age) -> float:
    r, alpha, a, b = theta
    beta_terms = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    gamma_terms = lgamma(r + x) - lgamma(r) + beta_terms
    alive_term = -(r + x) * np.log(alpha + age)
    dropout_term = np.log(a / (b + (x - 1))) - (r + x) * np.log(alpha + t)
    return np.mean(
        gamma_terms + r * np.log(alpha) + np.logaddexp(alive_term, dropout_term)
    )


def purchase_objective(buyers: pd.DataFrame, penalty: float):
    """Return the penalised BG/NBD objective as a function of log-parameters, with alpha in days."""
    max_age = buyers.age_days.max()

    def objective(log_params: np.ndarray) -> float:
        theta = np.exp(log_params) / [1, max_age, 1, 1]
        times = buyers.recency / max_age, buyers.age_days / max_age
        return penalty * (theta**2).sum() - purchase_log_likelihood(
            theta, buyers.frequency, *times
        )

    return objective


def spend_objective(x, m, penalty: float):
    def objective(log_params: np.ndarray) -> float:
        p, q, v = np.exp(log_params)
        gamma_terms = lgamma(p * x + q) - lgamma(p * x) - lgamma(q)
        power_terms = q * np.log(v) + (p * x - 1) * np.log(m) + p * x * np.log(x)
        log_likelihood = gamma_terms + power_terms - (p * x + q) * np.log(x * m + v)
        return penalty * (p * p + q * q + v * v) - log_likelihood.mean()

    return objective


def gradient(function, point: np.ndarray, step: float = 1e-4) -> np.ndarray:
    offsets = step * np.eye(len(point))
    return np.array(
        [(function(point + h) - function(point - h)) / (2 * step) for h in offsets]
    )


def assert_is_minimum(objective, parameters) -> None:
    """Assert that the gradient is near zero and no sampled perturbation lowers the objective."""
    point = np.log(parameters)
    assert np.abs(gradient(objective, point)).max() < 1e-6
    directions = np.random.default_rng(0).normal(size=(30, len(point)))
    perturbed_losses = [
        objective(point + step * d) for d in directions for step in (0.01, 0.3, 2)
    ]
    assert objective(point) <= min(perturbed_losses) + 1e-9


@pytest.fixture(scope="module")
def simulated(spark):
    """Simulate household RFM data from the published model parameters."""
    rng, count = np.random.default_rng(7), 20_000
    (r, alpha, a, b), (p, q, v) = astuple(PUBLISHED_PURCHASE_MODEL), astuple(
        PUBLISHED_SPEND_MODEL
    )
    age = rng.uniform(189, 273, count)
    arrivals = rng.poisson(rng.gamma(r, 1 / alpha, count) * age)
    x = np.minimum(arrivals, rng.geometric(rng.beta(a, b, count)))
    clipped_x = np.maximum(x, 1)
    recency = (x > 0) * age * rng.beta(clipped_x, arrivals - x + 1)
    mean_spend = (x > 0) * rng.gamma(
        p * clipped_x, 1 / (rng.gamma(q, 1 / v, count) * clipped_x)
    )
    schema = "frequency bigint, recency double, age_days double, monetary_value double"
    return create_small_dataframe(spark, zip(x, recency, age, mean_spend), schema)


@pytest.fixture(scope="module")
def buyers(sample_dir) -> pd.DataFrame:
    sql = f"SELECT buyers.*, {CHANNEL_NAME} AS channel FROM ({POSITIVE_MONETARY}) AS buyers"
    return run_sql(
        sample_dir, f"{sql} LEFT JOIN households USING (household_key)"
    ).to_pandas()


def test_unpenalised_fits_recover_true_parameters(simulated):
    purchase_fit = fit_bgnbd(simulated, penalty=0)
    spend_fit = fit_gamma_gamma(filter_positive_monetary(simulated), penalty=0)
    for fit, true_model in (
        (purchase_fit, PUBLISHED_PURCHASE_MODEL),
        (spend_fit, PUBLISHED_SPEND_MODEL),
    ):
        assert fit.converged and not fit.at_boundary
        for name, std_error in fit.std_errors.items():
            assert std_error < 0.15 * getattr(true_model, name)
            assert (
                abs(getattr(fit.model, name) - getattr(true_model, name))
                < 3 * std_error
            )


def test_bgnbd_estimates_and_standard_errors_match_reference(spark, sample_dir, buyers):
    table = probabilistic.fit_bgnbd(spark, sample_dir).toPandas()
    assert list(table.parameter) == ["r", "alpha", "a", "b"]
    objective = purchase_objective(buyers, 0.15)
    estimates = table.estimate.to_numpy()
    assert_is_minimum(objective, estimates)
    hessian = gradient(
        lambda point: gradient(objective, point, 1e-3), np.log(estimates), 1e-3
    )
    std_errors = estimates * np.sqrt(np.diag(np.linalg.inv(hessian)) / len(buyers))
    assert list(table.std_error) == pytest.approx(std_errors, rel=1e-5)
    assert list(table.lower_95) == pytest.approx(
        estimates - 1.96 * std_errors, rel=1e-5
    )
    assert list(table.upper_95) == pytest.approx(
        estimates + 1.96 * std_errors, rel=1e-5
    )


def test_raw_and_scaled_gamma_gamma_fits_minimise_objective(
    spark, sample_dir, buyers, caplog
):
    fits = probabilistic.fit_gamma_gamma(spark, sample_dir).collect()
    assert [(fit.variant, fit.household_count) for fit in fits] == [
        ("raw", len(buyers)),
        ("scaled", len(buyers)),
    ]
    for fit, scale in zip(fits, (1, buyers.monetary_value.mean())):
        objective = spend_objective(
            buyers.frequency, buyers.monetary_value / scale, 0.1
        )
        assert_is_minimum(objective, [fit.p, fit.q, fit.v / scale])
        assert fit.objective == pytest.approx(
            objective(np.log([fit.p, fit.q, fit.v / scale]))
        )
    assert fits[0].q < 1 and "no population mean" in caplog.text


def test_scaled_gamma_gamma_fit_is_invariant_to_currency_unit(simulated):
    units_df = filter_positive_monetary(simulated)
    cents_df = units_df.withColumn("monetary_value", col("monetary_value") * 100)
    units_model, cents_model = (
        fit_gamma_gamma(df, scale_money=True).model for df in (units_df, cents_df)
    )
    assert astuple(cents_model) == pytest.approx(
        (units_model.p, units_model.q, 100 * units_model.v)
    )


def test_log_likelihood_does_not_increase_with_penalty(spark, sample_dir, buyers):
    sweep = probabilistic.bgnbd_penalty_sweep(spark, sample_dir).collect()
    assert [row.penalty_thousandths for row in sweep] == [1, 10, 50, 150, 500]
    for penalty_thousandths, *theta, log_likelihood in sweep:
        assert_is_minimum(purchase_objective(buyers, penalty_thousandths / 1000), theta)
        history = buyers.frequency, buyers.recency, buyers.age_days
        assert log_likelihood == pytest.approx(purchase_log_likelihood(theta, *history))
    assert np.all(np.diff([row.mean_log_likelihood for row in sweep]) <= 0)


def test_channels_are_fitted_independently(spark, sample_dir, buyers, monkeypatch):
    monkeypatch.setattr(newton, "FITS_PER_PASS", 1)
    fits = probabilistic.fit_bgnbd_by_channel(spark, sample_dir).collect()
    assert {row.channel: row.household_count for row in fits} == dict(
        buyers.channel.value_counts()
    )
    assert {row.r is None for row in fits} == {True, False}
    for channel, household_count, *theta, log_likelihood in fits:
        if household_count < 30:
            assert {*theta, log_likelihood} == {None}
        else:
            assert_is_minimum(
                purchase_objective(buyers[buyers.channel == channel], 0.15), theta
            )


def test_backtest_forecasts_from_calibration_period_only(spark, sample_dir):
    households = filter_positive_monetary(
        probabilistic.rfm_calibration_holdout(spark, sample_dir)
    )
    model = fit_bgnbd(households.select("frequency", "recency", "age_days")).model
    assert_is_minimum(purchase_objective(households.toPandas(), 0.15), astuple(model))
    scored = households.withColumn("forecast", model.expected_purchases(90)).toPandas()
    expected = [
        (
            int(x),
            len(rows),
            float(rows.holdout_frequency.mean()),
            float(rows.forecast.mean()),
        )
        for x, rows in scored.groupby("frequency")
    ]
    assert_same_rows(probabilistic.bgnbd_backtest(spark, sample_dir), expected)


def test_fit_converges_at_boundary_without_dropout(spark, medium_dir, caplog):
    tables = (read_table(spark, medium_dir, name) for name in ("orders", "lineitem"))
    fit = fit_bgnbd(filter_positive_monetary(rfm_summary(lines_from_orders(*tables))))
    assert fit.converged and fit.at_boundary == ("a", "b") and "boundary" in caplog.text
    assert (fit.model.r, fit.model.alpha) == pytest.approx((1.20294, 292.561), rel=1e-5)
    assert [std_error is None for std_error in fit.std_errors.values()] == [
        False,
        False,
        True,
        True,
    ]


def test_fit_reports_non_convergence_at_max_passes(simulated, monkeypatch, caplog):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    with caplog.at_level(logging.WARNING):
        fit = fit_bgnbd(simulated)
    assert not fit.converged and "did not converge" in caplog.text
    assert set(fit.std_errors.values()) == {None}
    assert fit.at_boundary == ()


def test_fit_stops_early_when_objective_has_no_minimum(spark):
    constant_df = create_small_dataframe(
        spark, [(3, 20.0)] * 5, "frequency int, monetary_value double"
    )
    fit = fit_gamma_gamma(constant_df, penalty=0)
    assert not fit.converged and fit.passes < 30


@pytest.mark.parametrize(
    "history", [(1, 1, 1), (1, 3, 400), (400, 400, 400), (0, 0, 0)]
)
def test_fit_converges_for_single_household(spark, history):
    fit = fit_bgnbd(
        create_small_dataframe(
            spark, [history], "frequency int, recency int, age_days int"
        )
    )
    assert fit.converged and isinstance(fit.model, BgNbd)
    assert all(0 < value < math.inf for value in astuple(fit.model))


@pytest.mark.parametrize(
    "history",
    [
        (-1, 0, 5),
        (1.5, 2, 5),
        (1, 6, 5),
        (0, 2, 5),
        (None, 2, 5),
        (1, 2, math.nan),
        (math.nan, 1, 2),
    ],
)
def test_rejects_invalid_purchase_histories(spark, history):
    schema = "frequency double, recency double, age_days double"
    rfm = create_small_dataframe(spark, [(1, 1, 1), history], schema)
    with pytest.raises(ValueError, match="cannot take 1 households"):
        fit_bgnbd(rfm)


@pytest.mark.parametrize("spend", [(1, 0.0), (1, -2.0), (0, 3.0), (1, math.nan)])
def test_rejects_nonpositive_spend_or_frequency(spark, spend):
    with pytest.raises(ValueError, match="monetary_value > 0"):
        fit_gamma_gamma(
            create_small_dataframe(
                spark, [spend], "frequency int, monetary_value double"
            )
        )


def test_rejects_negative_penalty_and_empty_input(simulated):
    with pytest.raises(ValueError, match="negative"):
        fit_bgnbd_many(simulated, [-0.1])
    for fit in (fit_bgnbd, fit_gamma_gamma):
        with pytest.raises(ValueError, match="without households"):
            fit(simulated.where("false"))


@pytest.mark.parametrize(
    "query",
    [
        probabilistic.fit_bgnbd,
        probabilistic.fit_gamma_gamma,
        probabilistic.bgnbd_penalty_sweep,
        probabilistic.fit_bgnbd_by_channel,
        probabilistic.bgnbd_backtest,
    ],
)
def test_reports_are_finite_for_dirty_input_and_empty_for_empty_input(
    spark, dirty_dir, empty_dir, query, caplog
):
    values = [value for row in query(spark, dirty_dir).collect() for value in row]
    assert values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )
    assert "did not converge" not in caplog.text
    assert query(spark, empty_dir).collect() == []
