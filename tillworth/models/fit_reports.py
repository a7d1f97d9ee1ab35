"""Report tables for the probabilistic models: coefficients, comparisons and a backtest."""

import math
from collections.abc import Sequence
from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from tillworth.functions.statistics import Z_95
from tillworth.models.bgnbd import fit_bgnbd_many
from tillworth.models.gamma_gamma import fit_gamma_gamma_many
from tillworth.models.newton import FitResult, Penalty
from tillworth.operators.joins import lookup_join
from tillworth.reporting import create_small_dataframe
from tillworth.scratch import materialize
from tillworth.settings import HORIZON_DAYS, ProbabilisticSettings

_PURCHASE_FIT_SCHEMA = (
    "r double, alpha double, a double, b double, mean_log_likelihood double"
)


def coefficient_table(spark: SparkSession, fits: Sequence[FitResult]) -> DataFrame:
    """Return each parameter's estimate, standard error and 95% confidence interval."""
    rows = [
        (name, estimate, fit.std_errors[name])
        for fit in fits
        for name, estimate in asdict(fit.model).items()
    ]
    estimate = col("estimate")
    margin_of_error = Z_95 * col("std_error")
    return create_small_dataframe(
        spark, rows, "parameter string, estimate double, std_error double"
    ).withColumns(
        {"lower_95": estimate - margin_of_error, "upper_95": estimate + margin_of_error}
    )


def convergence_table(spark: SparkSession, fits: Sequence[FitResult]) -> DataFrame:
    """Return one row of convergence diagnostics per fit."""
    rows = [
        (
            type(fit.model).__name__,
            fit.household_count,
            fit.penalty.weight,
            fit.mean_log_likelihood,
            fit.passes,
            fit.converged,
            fit.at_boundary,
        )
        for fit in fits
    ]
    schema = (
        "model_name string, household_count bigint, penalty double, mean_log_likelihood double, "
        "passes int, converged boolean, at_boundary array<string>"
    )
    return create_small_dataframe(spark, rows, schema)


def spend_model_variants(
    buyers: DataFrame, penalty: float = ProbabilisticSettings.spend_penalty
) -> DataFrame:
    """Compare spend models fitted on unscaled (``raw``) and mean-scaled (``scaled``) spend.

    ``v`` is in currency units for both variants, while ``objective`` uses each variant's own unit.
    """
    fits = fit_gamma_gamma_many(
        buyers, [Penalty(penalty, False), Penalty(penalty, True)]
    )
    rows = [
        (
            "scaled" if fit.penalty.scaled else "raw",
            fit.household_count,
            *astuple(fit.model),
            fit.objective - math.log(fit.unit),
        )
        for fit in fits
    ]
    schema = "variant string, household_count bigint, p double, q double, v double, objective double"
    return create_small_dataframe(buyers.sparkSession, rows, schema)


def penalty_sweep(
    rfm: DataFrame, penalty_thousandths: Sequence[int] = (1, 10, 50, 150, 500)
) -> DataFrame:
    """Fit the purchase model with each penalty to show its effect on the log-likelihood."""
    fits = fit_bgnbd_many(rfm, [penalty / 1000 for penalty in penalty_thousandths])
    rows = [
        (penalty, *astuple(fit.model), fit.mean_log_likelihood)
        for penalty, fit in zip(penalty_thousandths, fits)
    ]
    return create_small_dataframe(
        rfm.sparkSession, rows, f"penalty_thousandths int, {_PURCHASE_FIT_SCHEMA}"
    )


def purchase_model_by_segment(
    rfm: DataFrame,
    by: str,
    min_households: int = 30,
    penalty: float = ProbabilisticSettings.purchase_penalty,
) -> DataFrame:
    """Fit a purchase model per value of string column ``by``; undersized segments get nulls."""
    segment_sizes = materialize(
        rfm.groupBy(by).agg(count("*").alias("household_count"))
    )
    eligible_segments = segment_sizes.where(col("household_count") >= min_households)
    fits = fit_bgnbd_many(
        lookup_join(rfm, eligible_segments, [by], "semi"), [penalty], by
    )
    rows = [(fit.segment, *astuple(fit.model), fit.mean_log_likelihood) for fit in fits]
    fits_df = create_small_dataframe(
        rfm.sparkSession, rows, f"`{by}` string, {_PURCHASE_FIT_SCHEMA}"
    )
    return segment_sizes.join(fits_df, by, "left")


def purchase_backtest(
    calibration_holdout: DataFrame,
    holdout_days: int = HORIZON_DAYS,
    penalty: float = ProbabilisticSettings.purchase_penalty,
) -> DataFrame:
    """Fit on calibration data and compare predicted and actual holdout purchases by frequency."""
    households = materialize(calibration_holdout)
    fits = fit_bgnbd_many(households, [penalty])
    forecast = fits[0].model.expected_purchases(holdout_days) if fits else lit(None)
    return households.groupBy("frequency").agg(
        count("*").alias("household_count"),
        avg("holdout_frequency").alias("mean_actual"),
        avg(forecast).alias("mean_predicted"),
    )
