"""The Gamma-Gamma model of spend per purchase.

A household's purchase values vary around its own mean with shape p, and those means vary between
households with shape q and scale v. See Fader, Hardie and Lee (2005), "RFM and CLV: Using
Iso-Value Curves for Customer Base Analysis".

All expressions read the columns ``frequency`` and ``monetary_value``.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, log, log1p, try_divide, when

from tillworth.functions.special import log_gamma
from tillworth.models.newton import (
    FitResult,
    Penalty,
    SegmentStats,
    fit_segments,
    log_gamma_derivatives,
)
from tillworth.settings import ProbabilisticSettings

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GammaGamma:
    """Gamma-Gamma model parameters, with ``v`` in currency units."""

    p: float
    q: float
    v: float

    def expected_average_sales(self) -> Column:
        """Return expected revenue per purchase: the household mean shrunk toward the overall mean.

        The result is null when p * frequency + q <= 1, because the mean is undefined.
        """
        x = col("frequency")
        denom = self.p * x + self.q - 1
        return when(denom > 0, self.p * (self.v + x * col("monetary_value")) / denom)

    def log_likelihood(self) -> Column:
        """Return the log-likelihood of a household's mean spend, or null for non-positive spend."""
        q, v = self.q, self.v
        mean_spend = col("monetary_value")
        shape = self.p * col("frequency")
        total_spend = col("frequency") * mean_spend
        frequency_term = log_gamma(shape + q) - log_gamma(shape) - math.lgamma(q)
        spend_term = q * log1p(total_spend / v) + shape * log1p(
            try_divide(lit(v), total_spend)
        )
        return when(mean_spend > 0, frequency_term - spend_term - log(mean_spend))


class _Likelihood:
    """Gamma-Gamma implementation of the ``newton.Likelihood`` protocol.

    With s as the household's total repeat sales, the per-household term is
    -p x ln(1 + v / s) - q ln(1 + s / v) - ln m.
    """

    title = "spend model"
    model = GammaGamma
    parameters = ("p", "q", "v")
    scale_parameter = "v"
    entangled = ()
    inputs = ("frequency", "monetary_value")
    requirement = (
        "frequency >= 1 AND frequency = floor(frequency) "
        "AND monetary_value > 0 AND monetary_value < double('inf')"
    )
    helpers = (
        {"spent": "frequency * monetary_value", "shape": "p * frequency + q"},
        {
            "by_p": "-frequency * log1p(v / spent)",
            "by_q": "-log1p(spent / v)",
            "rate": "1 / (spent + v)",
        },
    )
    household_terms = {
        "": "p * by_p + q * by_q - ln(monetary_value)",
        "p": "by_p",
        "q": "by_q",
        "v": "q / v - shape * rate",
        "p v": "-frequency * rate",
        "q v": "1 / v - rate",
        "v v": "shape * rate * rate - q / (v * v)",
    }

    def natural_unit(self, segment: SegmentStats) -> float:
        return segment.totals["monetary_value"] / segment.size

    def start(
        self, segment: SegmentStats, penalty: Penalty, unit: float
    ) -> Sequence[float]:
        return 1.0, 1.0, unit if penalty.weight else self.natural_unit(segment)

    def frequency_terms(self, x: np.ndarray, p: float, q: float, v: float) -> dict:
        lgamma_px_q, lgamma_px, lgamma_q = map(
            log_gamma_derivatives, (p * x + q, p * x, q)
        )
        return {
            "": lgamma_px_q[0] - lgamma_px[0] - lgamma_q[0],
            "p": x * (lgamma_px_q[1] - lgamma_px[1]),
            "q": lgamma_px_q[1] - lgamma_q[1],
            "p p": x * x * (lgamma_px_q[2] - lgamma_px[2]),
            "p q": x * lgamma_px_q[2],
            "q q": lgamma_px_q[2] - lgamma_q[2],
        }


def fit_gamma_gamma(
    buyers: DataFrame,
    penalty: float = ProbabilisticSettings.spend_penalty,
    scale_money: bool = False,
) -> FitResult[GammaGamma]:
    """Fit the model on a non-empty DataFrame of repeat buyers with positive spend.

    Minimises the mean negative log-likelihood plus an L2 penalty on the parameters. By default
    ``v`` is penalised in currency units, so large monetary values bias ``q`` downward. With
    ``scale_money`` it is penalised in units of mean spend, so changing currency affects only ``v``.
    """
    fits = fit_gamma_gamma_many(buyers, [Penalty(penalty, scale_money)])
    if not fits:
        raise ValueError("the spend model cannot be fitted without households")
    return fits[0]


def fit_gamma_gamma_many(
    buyers: DataFrame, penalties: Sequence[Penalty], by: str | None = None
) -> list[FitResult[GammaGamma]]:
    """Fit one model per penalty and value of column ``by``, sharing passes over ``buyers``."""
    fits = fit_segments(buyers, _Likelihood(), penalties, by)
    for fit in fits:
        if fit.model.q <= 1:
            logger.warning(
                "spend model (%s, %s) has q = %.4g, and at or below 1 no population mean exists; "
                "scale money or lower the penalty",
                fit.segment,
                fit.penalty,
                fit.model.q,
            )
    return fits
