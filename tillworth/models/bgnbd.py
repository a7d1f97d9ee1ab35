"""The BG/NBD model of repeat purchases and dropout.

While active, each household buys at its own constant rate; after each repeat purchase it drops out
with its own fixed probability. Rates follow Gamma(r, alpha) and dropout probabilities follow
Beta(a, b). See Fader, Hardie and Lee (2005), "Counting Your Customers the Easy Way".

All expressions read the columns ``frequency``, ``recency`` and ``age_days``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    exp,
    expm1,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    when,
    zip_with,
)

from tillworth.functions.special import log_gamma, logistic, softplus
from tillworth.models.newton import (
    FitResult,
    Penalty,
    SegmentStats,
    fit_segments,
    log_gamma_derivatives,
)
from tillworth.settings import ProbabilisticSettings

MIN_PROBABILITY = 1e-300
# Truncate a series once its terms have decayed by a factor of exp(-SERIES_DECAY).
SERIES_DECAY = 32.0
# The short series alternates when r > a + b, losing up to one bit of precision per unit of excess.
MAX_ALTERNATION = 12.0


@dataclass(frozen=True)
class BgNbd:
    """BG/NBD model parameters, with ``alpha`` in days."""

    r: float
    alpha: float
    a: float
    b: float

    def probability_alive(self) -> Column:
        """Return the probability that a household is active; 1 before its first repeat purchase."""
        probability = logistic(-self._log_odds_gone())
        return when(probability >= MIN_PROBABILITY, probability).otherwise(0.0)

    def log_likelihood(self) -> Column:
        """Return the log-likelihood of a household's purchase history."""
        r = self.r
        alpha = self.alpha
        a = self.a
        b = self.b
        x = col("frequency")
        constant = (
            r * math.log(alpha) - math.lgamma(r) + math.lgamma(a + b) - math.lgamma(b)
        )
        frequency_term = log_gamma(r + x) + log_gamma(b + x) - log_gamma(a + b + x)
        timing_term = softplus(self._log_odds_gone()) - (r + x) * log(
            alpha + col("age_days")
        )
        return constant + frequency_term + timing_term

    def expected_purchases(self, days: Column | float) -> Column:
        """Return a household's expected number of purchases in the next ``days``."""
        return self.probability_alive() * self.expected_purchases_if_alive(days)

    def expected_purchases_if_alive(self, days: Column | float) -> Column:
        """Return expected purchases given that the household is active, independent of recency."""
        scaled_horizon = days / (self.alpha + col("age_days"))
        is_stable = self.r - self.a - self.b < MAX_ALTERNATION
        series = self._short_series if is_stable else self._positive_series
        return when(scaled_horizon > 0, series(scaled_horizon)).otherwise(0.0)

    def _log_odds_gone(self) -> Column:
        x, recency = col("frequency"), col("recency")
        log_time_ratio = log1p((col("age_days") - recency) / (self.alpha + recency))
        log_odds = log(self.a / (self.b + (x - 1))) + (self.r + x) * log_time_ratio
        return when(x > 0, log_odds).otherwise(-math.inf)

    def _short_series(self, scaled_horizon: Column) -> Column:
        """Evaluate the paper's formula using Euler's transformation of its hypergeometric series.

        This form avoids overflow, needs no more terms for frequent buyers than for infrequent
        ones, and allows the division by a - 1 to be done analytically.
        """
        a, upper = self.a, self.a + self.b - 1 - self.r
        lower = col("frequency") + (a + self.b - 1)
        z = scaled_horizon / (1 + scaled_horizon)
        num_terms = _series_length(lit(max(a - 1, 0.0)), scaled_horizon)

        def sum_backwards(z: Column, lower: Column) -> Column:
            return aggregate(
                sequence(num_terms, lit(1)).cast("array<double>"),
                lit(1.0),
                lambda acc, n: 1
                + acc * z * (upper + n) * (a - 1 + n) / ((lower + n) * (n + 1)),
            )

        # Pass z and lower as lambda arguments so they are evaluated once per row, not per term.
        tail = zip_with(array(z), array(lower), sum_backwards)[0]
        log_growth = log1p(scaled_horizon)
        head = log_growth if a == 1 else expm1((1 - a) * log_growth) / (1 - a)
        return lower * head - exp((1 - a) * log_growth) * upper * z * tail

    def _positive_series(self, scaled_horizon: Column) -> Column:
        """Sum, over n, P(n purchase opportunities) times the expected purchases before dropout.

        This needs more terms than the short series, but all are non-negative.
        """
        x = col("frequency")
        shape = self.r + x
        z = scaled_horizon / (1 + scaled_horizon)

        def make_state(
            log_pmf: Column, survival: Column, purchases: Column, mean: Column
        ) -> Column:
            return struct(
                log_pmf.alias("log_chance"),
                survival.alias("staying"),
                purchases.alias("taken"),
                mean.alias("mean"),
            )

        def add_term(acc: Column, n: Column) -> Column:
            log_pmf = acc["log_chance"] + log(z * (shape + n - 1) / n)
            survival = acc["staying"] * (1 - self.a / (self.a + self.b + (x + n - 1)))
            purchases = acc["taken"] + acc["staying"]
            return make_state(
                log_pmf, survival, purchases, acc["mean"] + exp(log_pmf) * purchases
            )

        initial = make_state(
            -shape * log1p(scaled_horizon), lit(1.0), lit(0.0), lit(0.0)
        )
        term_indices = sequence(lit(1), _series_length(shape, scaled_horizon))
        return aggregate(term_indices, initial, add_term)["mean"]


def _series_length(shape: Column, scaled_horizon: Column) -> Column:
    """Return the number of terms covering the bulk and tail of a negative-binomial-like series."""
    mean = shape * scaled_horizon
    tail = SERIES_DECAY / log1p(1 / scaled_horizon)
    return ceil(mean + 8 * sqrt(mean * (1 + scaled_horizon)) + tail).cast("int")


class _Likelihood:
    """The BG/NBD log-likelihood, decomposed as ``newton.Likelihood`` requires.

    The per-household term is ln(1 + exp(u)) - (r + x) ln(alpha + T), where u is the log-odds of
    having dropped out. ``u_r``, ``u_alpha``, ``u_a`` and ``u_b`` are the partial derivatives of u.
    """

    title = "purchase model"
    model = BgNbd
    parameters = ("r", "alpha", "a", "b")
    scale_parameter = "alpha"
    entangled = ("a", "b")
    inputs = ("frequency", "recency", "age_days")
    requirement = (
        "frequency >= 0 AND frequency = floor(frequency) AND recency BETWEEN 0 AND age_days "
        "AND age_days < double('inf') AND (frequency > 0 OR recency = 0)"
    )
    helpers = (
        {
            "shape": "r + frequency",
            "pace": "1 / (alpha + age_days)",
            "last_pace": "1 / (alpha + recency)",
            "u_r": "log1p((age_days - recency) / (alpha + recency))",
            "u_a": "1 / a",
            "u_b": "-1 / (b + greatest(frequency - 1, 0))",
        },
        {
            "u": "IF(frequency > 0, ln(-a * u_b) + shape * u_r, double('-inf'))",
            "u_alpha": "shape * (pace - last_pace)",
            "log_pace": "ln(pace)",
        },
        {"gone": "1 / (1 + exp(-u))"},
        {"doubt": "gone * (1 - gone)"},
    )
    household_terms = {
        "": "greatest(u, 0) + log1p(exp(-abs(u))) + shape * log_pace",
        "r": "gone * u_r + log_pace",
        "alpha": "gone * u_alpha - shape * pace",
        "a": "gone * u_a",
        "b": "gone * u_b",
        "r r": "doubt * u_r * u_r",
        "r alpha": "doubt * u_r * u_alpha + gone * (pace - last_pace) - pace",
        "r a": "doubt * u_r * u_a",
        "r b": "doubt * u_r * u_b",
        "alpha alpha": (
            "(doubt * u_alpha - gone * (pace + last_pace)) * u_alpha + shape * pace * pace"
        ),
        "alpha a": "doubt * u_alpha * u_a",
        "alpha b": "doubt * u_alpha * u_b",
        "a a": "(doubt - gone) * u_a * u_a",
        "a b": "doubt * u_a * u_b",
        "b b": "(doubt + gone) * u_b * u_b",
    }

    def natural_unit(self, segment: SegmentStats) -> float:
        return segment.maxima["age_days"] or 1.0

    def start(
        self, segment: SegmentStats, penalty: Penalty, unit: float
    ) -> Sequence[float]:
        days_per_purchase = (segment.totals["age_days"] + 1) / (
            segment.totals["frequency"] + 1
        )
        return 0.8, 0.5 * days_per_purchase, 0.1, 0.4

    def frequency_terms(
        self, x: np.ndarray, r: float, alpha: float, a: float, b: float
    ) -> dict:
        r_terms, b_terms, ab_terms = (
            log_gamma_derivatives(base + x) - log_gamma_derivatives(base)
            for base in (r, b, a + b)
        )
        return {
            "": r_terms[0] + b_terms[0] - ab_terms[0] + r * math.log(alpha),
            "r": r_terms[1] + math.log(alpha),
            "alpha": r / alpha,
            "a": -ab_terms[1],
            "b": b_terms[1] - ab_terms[1],
            "r r": r_terms[2],
            "r alpha": 1 / alpha,
            "alpha alpha": -r / alpha**2,
            "a a": -ab_terms[2],
            "a b": -ab_terms[2],
            "b b": b_terms[2] - ab_terms[2],
        }


def fit_bgnbd(
    rfm: DataFrame, penalty: float = ProbabilisticSettings.purchase_penalty
) -> FitResult[BgNbd]:
    """Fit the model to all households in ``rfm``, which must not be empty."""
    fits = fit_bgnbd_many(rfm, [penalty])
    if not fits:
        raise ValueError("the purchase model cannot be fitted without households")
    return fits[0]


def fit_bgnbd_many(
    rfm: DataFrame,
    penalties: Sequence[float] = (ProbabilisticSettings.purchase_penalty,),
    by: str | None = None,
) -> list[FitResult[BgNbd]]:
    """Fit one model per penalty and value of column ``by``, sharing the passes over ``rfm``.

    Each fit minimises the mean negative log-likelihood plus the penalty times the sum of squared
    parameters. In this L2 term, ``alpha`` is divided by the maximum household age.
    """
    return fit_segments(
        rfm, _Likelihood(), [Penalty(weight) for weight in penalties], by
    )
