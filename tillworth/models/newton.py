"""Penalised maximum likelihood estimation using Newton's method and Spark aggregations.

The log-likelihood has two parts. Terms that depend on a household's dates or spend are summed in
Spark, along with their derivatives, in one aggregation per iteration. Terms that depend only on
frequency, including all gamma functions, are summed over the frequency histogram, which has at
most one row per day of history. Multiple fits share each pass over the households.
"""

import json
import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, groupby, islice
from typing import Any, Generic, NamedTuple, Protocol, TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    inline,
    isnotnull,
    lit,
    when,
)

from tillworth.functions.special import STIRLING_SERIES, STIRLING_SHIFT
from tillworth.scratch import materialize

logger = logging.getLogger(__name__)

Model = TypeVar("Model")

MAX_PASSES = 100
FITS_PER_PASS = 128
# Steps are taken in log space to keep the parameters positive.
MAX_STEP_SIZE = 2.0
STEP_TOLERANCE = 1e-7
# A step this large with negligible improvement means the parameter is tending to 0 or infinity.
DRIFT_STEP_THRESHOLD = 0.05
OBJECTIVE_TOLERANCE = 1e-10
MIN_CURVATURE = 1e-13
# Unpenalised shape parameters can diverge. Above this, rounding error dominates the gamma terms.
MAX_SHAPE = 1e6


class Derivatives(NamedTuple):
    """A function's value, gradient and Hessian at one point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


@dataclass(frozen=True)
class SegmentStats:
    """Precomputed summary statistics for a segment's households.

    ``totals`` and ``maxima`` hold the sum and maximum of each input column.
    """

    name: str
    frequencies: np.ndarray
    counts: np.ndarray
    totals: Mapping[str, float]
    maxima: Mapping[str, float]

    @property
    def size(self) -> int:
        return int(self.counts.sum())


@dataclass(frozen=True)
class Penalty:
    """L2 penalty: ``weight`` times the sum of squared parameters (dimensionless if ``scaled``)."""

    weight: float
    scaled: bool = True


@dataclass(frozen=True)
class FitResult(Generic[Model]):
    """A fitted model with standard errors and convergence diagnostics.

    ``objective`` is the penalty minus ``mean_log_likelihood``. ``unit`` is the duration or monetary
    amount that normalises the scale parameter in the penalty. Parameters in ``at_boundary`` were
    tending to 0 or infinity: they are not identifiable from the data and have no standard error.
    """

    model: Model
    segment: str
    penalty: Penalty
    unit: float
    household_count: int
    mean_log_likelihood: float
    objective: float
    std_errors: Mapping[str, float | None]
    at_boundary: tuple[str, ...]
    converged: bool
    passes: int


class Likelihood(Protocol):
    """Interface a model must implement to be fitted with Newton's method."""

    title: str
    model: type
    parameters: Sequence[str]
    # The parameter measured in days or currency units.
    scale_parameter: str
    # Parameters that all become unidentifiable if any of them is at a boundary.
    entangled: Sequence[str]
    inputs: Sequence[str]
    # SQL predicate that every input row must satisfy.
    requirement: str
    # SQL terms summed by Spark, keyed by the parameters of the partial derivative, such as "r a".
    household_terms: Mapping[str, str]
    # Intermediate columns used by those terms. Each layer may reference earlier layers.
    helpers: Sequence[Mapping[str, str]]

    def natural_unit(self, segment: SegmentStats) -> float:
        """Return the unit that makes the scale parameter dimensionless."""

    def start(
        self, segment: SegmentStats, penalty: Penalty, unit: float
    ) -> Sequence[float]:
        """Return the initial parameter values."""

    def frequency_terms(self, x: np.ndarray, *parameters: float) -> Mapping[str, Any]:
        """Evaluate the frequency-only terms at each ``x``, keyed like ``household_terms``."""


def fit_segments(
    households: DataFrame,
    likelihood: Likelihood,
    penalties: Sequence[Penalty],
    by: str | None = None,
) -> list[FitResult]:
    """One fit per penalty and value of column ``by``; none without households."""
    if any(penalty.weight < 0 for penalty in penalties):
        raise ValueError("a penalty cannot be negative")
    segment = lit("all") if by is None else col(by).cast("string")
    inputs = [col(name).cast("double").alias(name) for name in likelihood.inputs]
    weighted_df = households.groupBy(segment.alias("segment"), *inputs).agg(
        count("*").alias("weight")
    )
    weighted_df = materialize(weighted_df).persist()
    fits = []
    try:
        pending = (
            _NewtonOptimizer(likelihood, segment, penalty)
            for segment in _compute_segment_stats(weighted_df, likelihood)
            for penalty in penalties
        )
        while batch := list(islice(pending, FITS_PER_PASS)):
            while active := [
                optimizer for optimizer in batch if not optimizer.finished
            ]:
                for optimizer, sums in zip(
                    active, _sum_household_terms(weighted_df, likelihood, active)
                ):
                    optimizer.advance(sums)
            fits += [optimizer.result() for optimizer in batch]
    finally:
        weighted_df.unpersist()
    for fit in fits:
        _log_convergence(likelihood.title, fit)
    return fits


def log_gamma_derivatives(z: np.ndarray | float) -> np.ndarray:
    """Return ln Gamma(z) and its first two derivatives (digamma and trigamma) as three rows."""
    z = np.atleast_1d(np.asarray(z, dtype=float))
    w = z + STIRLING_SHIFT
    steps = z + np.arange(STIRLING_SHIFT)[:, None]
    powers = 2 * np.arange(len(STIRLING_SERIES))[:, None] + 1
    series = np.array(STIRLING_SERIES)[:, None] * (1 / w) ** powers
    digamma = np.log(w) - (0.5 + (powers * series).sum(0)) / w - (1 / steps).sum(0)
    trigamma = (
        1 / w
        + (0.5 + (powers * (powers + 1) * series).sum(0)) / w**2
        + (steps**-2).sum(0)
    )
    return np.array([[math.lgamma(value) for value in z], digamma, trigamma])


class _NewtonOptimizer:
    """Optimizer state for one fit. Evaluate the sums at ``parameters``, then call ``advance``."""

    def __init__(self, likelihood: Likelihood, segment: SegmentStats, penalty: Penalty):
        self.likelihood = likelihood
        self.segment = segment
        self.penalty = penalty
        self.unit = likelihood.natural_unit(segment) if penalty.scaled else 1.0
        self.point = np.log(likelihood.start(segment, penalty, self.unit))
        self.step = np.zeros_like(self.point)
        self.best: Derivatives | None = None
        self.passes = 0
        self.converged = False
        self._has_unit = np.array(likelihood.parameters) == likelihood.scale_parameter

    @property
    def parameters(self) -> np.ndarray:
        return np.exp(self.point + self.step)

    @property
    def finished(self) -> bool:
        diverged = self.parameters[~self._has_unit].max() > MAX_SHAPE
        stalled = self.passes > 0 and np.abs(self.step).max() < STEP_TOLERANCE
        return self.converged or diverged or stalled or self.passes >= MAX_PASSES

    def advance(self, household_sums: Mapping[str, float]) -> None:
        """Accept the proposed step, or backtrack to a smaller one if the objective increased."""
        self.passes += 1
        trial = self._objective(household_sums)
        if self.best and not trial.value <= self.best.value + OBJECTIVE_TOLERANCE:
            self.step /= 3
            return
        self.point, self.best = self.point + self.step, trial
        # Absolute eigenvalues give a descent direction even where the objective is not convex.
        eigvals, eigvecs = np.linalg.eigh(trial.hessian)
        eigen_step = -(eigvecs.T @ trial.gradient) / np.maximum(
            np.abs(eigvals), MIN_CURVATURE
        )
        self.step = eigvecs @ np.clip(eigen_step, -MAX_STEP_SIZE, MAX_STEP_SIZE)
        step_size = np.abs(self.step).max()
        expected_decrease = -trial.gradient @ self.step
        at_boundary = (
            step_size > DRIFT_STEP_THRESHOLD and expected_decrease < OBJECTIVE_TOLERANCE
        )
        self.converged = bool(step_size < STEP_TOLERANCE or at_boundary)

    def result(self) -> FitResult:
        names = self.likelihood.parameters
        # After convergence the final step barely changes the objective, so it needs no extra pass.
        last_accepted = np.exp(self.point)
        estimates = self.parameters if self.converged else last_accepted
        boundary_mask = self.converged & (np.abs(self.step) > DRIFT_STEP_THRESHOLD)
        unidentified = set(compress(names, boundary_mask))
        if unidentified.intersection(self.likelihood.entangled):
            unidentified.update(self.likelihood.entangled)
        return FitResult(
            model=self.likelihood.model(*estimates.tolist()),
            segment=self.segment.name,
            penalty=self.penalty,
            unit=self.unit,
            household_count=self.segment.size,
            mean_log_likelihood=float(
                self._penalty_terms(last_accepted).sum() - self.best.value
            ),
            objective=float(self.best.value),
            std_errors=self._std_errors([name not in unidentified for name in names]),
            at_boundary=tuple(name for name in names if name in unidentified),
            converged=self.converged,
            passes=self.passes,
        )

    def _objective(self, household_sums: Mapping[str, float]) -> Derivatives:
        """Evaluate the penalised objective and its log-space derivatives at ``parameters``."""
        theta = self.parameters
        names = list(self.likelihood.parameters)
        sums = defaultdict(float, household_sums)
        for key, term in self.likelihood.frequency_terms(
            self.segment.frequencies, *theta
        ).items():
            sums[key] += (term * self.segment.counts).sum()
        grad = np.array([sums[name] for name in names])
        hess = np.array(
            [
                [sums[" ".join(sorted((i, j), key=names.index))] for j in names]
                for i in names
            ]
        )
        log_space_grad = theta * grad / self.segment.size
        log_space_hess = np.outer(theta, theta) * hess / self.segment.size + np.diag(
            log_space_grad
        )
        penalty = self._penalty_terms(theta)
        return Derivatives(
            penalty.sum() - sums[""] / self.segment.size,
            2 * penalty - log_space_grad,
            np.diag(4 * penalty) - log_space_hess,
        )

    def _penalty_terms(self, theta: np.ndarray) -> np.ndarray:
        return (
            self.penalty.weight
            * np.where(self._has_unit, theta / self.unit, theta) ** 2
        )

    def _std_errors(self, identified: Sequence[bool]) -> dict[str, float | None]:
        """Compute delta-method standard errors from the diagonal of the inverse Hessian."""
        variances = np.zeros_like(self.point)
        if self.converged:
            variances = (
                np.diag(np.linalg.pinv(self.best.hessian))
                / self.segment.size
                * identified
            )
        return {
            name: math.exp(log_param) * math.sqrt(variance) if variance > 0 else None
            for name, log_param, variance in zip(
                self.likelihood.parameters, self.point, variances
            )
        }


def _compute_segment_stats(
    weighted_df: DataFrame, likelihood: Likelihood
) -> Iterator[SegmentStats]:
    """Validate the input and lazily yield each segment's frequency histogram and statistics."""
    weight = col("weight")
    is_valid = F.expr(likelihood.requirement) & isnotnull("segment")
    histograms = (
        weighted_df.groupBy("segment", when(is_valid, col("frequency")).alias("x"))
        .agg(
            F.sum(weight).alias("households"),
            array([F.sum(weight * col(name)) for name in likelihood.inputs]).alias(
                "totals"
            ),
            array([F.max(name) for name in likelihood.inputs]).alias("maxima"),
        )
        .repartition("segment")
        .sortWithinPartitions("segment", "x")
    )
    for name, bins in groupby(
        histograms.toLocalIterator(), key=lambda row: row.segment
    ):
        _, frequencies, counts, totals, maxima = zip(*bins)
        if frequencies[0] is None:
            raise ValueError(
                f"the {likelihood.title} cannot take {counts[0]} households of segment {name!r}; "
                f"it needs {likelihood.requirement}"
            )
        yield SegmentStats(
            name,
            np.array(frequencies),
            np.array(counts),
            dict(zip(likelihood.inputs, np.sum(totals, axis=0).tolist())),
            dict(zip(likelihood.inputs, np.max(maxima, axis=0).tolist())),
        )


def _sum_household_terms(
    weighted_df: DataFrame,
    likelihood: Likelihood,
    optimizers: Sequence[_NewtonOptimizer],
) -> list[dict[str, float]]:
    """Sum the household terms for every optimizer's candidate parameters in a single pass.

    The parameters are sent as one map literal, which Spark passes to its generated code as an
    object. Later passes can then reuse the compiled code; numeric literals would force a recompile.
    """
    candidates = defaultdict(list)
    for index, optimizer in enumerate(optimizers):
        candidate = dict(
            zip(likelihood.parameters, optimizer.parameters.tolist()), search=index
        )
        candidates[optimizer.segment.name].append(candidate)
    fields = ", ".join(f"{name}: double" for name in likelihood.parameters)
    params_by_segment = from_json(
        lit(json.dumps(candidates)),
        f"map<string, array<struct<search: int, {fields}>>>",
    )
    df = weighted_df.select("*", inline(params_by_segment[col("segment")]))
    for layer in likelihood.helpers:
        df = df.selectExpr("*", *[f"{expr} AS {name}" for name, expr in layer.items()])
    terms = likelihood.household_terms
    sum_exprs = ", ".join(f"sum(weight * ({term}))" for term in terms.values())
    sums = dict(
        df.groupBy("search").agg(F.expr(f"array({sum_exprs}) AS sums")).collect()
    )
    return [dict(zip(terms, sums[index])) for index in range(len(optimizers))]


def _log_convergence(title: str, fit: FitResult) -> None:
    prefix = f"{title} ({fit.segment}, {fit.household_count} households, {fit.penalty})"
    if not fit.converged:
        logger.warning(
            "%s did not converge in %d passes; raise the penalty", prefix, fit.passes
        )
    elif fit.at_boundary:
        logger.warning(
            "%s converged, %s at a boundary: %s", prefix, fit.at_boundary, fit.model
        )
    else:
        logger.info("%s converged in %d passes: %s", prefix, fit.passes, fit.model)
