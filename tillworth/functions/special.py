"""Mathematical functions missing from Spark, implemented as native column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log, log1p

# Coefficients of 1/w, 1/w^3, 1/w^5, ... in Stirling's series for ln Gamma(w).
STIRLING_SERIES = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)
# The series is accurate to 1e-13 for arguments at or above this value.
STIRLING_SHIFT = 10


def log_gamma(z: Column) -> Column:
    """Compute ln Gamma(z) for z > 0 using a shifted Stirling series and the gamma recurrence."""
    w = z + STIRLING_SHIFT
    series = sum(c * F.pow(w, -(2 * k + 1)) for k, c in enumerate(STIRLING_SERIES))
    rising_factorial = math.prod(
        (z + k for k in range(1, STIRLING_SHIFT)), start=z.cast("double")
    )
    return (
        (w - 0.5) * log(w)
        - w
        + 0.5 * math.log(2 * math.pi)
        + series
        - log(rising_factorial)
    )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
