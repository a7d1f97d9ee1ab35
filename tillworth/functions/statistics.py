"""Statistical expressions that return null instead of raising when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    lit,
    shiftrightunsigned,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def value_range(column: Column | str) -> Column:
    """Return an aggregate expression for the maximum minus the minimum."""
    return F.max(column) - F.min(column)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation aggregate, which is null if either column is constant."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when((value_range(x) > 0) & (value_range(y) > 0), correlation)


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) determined only by the seed and keys.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
