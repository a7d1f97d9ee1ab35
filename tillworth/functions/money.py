"""Monetary expressions. Amounts are decimals so sums are exact and independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


def to_money(amount: Column) -> Column:
    """Round to cents, half away from zero. NaN and magnitudes of 1e16 or more become null."""
    return amount.try_cast(MONEY)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``. Return 0 if there are no values."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return coalesce(F.sum(amount), lit(0))


def safe_mean(exact_total: Column, count: Column) -> Column:
    """Return ``exact_total / count`` as a double, or 0 if the count is 0."""
    return coalesce(try_divide(exact_total.cast("double"), count), lit(0.0))
