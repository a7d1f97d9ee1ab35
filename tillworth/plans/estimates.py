"""Approximate metrics with known error bounds, computed from sketches and bootstrap resampling."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators import bootstrap, sketches
from tillworth.operators.customers import basket_totals, customer_summary
from tillworth.sources.warehouse import read_lines


def approx_active_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct households per category by month, by year and overall."""
    return sketches.approx_active_households(read_lines(spark, data_dir))


def approx_trailing_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct households over the trailing 14, 28 and 90 days for each date."""
    return sketches.approx_trailing_households(read_lines(spark, data_dir))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate basket total quantiles by month and overall."""
    return sketches.approx_basket_quantiles(basket_totals(read_lines(spark, data_dir)))


def approx_heavy_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter households with at least 0.5% of all lines that have a household key."""
    return sketches.approx_heavy_hitter_households(read_lines(spark, data_dir))


def clv_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for population CLV and its components."""
    return bootstrap.clv_bootstrap_interval(
        customer_summary(read_lines(spark, data_dir))
    )
