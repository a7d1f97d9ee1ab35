"""Descriptive queries for historical sales and customer lifetime value (CLV)."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators import (
    categories,
    channels,
    cohorts,
    customers,
    formulas,
    sales,
    segments,
)
from tillworth.operators.profile import profile_table
from tillworth.operators.rfm import rfm_summary
from tillworth.reporting import format_output
from tillworth.sources.warehouse import (
    LINE_COLUMNS,
    lines_from_orders,
    read_lines,
    read_table,
    get_table_path,
)


def profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw ``basket_lines`` table: schema, size, missing values and sample values."""
    return profile_table(spark.read.parquet(get_table_path(data_dir, "basket_lines")))


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales across all lines."""
    return format_output(sales.total_sales(read_lines(spark, data_dir)))


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total sales with the rollups that exclude null keys or timestamps."""
    return format_output(sales.reconcile_sales(read_lines(spark, data_dir)))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by calendar month, zero-filling missing months."""
    return format_output(sales.monthly_sales(read_lines(spark, data_dir)))


def weekly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and week, zero-filling missing weeks."""
    return format_output(sales.weekly_category_sales(read_lines(spark, data_dir)))


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket's sales total and timestamp."""
    return format_output(customers.basket_totals(read_lines(spark, data_dir)))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's acquisition month, active span, basket count and spend."""
    return format_output(_load_customer_summary(spark, data_dir))


def assign_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line with its household's acquisition month."""
    return customers.assign_cohort(read_lines(spark, data_dir).select(*LINE_COLUMNS))


def population_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average household CLV using the churn and five-year lifetime formulas."""
    return formulas.population_clv(_load_customer_summary(spark, data_dir))


def cohort_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CLV for each monthly acquisition cohort using the churn and lifetime formulas."""
    return formulas.cohort_clv(_load_customer_summary(spark, data_dir))


def cohort_clv_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort CLV from separate ``orders`` and ``lineitem`` tables."""
    orders, order_lines = (
        read_table(spark, data_dir, name) for name in ("orders", "lineitem")
    )
    return formulas.cohort_clv(
        customers.customer_summary(lines_from_orders(orders, order_lines))
    )


def clv_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort CLV over a grid of churn thresholds, margins and assumed lifetimes."""
    return formulas.clv_sensitivity(_load_customer_summary(spark, data_dir))


def clv_month_end_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population CLV as of each month end."""
    return cohorts.clv_month_end_history(read_lines(spark, data_dir))


def cohort_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention and realised profit by months since acquisition."""
    return format_output(cohorts.cohort_value_curve(read_lines(spark, data_dir)))


def channel_clv_net_of_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CLV net of customer acquisition cost for each channel."""
    households = read_table(spark, data_dir, "households")
    return channels.channel_clv_net_of_cost(
        _load_customer_summary(spark, data_dir), households
    )


def channel_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many households pay back their acquisition cost per channel, and how quickly."""
    households = read_table(spark, data_dir, "households")
    return channels.channel_payback(read_lines(spark, data_dir), households)


def clv_by_first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CLV grouped by each household's first purchased category."""
    first_categories = categories.first_category(read_lines(spark, data_dir))
    enriched_summary = _load_customer_summary(spark, data_dir).join(
        first_categories, "household_key"
    )
    return formulas.cohort_clv(enriched_summary, cohort="first_category")


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank households into spend deciles, with their cumulative share of sales."""
    return format_output(segments.customer_value_deciles(read_lines(spark, data_dir)))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each household by its recency, frequency and monetary (RFM) quintiles."""
    return format_output(
        segments.rfm_segments(rfm_summary(read_lines(spark, data_dir)))
    )


def household_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's top three categories by line count and top three by spend."""
    return format_output(
        categories.household_top_categories(read_lines(spark, data_dir))
    )


def _load_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_summary(read_lines(spark, data_dir))
