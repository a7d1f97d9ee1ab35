"""Descriptive job: sales reports and average household CLV, overall and per cohort."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators.customers import customer_summary
from tillworth.operators.formulas import cohort_clv, population_clv
from tillworth.operators.profile import profile_csv_source
from tillworth.operators.sales import monthly_sales, reconcile_sales
from tillworth.reporting import log_table, format_output
from tillworth.scratch import materialize
from tillworth.session import run_concurrently
from tillworth.settings import FormulaSettings
from tillworth.sources.csv_lines import CsvFormat, staged_transactions
from tillworth.sources.outputs import write_outputs
from tillworth.sources.warehouse import LINE_COLUMNS


def run_descriptive_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: FormulaSettings = FormulaSettings(),
    csv_format: CsvFormat = CsvFormat(),
) -> None:
    """Read CSV transactions and write :func:`descriptive_tables`, overwriting prior output."""
    with staged_transactions(spark, input_path, csv_format, all_columns=True) as lines:
        write_outputs(spark, output_path, descriptive_tables(lines, settings))


def descriptive_tables(
    source_lines: DataFrame, settings: FormulaSettings = FormulaSettings()
) -> dict[str, DataFrame]:
    """Build the job's output tables, keyed by name.

    ``profile`` and ``total_sales`` describe the input, including any extra columns, and are also
    logged. ``monthly_sales`` has no gaps, ``customer_summary`` has one row per household, and
    ``population_clv`` and ``cohort_clv`` contain the CLV from both formulas.
    """
    lines = source_lines.select(*LINE_COLUMNS)
    profile, sales, customers = run_concurrently(
        lines.sparkSession,
        lambda: materialize(profile_csv_source(source_lines)),
        lambda: materialize(reconcile_sales(lines)),
        lambda: materialize(customer_summary(lines)),
    )
    log_table("column profile", profile)
    log_table("total sales", sales)
    tables = {
        "profile": profile,
        "total_sales": sales,
        "monthly_sales": monthly_sales(lines),
        "customer_summary": customers,
        "population_clv": population_clv(customers, settings),
        "cohort_clv": cohort_clv(customers, settings),
    }
    return {name: format_output(df) for name, df in tables.items()}
