"""Probabilistic job: fit the BG/NBD and Gamma-Gamma models and estimate CLV per repeat buyer."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.models.bgnbd import BgNbd
from tillworth.models.fit_reports import coefficient_table, convergence_table
from tillworth.models.gamma_gamma import GammaGamma
from tillworth.models.valuation import (
    ValueModels,
    discounted_clv,
    fit_value_models,
    probability_alive_matrix,
)
from tillworth.operators.rfm import (
    RFM_COLUMNS,
    filter_nonpositive_monetary,
    filter_positive_monetary,
    rfm_summary,
)
from tillworth.settings import ProbabilisticSettings
from tillworth.sources.csv_lines import CsvFormat, staged_transactions
from tillworth.sources.outputs import write_outputs


def run_probabilistic_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: ProbabilisticSettings = ProbabilisticSettings(),
    csv_format: CsvFormat = CsvFormat(),
) -> None:
    """Read CSV transactions and write :func:`probabilistic_tables`, overwriting prior output."""
    with staged_transactions(spark, input_path, csv_format) as lines:
        write_outputs(spark, output_path, probabilistic_tables(lines, settings))


def probabilistic_tables(
    lines: DataFrame, settings: ProbabilisticSettings = ProbabilisticSettings()
) -> dict[str, DataFrame]:
    """Build the job's output tables, keyed by name.

    ``set_aside`` lists the households excluded from both fits. ``purchase_model`` and
    ``spend_model`` hold the coefficients, and ``convergence`` holds each fit's convergence status.
    ``probability_alive_matrix`` is the fitted model's lookup grid, and ``scored_households`` has
    each repeat buyer's CLV.
    """
    spark = lines.sparkSession
    rfm = rfm_summary(lines).select(*RFM_COLUMNS)
    buyers = filter_positive_monetary(rfm)
    models = fit_value_models(buyers, settings)
    return {
        "set_aside": filter_nonpositive_monetary(rfm),
        "purchase_model": coefficient_table(spark, models.fits[:1]),
        "spend_model": coefficient_table(spark, models.fits[1:]),
        "convergence": convergence_table(spark, models.fits),
        "probability_alive_matrix": probability_alive_matrix(buyers, models.purchases),
        "scored_households": discounted_clv(
            buyers, models.purchases, models.spend, settings
        ),
    }


def read_value_models(spark: SparkSession, output_path: str) -> ValueModels:
    """Load the model parameters from a previous run to score new data without refitting."""
    purchase_params, spend_params = (
        dict(
            spark.read.parquet(f"{output_path}/{name}")
            .select("parameter", "estimate")
            .collect()
        )
        for name in ("purchase_model", "spend_model")
    )
    if not purchase_params:
        raise LookupError(
            f"the run that wrote {output_path} had no repeat buyers to fit"
        )
    return ValueModels(BgNbd(**purchase_params), GammaGamma(**spend_params))
