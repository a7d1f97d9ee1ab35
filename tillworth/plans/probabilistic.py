"""Purchase and spend model queries: RFM inputs, fitting, and scoring with published parameters."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.models import clusters, fit_reports, valuation
from tillworth.models.bgnbd import fit_bgnbd_many
from tillworth.models.valuation import PUBLISHED_PURCHASE_MODEL, PUBLISHED_SPEND_MODEL
from tillworth.operators import rfm
from tillworth.operators.channels import with_channel
from tillworth.operators.rfm import RFM_COLUMNS
from tillworth.reporting import format_output
from tillworth.scratch import materialize
from tillworth.sources.warehouse import lines_from_events, read_lines, read_table

_PUBLISHED_MODELS = (PUBLISHED_PURCHASE_MODEL, PUBLISHED_SPEND_MODEL)


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's repeat frequency, recency, age and mean repeat spend."""
    return _load_household_rfm(spark, data_dir).select(*RFM_COLUMNS)


def rfm_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the RFM summary from the purchase events in a generic event log."""
    lines = lines_from_events(read_table(spark, data_dir, "events"))
    return rfm.rfm_summary(lines).select(*RFM_COLUMNS)


def rfm_calibration_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calibration-period RFM with holdout frequency and sales for the last 90 days."""
    households = rfm.rfm_calibration_holdout(read_lines(spark, data_dir))
    return format_output(households, *RFM_COLUMNS, "holdout_frequency", "holdout_sales")


def positive_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat buyers with positive monetary value, used to fit the models."""
    return _load_repeat_buyer_rfm(spark, data_dir).select(*RFM_COLUMNS)


def nonpositive_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the households excluded from the spend model, with the exclusion reason."""
    return rfm.filter_nonpositive_monetary(_load_household_rfm(spark, data_dir))


def frequency_spend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate frequency with spend to check the spend model's independence assumption."""
    return rfm.frequency_spend_correlation(_load_repeat_buyer_rfm(spark, data_dir))


def household_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repeat buyers into five behavioural segments."""
    return clusters.cluster_households(_load_repeat_buyer_rfm(spark, data_dir))


def probability_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each household is still active."""
    households = rfm_summary(spark, data_dir).drop("monetary_value")
    return valuation.probability_alive(households, PUBLISHED_PURCHASE_MODEL)


def probability_alive_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of P(alive) for every combination of frequency and recency."""
    return valuation.probability_alive_matrix(
        _load_repeat_buyer_rfm(spark, data_dir), PUBLISHED_PURCHASE_MODEL
    )


def expected_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each repeat buyer's average spend per future purchase date."""
    buyers = _load_repeat_buyer_rfm(spark, data_dir).select(
        "household_key", "frequency", "monetary_value"
    )
    return valuation.expected_average_sales(buyers, PUBLISHED_SPEND_MODEL)


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each household's number of purchase dates in the next 30, 60 and 90 days."""
    forecast = valuation.expected_purchases(
        _load_household_rfm(spark, data_dir), PUBLISHED_PURCHASE_MODEL
    )
    return forecast.select("household_key", "horizon_days", "expected_purchases")


def discounted_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each repeat buyer's discounted revenue and profit over the next three months."""
    scored = valuation.discounted_clv(
        positive_monetary(spark, data_dir), *_PUBLISHED_MODELS
    )
    return scored.drop("frequency", "recency", "age_days", "monetary_value")


def customer_equity_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer equity per cohort for several horizons and discount rates."""
    return valuation.customer_equity_scenarios(
        _load_repeat_buyer_rfm(spark, data_dir), *_PUBLISHED_MODELS
    )


def active_base_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active households at each month end."""
    return valuation.active_base_history(
        read_lines(spark, data_dir), PUBLISHED_PURCHASE_MODEL
    )


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank likely churned repeat buyers by descending spend, each with a category to offer."""
    buyers = _load_repeat_buyer_rfm(spark, data_dir)
    lines = read_lines(spark, data_dir)
    return format_output(
        valuation.win_back_list(buyers, lines, PUBLISHED_PURCHASE_MODEL)
    )


def model_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's log-likelihood under the purchase and spend models."""
    return valuation.model_log_likelihood(
        _load_household_rfm(spark, data_dir), *_PUBLISHED_MODELS
    )


def fit_bgnbd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the purchase model to all repeat buyers and report coefficients with uncertainty."""
    return fit_reports.coefficient_table(
        spark, fit_bgnbd_many(_load_repeat_buyer_rfm(spark, data_dir))
    )


def fit_gamma_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the spend model to all repeat buyers, with and without monetary scaling."""
    return fit_reports.spend_model_variants(_load_repeat_buyer_rfm(spark, data_dir))


def bgnbd_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the purchase model with five penalty values and compare goodness of fit."""
    return fit_reports.penalty_sweep(_load_repeat_buyer_rfm(spark, data_dir))


def fit_bgnbd_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a purchase model per acquisition channel to compare purchase rates and retention."""
    household_channels = read_table(spark, data_dir, "households").select(
        "household_key", "channel"
    )
    buyers = materialize(
        with_channel(positive_monetary(spark, data_dir), household_channels)
    )
    return fit_reports.purchase_model_by_segment(buyers, "channel")


def bgnbd_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the purchase model using the last 90 days as the holdout period."""
    households = rfm.rfm_calibration_holdout(read_lines(spark, data_dir))
    return fit_reports.purchase_backtest(rfm.filter_positive_monetary(households))


def _load_household_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_summary(read_lines(spark, data_dir))


def _load_repeat_buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.filter_positive_monetary(_load_household_rfm(spark, data_dir))
