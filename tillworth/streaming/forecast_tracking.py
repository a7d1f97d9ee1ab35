"""Track incoming sales against a stored spend forecast, by household decile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tillworth.functions.dates import days_interval, timestamp_ntz_literal
from tillworth.functions.money import MONEY_TOTAL, total
from tillworth.operators.insights import rank_by_spend
from tillworth.operators.lines import filter_not_null, get_max_timestamp
from tillworth.operators.ranking import decile
from tillworth.reporting import format_output
from tillworth.scratch import materialize
from tillworth.settings import HORIZON_DAYS
from tillworth.sources.tables import StoredTable, UpsertTable
from tillworth.streaming.base import TableStream

_FORECAST_SCHEMA = (
    "household_key bigint, cutoff timestamp_ntz, decile int, predicted_spend double"
)
_BUYERS_SCHEMA = "household_key bigint"
_DECILE_METRICS_SCHEMA = (
    "decile int, household_count bigint, predicted_revenue double, "
    f"buyers bigint, actual_revenue {MONEY_TOTAL}"
)


class ForecastTrackingStream(TableStream):
    """Accumulates the ``forecast`` households' sales within the horizon, by decile, in ``figures``.

    The ``buyers`` table records households that have already purchased, so each is counted once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, horizon_days: int = HORIZON_DAYS
    ):
        super().__init__(spark, folder)
        self.horizon_days = horizon_days
        key_columns = ["household_key"]
        self.forecast = StoredTable(
            spark, f"{folder}/forecast", _FORECAST_SCHEMA, key_columns, searched=True
        )
        self.figures = UpsertTable(
            spark, f"{folder}/figures", _DECILE_METRICS_SCHEMA, ["decile"]
        )
        self.buyers = StoredTable(
            spark, f"{folder}/buyers", _BUYERS_SCHEMA, key_columns, searched=True
        )
        self.tables = [self.figures, self.buyers]

    def fix_forecast(self, predictions: DataFrame) -> None:
        """Store each household's ``predicted_spend`` and ``cutoff`` if no forecast exists yet."""
        if not self.forecast.commits():
            ranked_df = rank_by_spend(
                predictions.select("household_key", "cutoff", "predicted_spend")
            )
            self.forecast.append(
                ranked_df.withColumn("decile", decile("spend_rank", "households"))
            )
        if not self.figures.commits():
            forecast_by_decile = self.forecast.read().groupBy("decile")
            self.figures.upsert(
                forecast_by_decile.agg(
                    count("*").alias("household_count"),
                    F.sum("predicted_spend").alias("predicted_revenue"),
                    lit(0).alias("buyers"),
                    lit(0).alias("actual_revenue"),
                )
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self.figures.commits():
            raise RuntimeError(f"no forecast has been fixed in {self.folder}")
        cutoff = timestamp_ntz_literal(
            get_max_timestamp(self.forecast.read(), "cutoff")
        )
        in_forecast_period = col("ts").between(
            cutoff, cutoff + days_interval(self.horizon_days)
        )
        tracked_lines = filter_not_null(stream_df, "household_key").where(
            in_forecast_period
        )
        return tracked_lines.select("household_key", "sales_value")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.buyers.has_batch(batch_id):
            return
        sales = materialize(
            batch_df.groupBy("household_key").agg(total("sales_value").alias("sales"))
        )
        household_keys = sales.select("household_key")
        returning_buyers = self.buyers.lookup(household_keys).withColumn(
            "returning", lit(True)
        )
        tracked_sales = materialize(
            sales.join(self.forecast.lookup(household_keys), "household_key")
            .join(returning_buyers, "household_key", "left")
            .select(
                "household_key", "decile", "sales", isnull("returning").alias("is_new")
            )
        )
        increments = tracked_sales.groupBy("decile").agg(
            lit(0).alias("household_count"),
            lit(0.0).alias("predicted_revenue"),
            count_if("is_new").alias("buyers"),
            F.sum("sales").alias("actual_revenue"),
        )
        # Write buyers last, so that a replayed batch still identifies them as new.
        self.figures.add(increments, batch_id)
        self.buyers.append(tracked_sales.where("is_new"), batch_id)

    def result(self) -> DataFrame:
        return format_output(self.figures.read())
