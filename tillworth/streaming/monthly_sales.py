"""Streaming monthly sales totals, with subtotals for late-arriving lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, last_day, to_date

from tillworth.functions.dates import days_interval
from tillworth.functions.money import MONEY_TOTAL, total
from tillworth.operators.lines import filter_not_null
from tillworth.streaming.base import AggregateStream

LATENESS_THRESHOLD_DAYS = 1
# Spark creates one state store per shuffle partition, and the count cannot be changed later.
STATE_PARTITION_CONFIG = {"spark.sql.shuffle.partitions": "2"}

_MONTHLY_SALES_SCHEMA = (
    f"month_end date, line_count bigint, sales_value {MONEY_TOTAL}, "
    f"late_lines bigint, late_sales {MONEY_TOTAL}"
)


class MonthlySalesStream(AggregateStream):
    """Keeps one row per month in Spark's state store and upserts the months that changed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            "months",
            _MONTHLY_SALES_SCHEMA,
            ["month_end"],
            STATE_PARTITION_CONFIG,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = col("loaded_at") > col("ts") + days_interval(LATENESS_THRESHOLD_DAYS)
        return (
            filter_not_null(stream_df, "ts")
            .groupBy(last_day(to_date("ts")).alias("month_end"))
            .agg(
                count("*").alias("line_count"),
                total("sales_value").alias("sales_value"),
                count_if(is_late).alias("late_lines"),
                total("sales_value", where=is_late).alias("late_sales"),
            )
        )
