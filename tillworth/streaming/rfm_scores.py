"""Streaming RFM (recency, frequency, monetary value) and probability alive per household."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    size,
    when,
    zeroifnull,
)

from tillworth.functions.money import MONEY_TOTAL
from tillworth.models.bgnbd import BgNbd
from tillworth.models.valuation import PUBLISHED_PURCHASE_MODEL, probability_alive
from tillworth.operators.rfm import (
    RFM_COLUMNS,
    aggregate_daily_purchases,
    summarize_purchase_history,
    rfm_from_history,
)
from tillworth.sources.tables import UpsertTable
from tillworth.streaming.base import TableStream

_HISTORY_SCHEMA = (
    "household_key bigint, first_date date, last_date date, purchase_days bigint, "
    f"first_date_sales {MONEY_TOTAL}, total_sales {MONEY_TOTAL}, dates array<date>"
)


class RfmScoreStream(TableStream):
    """Maintains one row per household with its purchase dates, bounded at one entry per day.

    Age and probability alive change for every household when the latest date advances, so they are
    computed at read time. Each batch writes only the households that appear in it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: BgNbd = PUBLISHED_PURCHASE_MODEL
    ):
        super().__init__(spark, folder)
        self.model = model
        self.history = UpsertTable(
            spark,
            f"{folder}/history",
            _HISTORY_SCHEMA,
            ["household_key"],
            searched=True,
        )
        self.tables = [self.history]

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_history = summarize_purchase_history(
            aggregate_daily_purchases(batch_df), dates=collect_list("day")
        )
        self.history.upsert(
            _merge_history(self.history.with_stored(batch_history)), batch_id
        )

    def result(self) -> DataFrame:
        last_date = self.history.scan().agg(F.max("last_date")).first()[0]
        rfm = rfm_from_history(self.history.read(), last_date)
        return probability_alive(rfm.select(*RFM_COLUMNS), self.model)


def _merge_history(history_df: DataFrame) -> DataFrame:
    """Merge each household's new and ``stored`` history. Late data may move its first date back."""
    first_date = least("first_date", "stored.first_date")
    new_first_date_sales = when(
        col("first_date") == first_date, col("first_date_sales")
    )
    stored_first_date_sales = when(
        col("stored.first_date") == first_date, col("stored.first_date_sales")
    )
    dates = array_sort(array_union("dates", coalesce("stored.dates", "dates")))
    return history_df.withColumns(
        {
            "first_date": first_date,
            "last_date": greatest("last_date", "stored.last_date"),
            "purchase_days": size(dates),
            "first_date_sales": zeroifnull(new_first_date_sales)
            + zeroifnull(stored_first_date_sales),
            "total_sales": col("total_sales") + zeroifnull("stored.total_sales"),
            "dates": dates,
        }
    )
