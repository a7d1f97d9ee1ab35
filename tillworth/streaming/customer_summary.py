"""Streaming summary of each household's basket count, spend and cohort."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.jobs.summary import SummaryStore
from tillworth.streaming.base import TableStream


class CustomerSummaryStream(TableStream):
    """Incrementally updates the batch job's summary. Baskets that span batches are counted once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = SummaryStore(spark, folder)
        self.tables = self.store.tables

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.add_lines(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.store.read().drop("restated")
