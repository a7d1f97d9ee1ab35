"""Base classes for streaming jobs.

Lines can arrive months late and must not be dropped, so there is no watermark and state is never
evicted. State is therefore kept on disk, and each batch reads only the keys it touches. Jobs with a
single aggregation use Spark's state store; the others use stored tables with key lookups.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworth.folders import exists
from tillworth.reporting import format_output
from tillworth.session import clone_session
from tillworth.sources.streams import watch_folder
from tillworth.sources.tables import StoredTable, UpsertTable

ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class TableStream(ABC):
    """A streaming job that maintains its tables and checkpoint under ``folder``.

    Writes are idempotent: on restart Spark replays the unfinished batch with the same ID, and each
    table applies a batch ID only once. Results are independent of arrival order and batch size.
    """

    # The warehouse table whose rows the stream consumes.
    source_table = "basket_lines"
    # The tables that each batch updates, in write order.
    tables: list[StoredTable]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def watch(self, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the files arriving in ``landing_dir``."""
        return watch_folder(self.spark, landing_dir, self.source_table, files_per_batch)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before its batches are passed to :meth:`merge`."""
        return stream_df

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, running a batch every ``trigger_interval``, such as "10 minutes".

        Without an interval, the query processes all available data and stops.
        """
        checkpoint_dir = f"{self.folder}/checkpoint"
        if not exists(self.spark, checkpoint_dir) and self.tables[0].has_batch(0):
            raise RuntimeError(
                f"the tables have been filled, but {checkpoint_dir} is missing"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(self.merge)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class AggregateStream(TableStream):
    """A streaming job that upserts the updated rows of the aggregation built by :meth:`prepare`.

    ``state_config`` applies to a dedicated session, ``self.spark``. The input stream must be
    created in that session, as :meth:`watch` does.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        key: Sequence[str],
        state_config: Mapping[str, str],
    ):
        super().__init__(clone_session(spark, state_config), folder)
        self.table = UpsertTable(spark, f"{folder}/{name}", schema, key)
        self.tables = [self.table]

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if stream_df.sparkSession is not self.spark:
            raise ValueError(
                "the stream must be made by this job's watch() or in its session"
            )
        return super().start(stream_df, trigger_interval)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Spark commits state only when a batch is consumed, so consume replayed batches too.
            batch_df.write.save(format="noop", mode="append")
        else:
            self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return format_output(self.table.read())
