"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.jobs.ingest import ExportStore
from tillworth.sources.exports import add_line_numbers, with_file_blocks
from tillworth.streaming.base import TableStream


class CsvIngestStream(TableStream):
    """Appends valid records, deduplicated across file redeliveries, and quarantines the rest."""

    source_table = "export_rows"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = ExportStore(spark, folder)
        self.tables = self.store.tables

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.load(batch_df)

    def result(self) -> DataFrame:
        return self.store.read()


class ExportFileStream(CsvIngestStream):
    """Ingests raw export files directly rather than from a table of their lines.

    Spark processes each path only once, so redelivered files must land in a new directory. Use
    ``delivery_folders`` to strip that directory from their file names.
    """

    def __init__(self, spark: SparkSession, folder: str, delivery_folders: int = 0):
        super().__init__(spark, folder)
        self.delivery_folders = delivery_folders

    def watch(self, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
        rate_limit_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, **rate_limit_options
        )
        return with_file_blocks(
            reader.text(landing_dir), landing_dir, self.delivery_folders
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.load(add_line_numbers(batch_df))
