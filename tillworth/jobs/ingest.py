"""Ingest raw CSV exports into a typed table and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when, xxhash64

from tillworth.scratch import materialize
from tillworth.session import run_concurrently
from tillworth.sources.exports import (
    ACCEPTED,
    ERROR_STATUSES,
    RECORD_KEY,
    classify_records,
)
from tillworth.sources.tables import StoredTable
from tillworth.sources.warehouse import LINE_SCHEMA

CONFLICT = "conflict"

_DEDUP_KEY = (*RECORD_KEY, "text_hash")
_LINES_SCHEMA = f"file_name string, line_no bigint, {LINE_SCHEMA}, text_hash bigint"
_QUARANTINE_SCHEMA = (
    "file_name string, line_no bigint, raw_text string, reason string, text_hash bigint"
)


class ExportStore:
    """Manages the ``lines`` and ``quarantine`` tables under one folder.

    Records are deduplicated by file name, line number and raw text, so loading is idempotent: a
    redelivered file adds nothing, and rerunning a load that wrote only one table completes it. A
    valid record whose key already belongs to a different valid record is quarantined as a conflict.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.lines = StoredTable(
            spark, f"{folder}/lines", _LINES_SCHEMA, RECORD_KEY, searched=True
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, _DEDUP_KEY, searched=True
        )
        self.tables = [self.lines, self.quarantine]

    def load(self, export_rows: DataFrame) -> None:
        """Parse the rows once and append the records that are not already stored."""
        deduplicated = export_rows.select(*RECORD_KEY, "raw_text").distinct()
        parsed = classify_records(deduplicated).withColumn(
            "text_hash", xxhash64("raw_text")
        )
        is_valid = col("status") == ACCEPTED
        min_valid_hash = F.min(when(is_valid, col("text_hash"))).over(
            Window.partitionBy(*RECORD_KEY)
        )
        is_conflict = is_valid & (
            col("text_hash") != coalesce("stored.text_hash", min_valid_hash)
        )
        classified = self.lines.with_stored(parsed).withColumns(
            {
                "reason": when(is_conflict, CONFLICT).otherwise(col("status")),
                "is_new": isnull("stored"),
            }
        )
        records = materialize(classified.drop("stored", "status"))
        reason = col("reason")
        run_concurrently(
            self.spark,
            lambda: self.lines.append(
                records.where(col("is_new") & (reason == ACCEPTED))
            ),
            lambda: self.quarantine.append_new(
                records.where(reason.isin(*ERROR_STATUSES, CONFLICT))
            ),
        )

    def read(self) -> DataFrame:
        """Return the valid records as transaction lines, with source file name and line number."""
        return self.lines.read().drop("text_hash")
