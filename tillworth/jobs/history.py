"""Persistent purchase history with incremental loads and upserts of restated baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from tillworth.functions.money import MONEY_TOTAL, total
from tillworth.operators.customers import BASKET_KEY
from tillworth.operators.joins import lookup_join
from tillworth.operators.lines import (
    filter_not_null,
    get_max_timestamp,
    filter_loaded_after,
)
from tillworth.scratch import materialize
from tillworth.session import run_concurrently
from tillworth.sources.tables import StoredTable, UpsertTable
from tillworth.sources.warehouse import LOADED_LINE_SCHEMA

_LOADS_SCHEMA = (
    f"loaded_at timestamp_ntz, line_count bigint, sales_value {MONEY_TOTAL}, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz, run_number int"
)


class PurchaseHistory:
    """Stores the original ``lines``, an audit table of ``loads`` and the ``restated`` baskets.

    A basket's restated rows with the same ``loaded_at`` form one version. Any version supersedes
    the basket's original lines, and the latest version takes precedence, so deliveries can be
    replayed or arrive out of order as long as each contains complete loads. Restatements are
    stored separately, so writing them neither reads nor rewrites ``lines``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, schema = spark, LOADED_LINE_SCHEMA
        self.lines = StoredTable(spark, f"{folder}/lines", schema)
        self.loads = StoredTable(spark, f"{folder}/loads", _LOADS_SCHEMA)
        self.restated = UpsertTable(spark, f"{folder}/restated", schema, BASKET_KEY)
        self.quarantine = UpsertTable(
            spark, f"{folder}/quarantine", schema, ["loaded_at"]
        )
        self.tables = [self.lines, self.loads, self.restated, self.quarantine]

    def append_loads(self, lines: DataFrame) -> None:
        """Append loads newer than the last stored one. Loads must arrive complete and in order."""
        self._record_last_run()
        new_lines = filter_loaded_after(
            lines, get_max_timestamp(self.loads.read(), "loaded_at")
        )
        if not self.lines.commits() or not new_lines.isEmpty():
            self.lines.append(new_lines)
            self._record_last_run()

    def restate(self, restated_lines: DataFrame) -> None:
        """Upsert complete baskets. Rows with a null in the basket key go to ``quarantine``."""
        if not self.lines.commits():
            raise RuntimeError(f"{self.lines.path} has not been initialized")
        null_key_lines = restated_lines.where(
            isnull("household_key") | isnull("basket_id")
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.upsert(null_key_lines),
            lambda: self.restated.upsert(
                self._newer_versions(filter_not_null(restated_lines, *BASKET_KEY))
            ),
        )

    def read(self) -> DataFrame:
        """Return the line-level history with restatements applied, scanning ``lines`` once."""
        restated_keys = materialize(self.restated.scan().select(*BASKET_KEY).distinct())
        unchanged = lookup_join(
            self.lines.read(), restated_keys, BASKET_KEY, "anti", skewed=False
        )
        return unchanged.unionByName(self.restated.read())

    def _record_last_run(self) -> None:
        """Record per-load statistics for the latest write, unless already recorded."""
        version = self.lines.version()
        if version is not None and not self.loads.has_batch(version):
            lines_by_load = self.lines.last_written().groupBy("loaded_at")
            load_stats = lines_by_load.agg(
                count("*").alias("line_count"),
                total("sales_value").alias("sales_value"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                lit(version + 1).alias("run_number"),
            )
            self.loads.append(load_stats, batch_id=version)

    def _newer_versions(self, restated: DataFrame) -> DataFrame:
        """Return the lines of each basket's latest version, if newer than any stored version."""
        version_key = [*BASKET_KEY, "loaded_at"]
        applied = self.restated.scan().select(
            *BASKET_KEY, col("loaded_at").alias("applied_at")
        )
        newer = (
            restated.select(version_key)
            .unionByName(applied, allowMissingColumns=True)
            .groupBy(*BASKET_KEY)
            .agg(
                F.max("loaded_at").alias("loaded_at"),
                F.max("applied_at").alias("applied_at"),
            )
            .where(isnull("applied_at") | (col("loaded_at") > col("applied_at")))
        )
        return lookup_join(
            restated, materialize(newer.select(version_key)), version_key, "semi"
        )
