"""A persisted per-household summary, updated incrementally from new lines and restated baskets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    max_by,
    nullif,
    when,
    zeroifnull,
)

from tillworth.functions.money import MONEY_TOTAL, total
from tillworth.operators.customers import (
    BASKET_KEY,
    SUMMARY_COLUMNS,
    aggregate_baskets,
    aggregate_households,
    with_summary_columns,
)
from tillworth.operators.lines import (
    filter_not_null,
    get_max_timestamp,
    filter_loaded_after,
)
from tillworth.reporting import format_output
from tillworth.scratch import materialize
from tillworth.sources.tables import UpsertTable

# The last three columns hold the row's previous values; was_total is null for a new basket.
_BASKETS_SCHEMA = (
    f"household_key bigint, basket_id bigint, total_sales_basket {MONEY_TOTAL}, "
    "first_ts timestamp_ntz, ts timestamp_ntz, restated_at timestamp_ntz, "
    f"was_total {MONEY_TOTAL}, was_first_ts timestamp_ntz, was_ts timestamp_ntz"
)
_HOUSEHOLDS_SCHEMA = (
    "household_key bigint, start_month string, time_days bigint, frequency bigint, "
    f"total_sales {MONEY_TOTAL}, avg_sales double, restated boolean, "
    "first_ts timestamp_ntz, first_basket_ts timestamp_ntz, last_basket_ts timestamp_ntz"
)
_MIN_LOADED_AT = datetime(2, 1, 1)


class SummaryStore:
    """A ``baskets`` table whose commits are each applied exactly once to a ``households`` table.

    Changed baskets keep their previous values, so household aggregates can be updated by the delta.
    This avoids re-aggregating hot keys, such as a shared card that appears in every batch. If a run
    fails between the two writes, the next run completes the update.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.baskets = UpsertTable(
            spark, f"{store_dir}/baskets", _BASKETS_SCHEMA, BASKET_KEY, searched=True
        )
        self.households = UpsertTable(
            spark,
            f"{store_dir}/households",
            _HOUSEHOLDS_SCHEMA,
            ["household_key"],
            searched=True,
        )
        self.tables = [self.baskets, self.households]

    def initialize(self, lines: DataFrame) -> None:
        """Bootstrap the store from historical lines before streaming, unless already initialized."""
        if not self.baskets.commits():
            self.add_lines(lines)
        self._follow_baskets()

    def append_loads(self, lines: DataFrame) -> None:
        """Ingest loads newer than the last one processed. Loads must arrive complete and in order.

        The batch ID is derived from the run's latest load timestamp, so a store must be populated
        either by this method or by :meth:`initialize` and a stream, not both.
        """
        initialized = bool(self.baskets.commits())
        last_batch_id = self.baskets.last_batch()
        if initialized and last_batch_id < _load_number(_MIN_LOADED_AT):
            raise RuntimeError(
                f"{self.baskets.path} does not know which loads it holds"
            )
        new_lines = filter_loaded_after(
            lines,
            datetime.min + last_batch_id * datetime.resolution if initialized else None,
        )
        max_loaded_at = get_max_timestamp(new_lines, "loaded_at")
        if max_loaded_at or not initialized:
            self.add_lines(new_lines, _load_number(max_loaded_at or _MIN_LOADED_AT))
        self._follow_baskets()

    def add_lines(self, lines: DataFrame, batch_id: int | None = None) -> None:
        """Merge lines into new or existing baskets. Restated baskets are complete and are skipped."""
        sales = col("total_sales_basket") + zeroifnull("stored.total_sales_basket")
        merged_baskets = self.baskets.with_stored(aggregate_baskets(lines)).withColumns(
            {
                "total_sales_basket": sales,
                "first_ts": least("first_ts", "stored.first_ts"),
                "ts": greatest("ts", "stored.ts"),
                "restated_at": col("stored.restated_at"),
            }
        )
        self._store(merged_baskets.where("restated_at IS NULL"), batch_id)

    def restate(self, restated_lines: DataFrame) -> None:
        """Upsert complete baskets, keeping the latest by ``loaded_at`` regardless of arrival order."""
        if not self.baskets.commits():
            raise RuntimeError(f"{self.baskets.path} has not been initialized")
        value_columns = ("total_sales_basket", "first_ts", "ts")
        latest_baskets = (
            aggregate_baskets(filter_not_null(restated_lines, "basket_id"), "loaded_at")
            .groupBy(*BASKET_KEY)
            .agg(
                F.max("loaded_at").alias("restated_at"),
                *[max_by(name, "loaded_at").alias(name) for name in value_columns],
            )
        )
        is_newer = "stored.restated_at IS NULL OR restated_at > stored.restated_at"
        self._store(self.baskets.with_stored(latest_baskets).where(is_newer))

    def read(self) -> DataFrame:
        """Return the summary and ``restated`` flag for each household with at least one basket."""
        return format_output(
            self.households.read().where("frequency > 0"), *SUMMARY_COLUMNS, "restated"
        )

    def _store(self, changed_baskets: DataFrame, batch_id: int | None = None) -> None:
        previous_values = {
            "was_total": col("stored.total_sales_basket"),
            "was_first_ts": col("stored.first_ts"),
            "was_ts": col("stored.ts"),
        }
        self._follow_baskets()
        self.baskets.upsert(changed_baskets.withColumns(previous_values), batch_id)
        self._follow_baskets()

    def _follow_baskets(self) -> None:
        """Apply the latest ``baskets`` commit to ``households``, unless already applied."""
        version = self.baskets.version()
        if version is None or self.households.has_batch(version):
            return
        updates = _apply_changes(
            self.households.with_stored(_aggregate_changes(self.baskets.last_written()))
        )
        if self.households.commits():
            updates = materialize(updates)
            all_baskets = self.baskets.lookup(
                updates.where("unsure").select("household_key")
            )
            recomputed = aggregate_households(
                all_baskets, restated=count("restated_at") > 0
            )
            updates = (
                updates.where("NOT unsure")
                .select(recomputed.columns)
                .unionByName(recomputed)
            )
        self.households.upsert(with_summary_columns(updates), batch_id=version)


def _load_number(loaded_at: datetime) -> int:
    return (loaded_at - datetime.min) // datetime.resolution


def _aggregate_changes(baskets: DataFrame) -> DataFrame:
    """Aggregate changed baskets by household, including replaced totals and superseded timestamps."""
    is_update = isnotnull("basket_id") & isnotnull("was_total")
    superseded_first_ts = nullif("was_first_ts", "first_ts")
    superseded_ts = when(is_update, nullif("was_ts", "ts"))
    return aggregate_households(
        baskets.withColumns(
            {"start_left": superseded_first_ts, "time_left": superseded_ts}
        ),
        restated=count("restated_at") > 0,
        replaced_baskets=count_if(is_update),
        replaced_sales=total("was_total", where=is_update),
        first_start_left=F.min("start_left"),
        first_time_left=F.min("time_left"),
        last_time_left=F.max("time_left"),
    )


def _apply_changes(changes: DataFrame) -> DataFrame:
    """Merge the output of :func:`_aggregate_changes` with the ``stored`` aggregates.

    Sums can be adjusted by a delta, but min and max timestamps cannot. If the earliest basket moves
    later or the latest moves earlier, the household is flagged ``unsure`` for a full recompute.
    """
    frequency = (
        col("frequency") - col("replaced_baskets") + zeroifnull("stored.frequency")
    )
    sales = (
        col("total_sales") - col("replaced_sales") + zeroifnull("stored.total_sales")
    )
    merged = changes.withColumns(
        {
            "frequency": frequency,
            "total_sales": sales,
            "restated": greatest("restated", "stored.restated"),
            "first_ts": least("first_ts", "stored.first_ts"),
            "first_basket_ts": least("first_basket_ts", "stored.first_basket_ts"),
            "last_basket_ts": greatest("last_basket_ts", "stored.last_basket_ts"),
        }
    )
    needs_recompute = (
        (col("first_start_left") == col("first_ts"))
        | (col("first_time_left") == col("first_basket_ts"))
        | (col("last_time_left") == col("last_basket_ts"))
    )
    return merged.withColumn("unsure", needs_recompute.eqNullSafe(True)).drop("stored")
