"""Table maintenance jobs, each run from an empty state in a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.jobs.history import PurchaseHistory
from tillworth.jobs.ingest import ExportStore
from tillworth.jobs.scoring import store_scores, store_training_snapshots
from tillworth.jobs.summary import SummaryStore
from tillworth.operators.lines import get_cumulative_snapshots, split_by_load_time
from tillworth.operators.periods import training_cutoffs
from tillworth.reporting import format_output
from tillworth.scratch import new_scratch_path
from tillworth.sources.exports import build_validation_report
from tillworth.sources.warehouse import read_lines, read_table

NUM_DELIVERIES = 3
NUM_QUARTERS = 4


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw exports as typed lines, quarantining invalid records and skipping duplicates."""
    store = ExportStore(spark, new_scratch_path(spark, "exports"))
    store.load(read_table(spark, data_dir, "export_rows"))
    return store.read().drop("line_no")


def export_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid record counts and validation failures for each export file."""
    return format_output(
        build_validation_report(read_table(spark, data_dir, "export_rows"))
    )


def append_history_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the purchase history from cumulative snapshots and return its load log."""
    history = PurchaseHistory(spark, new_scratch_path(spark, "history"))
    for snapshot in get_cumulative_snapshots(
        read_lines(spark, data_dir), NUM_DELIVERIES
    ):
        history.append_loads(snapshot)
    return format_output(history.loads.read())


def upsert_restated_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and late-arriving baskets into the purchase history and return it."""
    history = PurchaseHistory(spark, new_scratch_path(spark, "history"))
    history.append_loads(read_lines(spark, data_dir))
    history.restate(read_table(spark, data_dir, "restated_lines"))
    return history.read()


def refresh_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply restated baskets in batches and return the refreshed household summary."""
    store = SummaryStore(spark, new_scratch_path(spark, "summary"))
    store.append_loads(read_lines(spark, data_dir))
    for batch in split_by_load_time(
        read_table(spark, data_dir, "restated_lines"), NUM_DELIVERIES
    ):
        store.restate(batch)
    return store.read()


def score_current_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nightly scoring and store each household's current features and scores by date."""
    model_trees = read_table(spark, data_dir, "model_trees")
    return store_scores(
        read_lines(spark, data_dir), model_trees, new_scratch_path(spark, "scoring")
    )


def rolling_training_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and targets at four quarterly cutoffs and store one snapshot per cutoff."""
    lines = read_lines(spark, data_dir)
    cutoffs = training_cutoffs(lines, NUM_QUARTERS)
    return store_training_snapshots(lines, cutoffs, new_scratch_path(spark, "features"))
