"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
from collections.abc import Iterable
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from tests.support import (
    assert_same_rows,
    configured,
    make_line,
    parse_timestamp,
    write_table,
)
from tillworth.models.ensembles import score_households
from tillworth.operators.features import build_training_table
from tillworth.reporting import create_small_dataframe
from tillworth.sources.exports import read_export_files
from tillworth.sources.warehouse import read_table
from tillworth.streaming.base import TableStream
from tillworth.streaming.customer_summary import CustomerSummaryStream
from tillworth.streaming.forecast_tracking import ForecastTrackingStream
from tillworth.streaming.ingest import ExportFileStream
from tillworth.streaming.rfm_scores import RfmScoreStream


class StreamHarness:
    """Write each batch as one file in the source directory and restart the stream to process it."""

    def __init__(self, job: TableStream, base_dir: Path):
        self.job = job
        self.folder = base_dir / "inbox"
        self.numbers = count()
        self.folder.mkdir()

    def deliver(self, rows: Iterable[tuple]) -> DataFrame:
        write_table(
            self.folder / f"{next(self.numbers)}.parquet", self.job.source_table, rows
        )
        return self.job.catch_up(self.job.watch(str(self.folder), files_per_batch=1))


def uncommit_last_batch(job: TableStream) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch's last write."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_redelivered_export_file_appends_only_new_lines(spark, tmp_path):
    job = ExportFileStream(spark, str(tmp_path / "store"), delivery_folders=1)
    landing_dir = tmp_path / "landing"
    for delivery, line_count in (("monday", 300), ("tuesday", 300), ("friday", 500)):
        (landing_dir / delivery).mkdir(parents=True)
        records = [
            f"{number},1,2024-01-01,MILK,1.00" for number in range(1, line_count + 1)
        ]
        (landing_dir / delivery / "north.csv").write_text("\n".join(records))
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
            lines = job.catch_up(job.watch(str(landing_dir))).select(
                "line_no", "household_key"
            )
        assert_same_rows(
            lines, [(number, number) for number in range(1, line_count + 1)]
        )


def test_loads_export_files_with_same_name_in_different_folders(spark, tmp_path):
    job = ExportFileStream(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    for outlet, keys in (("north", (1, 2)), ("south", (3, 4, 5))):
        (landing_dir / outlet).mkdir(parents=True)
        (landing_dir / outlet / "2024-01.csv").write_text(
            "\n".join(f"{key},,,," for key in keys)
        )
        job.catch_up(job.watch(str(landing_dir)))
    job.store.load(read_export_files(spark, str(landing_dir)))
    assert_same_rows(
        job.result().select("household_key"), [(key,) for key in range(1, 6)]
    )
    assert job.store.quarantine.read().isEmpty()


def test_late_arriving_line_updates_first_purchase_date(spark, tmp_path):
    harness = StreamHarness(RfmScoreStream(spark, str(tmp_path / "store")), tmp_path)
    harness.deliver(
        [
            make_line(1, 1, "2024-01-10", value="8.00"),
            make_line(1, 2, "2024-01-20", value="2.00"),
        ]
    )
    scores = harness.deliver(
        [make_line(1, 3, "2024-01-05"), make_line(1, 2, "2024-01-20", value="2.00")]
    )
    assert scores.first()[:5] == (1, 2, 15, 15, 6.0)


def test_stream_updates_batch_initialized_summary(spark, small_shop, tmp_path):
    job = CustomerSummaryStream(spark, str(tmp_path / "store"))
    job.store.initialize(small_shop)
    summary = StreamHarness(job, tmp_path).deliver(
        [make_line(4, 401, "2024-03-17 01:00", value="2.00")]
    )
    assert summary.count() == 5
    assert summary.where("household_key = 4").first() == (
        4,
        "2024-03",
        10,
        2,
        14.0,
        7.0,
    )
    with pytest.raises(RuntimeError, match="which loads"):
        job.store.append_loads(small_shop)


def test_rejects_populated_tables_without_checkpoint(spark, small_shop, tmp_path):
    job = RfmScoreStream(spark, str(tmp_path / "store"))
    job.merge(small_shop, batch_id=0)
    with pytest.raises(RuntimeError, match="checkpoint is missing"):
        StreamHarness(job, tmp_path).deliver([make_line(9, 9, "2024-01-01")])


def test_tracking_counts_only_forecast_period_and_households(spark, tmp_path):
    job = ForecastTrackingStream(spark, str(tmp_path / "store"))
    schema = "household_key bigint, cutoff timestamp_ntz, predicted_spend double"
    job.fix_forecast(
        create_small_dataframe(spark, [(1, parse_timestamp("2024-01-01"), 5.0)], schema)
    )
    timestamps = (
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2024-03-31",
        "2024-03-31 00:00:01",
    )
    metrics = StreamHarness(job, tmp_path).deliver(
        make_line(key, 1, ts) for key in (1, 2) for ts in timestamps
    )
    assert_same_rows(metrics, [(1, 1, 5.0, 1, 2.0)])


def test_tracking_requires_forecast(spark, tmp_path):
    with pytest.raises(RuntimeError, match="no forecast"):
        StreamHarness(
            ForecastTrackingStream(spark, str(tmp_path / "store")), tmp_path
        ).deliver([])
