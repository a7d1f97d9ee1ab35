"""Test that records read by a small micro-batch stay roughly constant as state tables grow 10x."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_line, write_table
from tillworth.streaming.customer_summary import CustomerSummaryStream
from tillworth.streaming.rfm_scores import RfmScoreStream

SMALL_BATCH = [make_line(key, 99, "2024-06-01 10:00") for key in (5, 700, 1500)]


def generate_history(spark: SparkSession, num_households: int) -> DataFrame:
    """Generate eight baskets per household in 2022-2023, except for one line in May 2024."""
    return spark.range(8 * num_households).selectExpr(
        "id div 8 AS household_key",
        "id % 8 AS basket_id",
        "TIMESTAMP_NTZ '2022-01-01' + make_dt_interval(int(if(id = 0, 880, id % 8 * 95))) AS ts",
        "'MILK' AS commodity_desc",
        "CAST(1 AS DECIMAL(18, 2)) AS sales_value",
        "TIMESTAMP_NTZ '2024-06-01' AS loaded_at",
    )


@contextmanager
def event_log(spark: SparkSession, log_dir: Path) -> Iterator[None]:
    """Write the Spark event log to ``log_dir`` within a ``with`` block."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    attempt_id_and_uri = jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", *attempt_id_and_uri, conf, sc.hadoopConfiguration()
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def count_batch_records_read(
    spark: SparkSession, stream_cls: type, num_households: int, base_dir: Path
) -> int:
    job = stream_cls(spark, str(base_dir / "store"))
    input_dir = base_dir / "inbox"
    generate_history(spark, num_households).write.parquet(str(input_dir))
    job.start(job.watch(str(input_dir))).awaitTermination()
    write_table(input_dir / "next.parquet", job.source_table, SMALL_BATCH)
    with event_log(spark, base_dir / "log"):
        job.start(job.watch(str(input_dir))).awaitTermination()
    events = map(json.loads, (base_dir / "log" / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


@pytest.mark.parametrize("kind", [CustomerSummaryStream, RfmScoreStream])
def test_batch_records_read_do_not_scale_with_table_size(spark, tmp_path, kind):
    small_table_reads, large_table_reads = (
        count_batch_records_read(
            spark, kind, num_households, tmp_path / str(num_households)
        )
        for num_households in (5_000, 50_000)
    )
    assert len(SMALL_BATCH) <= large_table_reads <= 1.5 * small_table_reads
