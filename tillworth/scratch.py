"""Checkpoints and temporary directories, kept on shared storage to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillworth.folders import resolve_hadoop_path

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_PLAUSIBLE_SIZE_BYTES = 2**128


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the context if needed.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillworth-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_path` and delete it recursively on exit."""
    path = new_scratch_path(spark, prefix)
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to avoid recomputation and truncate its lineage."""
    spark = df.sparkSession
    shared_folder(spark)
    checkpointed = df.checkpoint()
    query_execution = checkpointed._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes() < MAX_PLAUSIBLE_SIZE_BYTES:
        return checkpointed
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. Over many steps
    # the estimate would grow to millions of digits and stall planning, so it is dropped here.
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), checkpointed._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)
