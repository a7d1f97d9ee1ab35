"""SparkSession setup for the CLI and helpers for running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources are left to ``spark-submit`` or ``options``.

    No result depends on these settings, so the library also runs in any other session.
    """
    settings = {
        "spark.ui.enabled": "false",
        # Let Spark clean up unreferenced checkpoints, which matters for long-running streams.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(options or {}),
    }
    return SparkSession.builder.appName("tillworth").config(map=settings).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus ``overrides``, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(key) != value and (
            key in overrides or _is_config_modifiable(spark, key)
        ):
            new_session.conf.set(key, value)
    return new_session


def _is_config_modifiable(spark: SparkSession, key: str) -> bool:
    return (
        spark.conf.isModifiable(key)
        or not key.startswith("spark.")
        or ".tillworth." in key
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so independent Spark jobs run concurrently.

    The threads inherit the caller's job group and tags: cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent ``steps`` concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
