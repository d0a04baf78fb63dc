"""Spark session setup for the CLI, and a helper for running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; the library works in any session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A message can exceed 1 MB, so the default batch of 4096 rows would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8

T = TypeVar("T")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default configuration, overridden by ``settings``."""
    builder = SparkSession.builder.appName("gridtally")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = _MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs use cores left idle by large ones.

    Waits for all actions to finish, then raises the first error, if any.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
