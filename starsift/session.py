"""Spark session setup for the CLI, plus configuration and concurrency helpers for any session."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Maximum Arrow batch size for Python workers. Spark's default is 8x this, and several copies are held in memory.
BATCH_BYTES = 8 << 20

# Settings that the library's query plans rely on. They are applied during table writes and reverted afterwards.
EXECUTION_SETTINGS = {
    # Split skewed join partitions (e.g. best-selling items) even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}
# Delete shuffle files when their query ends instead of waiting for garbage collection. This suits jobs that pass
# materialized tables between steps, but not jobs that reuse the RDD of a shuffled DataFrame.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
SETTINGS = {
    **EXECUTION_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    # Micro-batches and iterations repeat their plans; the default codegen cache is too small to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Number of active `default_settings` blocks using each (session, config key), across all threads.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; without `master`, spark-submit chooses the cluster."""
    builder = SparkSession.builder.appName("starsift").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str] = EXECUTION_SETTINGS
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    with _ref_counts_lock:
        acquired_keys = [
            key
            for key in settings
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            if not _ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in acquired_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is compute-heavy relative to its input size.

    This is one per core, or `spark.sql.shuffle.partitions` if it has been set higher.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use idle cores, and return their results in input order."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
