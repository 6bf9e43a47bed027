"""SparkSession helpers and recommended settings. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
_LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "1MB",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}
_ROWS_PER_TASK = 500_000
_SHUFFLED_KEY_BYTES = 8


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the application's session; master and resources come from spark-submit."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tillstar").config(map=conf).getOrCreate()


def get_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return get_session({**_LOCAL_SETTINGS, **conf, **(settings or {})})


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scale_shuffle_partitions(spark: SparkSession, rows: int) -> AbstractContextManager:
    """Temporarily size shuffle partitions for grouping or sorting the given number of narrow rows.

    Spark sizes partitions by compressed bytes, but a key is roughly 20 times larger in memory.
    """
    num_partitions = max(get_shuffle_partitions(spark), rows // _ROWS_PER_TASK + 1)
    partition_bytes = _ROWS_PER_TASK * _SHUFFLED_KEY_BYTES
    aqe_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
            partition_bytes // 4
        ),
    }
    return with_settings(spark, aqe_settings)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently, based on default parallelism."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order.

    A small step, such as writing a date dimension, would otherwise leave most of the cluster idle.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
