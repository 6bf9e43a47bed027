"""Intermediate tables materialised in the cluster's shared scratch directory.

A materialised table survives executor loss and gives Spark an accurate size for join planning.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillstar.core.session import get_shuffle_partitions, get_total_cores, with_settings
from tillstar.core.workspace import new_scratch_path

Store = Callable[[DataFrame], DataFrame]


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new scratch directory and read it back. The files are not deleted."""
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materialises DataFrames in a new directory, deleted on exit."""
    scratch_dir = new_scratch_path(spark, label)
    table_ids = itertools.count()
    try:
        yield lambda frame: _write_and_read(frame, f"{scratch_dir}/{next(table_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def with_fewer_partitions(spark: SparkSession, store: Store) -> Store:
    """Wrap ``store`` to coalesce before writing, for tables much smaller than the corpus.

    The target is a quarter of the shuffle partitions, but at least the number of cores.
    """
    num_partitions = max(get_shuffle_partitions(spark) // 4, get_total_cores(spark))
    return lambda frame: store(frame.coalesce(num_partitions))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files as each write finishes instead of waiting for garbage collection."""
    return with_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    with shuffle_cleanup(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
