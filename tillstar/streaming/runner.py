"""Helpers for running Structured Streaming queries and replaying stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.core.session import get_total_cores
from tillstar.core.workspace import new_scratch_path
from tillstar.schemas import Schema, to_ddl
from tillstar.sources.exports import read_parquet
from tillstar.sources.files import exists, require_input

REPLAY_BATCHES = 3
_MIN_ROWS_PER_FILE = 5_000
# Effectively disables maxFileAge. By default, Spark ignores files last modified more than
# a week before the newest file.
_ANY_AGE = "36500d"


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files arriving in a folder as a streaming DataFrame with an explicit schema."""
    require_input(spark, folder)
    reader = (
        spark.readStream.format(file_format).schema(to_ddl(schema)).options(**options)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxFileAge", _ANY_AGE).load(folder)


def replay(
    spark: SparkSession, path: str, schema: Schema, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored Parquet table in micro-batches to backfill a stream.

    Micro-batches consist of whole files, so a table with fewer files than ``batches`` is first
    rewritten as smaller files in a scratch directory.
    """
    df = read_parquet(spark, path, schema)
    if len(df.inputFiles()) < batches:
        rows_per_batch = max(math.ceil(df.count() / batches), 1)
        files_per_batch = min(
            get_total_cores(spark), math.ceil(rows_per_batch / _MIN_ROWS_PER_FILE)
        )
        rows_per_file = math.ceil(rows_per_batch / files_per_batch)
        path = new_scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = read_parquet(spark, path, schema)
    return watch_folder(
        spark, path, schema, compute_files_per_batch(len(df.inputFiles()), batches)
    )


def compute_files_per_batch(files: int, batches: int = REPLAY_BATCHES) -> int:
    """Return a ``maxFilesPerTrigger`` value that splits files into roughly equal micro-batches.

    This gives at least ``batches`` micro-batches, provided there are that many files.
    """
    return (
        math.ceil(files / batches) if files > batches**2 else max(files // batches, 1)
    )


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    location: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    The query triggers every ``interval`` or, if unset, processes all available input and stops.

    Checkpoints are stored under ``location``. On restart, Spark retries any uncommitted batch
    with the same batch ID, so writes that are idempotent by batch ID are exactly-once.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{location}/progress")
        .trigger(**trigger)
        .start()
    )


def get_batch_files(spark: SparkSession, location: str, batch: int) -> DataFrame:
    """Return the percent-encoded ``path`` of each input file in a micro-batch.

    Assumes the stream has a single file source. Paths are read from the checkpoint's source
    log to avoid listing the input folder again.
    """
    offsets_df = spark.read.schema("logOffset bigint").json(
        f"{location}/progress/offsets/{batch}"
    )
    [(log_offset,)] = offsets_df.dropna().collect()
    log_path = f"{location}/progress/sources/0/{log_offset}"
    reader = spark.read.schema("path string, batchId bigint")
    files_df = reader.json(
        log_path if exists(spark, log_path) else f"{log_path}.compact"
    )
    return files_df.where(F.col("batchId") == log_offset).select("path")


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for writes to multiple tables, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
