"""Convert WARC archives to a splittable format.

An archive compressed as a single gzip stream can only be read sequentially, by one task. The
normaliser decompresses each file once, writes every record as a separate gzip member, and stores
the member offsets in a sidecar index. This allows random access to records and parallel reads of a
file. Records are streamed, so memory usage is independent of file and record size.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.session import get_shuffle_partitions
from tillstar.errors import OutputConflictError
from tillstar.llm.archives.records import (
    RECORD_END,
    MalformedArchiveError,
    read_block,
    read_header,
    write_gzip_member,
)
from tillstar.llm.archives.storage import open_file, published
from tillstar.llm.support.scratch import stored
from tillstar.sources.files import glob_paths, qualify_path, require_input, write_marker

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
_INDEX_SCHEMA = "file string, offset bigint, length bigint, record_id string, record_type string, url string"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_CORRUPT_ARCHIVE_ERRORS = (
    MalformedArchiveError,
    gzip.BadGzipFile,
    EOFError,
    zlib.error,
)


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every archive in a directory, without opening any."""
    require_input(spark, input_dir)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return (
        reader.option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(input_dir)
        .select("path")
    )


def normalise_archives(
    archives: DataFrame, output_dir: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite the archive at each ``path`` into a new directory, along with a sidecar index.

    Returns (source, path, records, error) per archive. Record bytes and order are preserved. A
    corrupt archive is reported in ``error`` and produces no file. An archive that already has one
    gzip member per record is indexed like any other. Null paths are skipped, paths are
    deduplicated, and extra columns are ignored.
    """
    spark = archives.sparkSession
    qualified_dir = create_output_folder(spark, output_dir)

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            yield pa.RecordBatch.from_pylist(
                [_normalise_file(source, qualified_dir, compression_level)],
                _REPORT_SCHEMA,
            )

    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    report = paths.mapInArrow(
        normalise_partition, "source string, path string, records bigint, error string"
    )
    return stored(report, "normalised-archives")


def read_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's sidecar indexes as (path, offset, length, record_id, record_type, url)."""
    require_input(spark, input_dir)
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    path = F.concat(F.lit(f"{qualify_path(spark, input_dir)}/"), "file")
    return (
        reader.json(input_dir)
        .withColumn("file", path)
        .withColumnRenamed("file", "path")
    )


def create_output_folder(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory, which must be new or empty, and return its qualified path."""
    if glob_paths(spark, f"{output_dir}/*"):
        raise OutputConflictError(f"{output_dir} is not empty")
    write_marker(spark, f"{output_dir}/_STARTED")
    return qualify_path(spark, output_dir)


def _normalise_file(source: str, output_dir: str, compression_level: int) -> dict:
    # Hash the source path so that same-named archives from different directories do not collide.
    stem = posixpath.basename(source).removesuffix(ARCHIVE_SUFFIX).lstrip("._")
    filename = (
        f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}{ARCHIVE_SUFFIX}"
    )
    path = f"{output_dir}/{filename}"
    offset = 0
    record_count = 0
    try:
        with (
            open_file(source) as compressed,
            gzip.open(compressed) as stream,
            published(path + INDEX_SUFFIX) as index,
            published(path) as archive,
        ):
            while header := read_header(stream):
                chunks = chain([header.raw], read_block(stream, header), [RECORD_END])
                entry = {
                    "file": filename,
                    "offset": offset,
                    "length": write_gzip_member(archive, chunks, compression_level),
                    "record_id": header.fields.get("warc-record-id"),
                    "record_type": header.fields.get("warc-type"),
                    "url": header.fields.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                offset, record_count = offset + entry["length"], record_count + 1
    except _CORRUPT_ARCHIVE_ERRORS as error:
        return {"source": source, "records": 0, "error": str(error)}
    return {"source": source, "path": path, "records": record_count}
