"""Write web pages as WARC records and read them back.

Each page is written as a response record unless a page with a higher ID has the same payload. In
that case it is written as a revisit record, which references that page and omits the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.core.frames import require_columns
from tillstar.core.session import get_shuffle_partitions
from tillstar.llm.archives.normalise import ARCHIVE_SUFFIX, create_output_folder
from tillstar.llm.archives.records import (
    format_record,
    parse_fields,
    read_block,
    read_header,
    write_gzip_member,
)
from tillstar.llm.archives.storage import open_file, published
from tillstar.llm.support.documents import iter_chunks, sanitize_text
from tillstar.llm.support.scratch import scratch_tables, stored
from tillstar.operators.relational.lookups import fits_broadcast, lookup

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
# Reads of nearby records are coalesced into ranges of about this many compressed bytes.
_RANGE_BYTES = 1 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive writer settings. Payloads under ``min_revisit_bytes`` are never deduplicated."""

    min_revisit_bytes: int = 1000
    level: int = 1
    captured_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


def write_pages(
    pages: DataFrame, output_dir: str, settings: ArchiveSettings | None = None
) -> DataFrame:
    """Write (page_id, url, html) rows to a new directory and return the ``path`` of each archive.

    Each partition is written as one archive in a single gzip stream, which is compact and fast to
    write; ``normalise_archives`` makes it splittable. A null html becomes an empty payload, a
    missing url becomes ``about:blank``, and invalid URL characters are percent-encoded. Rows with a
    null ``page_id`` are skipped, duplicate rows are all written, and extra columns are ignored.
    """
    require_columns(pages, ["page_id", "url", "html"])
    spark, settings = pages.sparkSession, settings or ArchiveSettings()
    qualified_dir = create_output_folder(spark, output_dir)
    valid_pages = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pages = chain.from_iterable(
            chunk.to_pylist() for chunk in iter_chunks(batches, "payload")
        )
        records = (
            _format_page_record(settings.captured_at, **page)
            for page in partition_pages
        )
        if first_record := next(records, None):
            path = f"{qualified_dir}/pages-{TaskContext.get().partitionId():06}{ARCHIVE_SUFFIX}"
            with published(path) as archive:
                write_gzip_member(
                    archive, chain([first_record], records), settings.level
                )
            yield pa.record_batch({"path": [path]})

    with scratch_tables(spark, "payload-digests") as store:
        large_pages = valid_pages.where(
            F.length("payload") >= settings.min_revisit_bytes
        )
        digests = store(
            large_pages.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
        )
        id_ranges = digests.groupBy("digest").agg(F.min("page_id"), F.max("page_id"))
        duplicate_digests = (
            id_ranges.toDF("digest", "first", "refers_to")
            .where("first < refers_to")
            .drop("first")
        )
        duplicate_pages = lookup(digests, store(duplicate_digests), ["digest"]).where(
            "page_id != refers_to"
        )
        revisits = store(duplicate_pages.select("page_id", "refers_to").distinct())
        revisits = revisits.hint(
            "broadcast" if fits_broadcast(revisits) else "shuffle_hash"
        )
        archive_paths = valid_pages.join(revisits, "page_id", "left").mapInArrow(
            write_partition, "path string"
        )
        return stored(archive_paths, "page-archives")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records at each (path, offset, length) of an index, which may be filtered first.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed from the full payload. For
    revisit records, ``payload`` is null and both values are read from the headers instead.
    ``page_id`` and ``refers_to`` are null unless ``write_pages`` wrote the record.
    """
    locations = index.select("path", "offset", "length").dropna()
    with_range = locations.withColumn("range", F.floor(F.col("offset") / _RANGE_BYTES))
    repartitioned = with_range.repartition(
        get_shuffle_partitions(index.sparkSession), "path", "range"
    )
    sorted_locations = repartitioned.sortWithinPartitions("path", "offset")
    return sorted_locations.mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def _make_record_id(page_id: int, captured_at: datetime) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{captured_at.isoformat()} {page_id}').urn}>"


def _format_page_record(
    captured_at: datetime, page_id: int, url: str, payload: bytes, refers_to: int | None
) -> bytes:
    is_revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, captured_at),
        "WARC-Date": f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url, _URL_SAFE_CHARS) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(refers_to, captured_at) if is_revisit else None
        ),
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (path, _), group in groupby(
        locations, lambda location: (location["path"], location["range"])
    ):
        byte_ranges = [
            (location["offset"], location["offset"] + location["length"])
            for location in group
        ]
        base_offset = byte_ranges[0][0]
        with open_file(path) as archive:
            data = archive.read_at(byte_ranges[-1][1] - base_offset, base_offset)
        members = (
            gzip.decompress(data[start - base_offset : end - base_offset])
            for start, end in byte_ranges
        )
        yield pa.RecordBatch.from_pylist(
            [_parse_record(member) for member in members], _RECORD_SCHEMA
        )


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    header = read_header(stream)
    fields = header.fields
    http_header = b""
    payload = b"".join(read_block(stream, header))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        size = _parse_int(parse_fields(http_header).get("content-length"))
        payload = None
        digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _parse_sha1_digest(value: str) -> str | None:
    """Return a digest field as hex, or None if it is not SHA-1. Crawlers use Base32 or Base16."""
    algorithm, _, digest = value.lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex() if len(digest) == 32 else digest
    )
