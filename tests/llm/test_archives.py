from __future__ import annotations

import gzip
import hashlib
import json
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, assert_rows
from tests.frames import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tillstar.errors import OutputConflictError
from tillstar.llm import queries, queries_sql
from tillstar.llm.archives.normalise import (
    list_archives,
    normalise_archives,
    read_index,
)
from tillstar.llm.archives.pages import read_records, write_pages

# Synthetic page content that mimics WARC record delimiters and headers.
FAKE_HEADER_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40


def pages(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, page_id="bigint", url="string", html="string")
    )


def make_warc_record(record_type: str, block: bytes, extra_headers: str = "") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("filled", [True, False], ids=["awkward", "empty"])
def test_warc_round_trip_matches_sql(spark, tmp_path, filled):
    htmls = [*EDGE_CASE_TEXTS, "é" * 500, "e" * 999, FAKE_HEADER_PAYLOAD] * 3 + [
        generate_text(300_000, "long")
    ]
    urls = [
        "https://example.org/a b",
        None,
        "https://example.org/\r\nWARC-Type: revisit",
        "",
    ]
    rows = [
        ((n * 17 % 41 - 9) * 2**40, urls[n % 4], html) for n, html in enumerate(htmls)
    ]
    pages(spark, rows if filled else []).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.warc_round_trip(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGE_RECORDS, str(tmp_path))


def test_payloads_and_urls_round_trip_without_self_revisits_for_duplicate_rows(
    spark, tmp_path
):
    rows = [
        (1, "https://example.org/ä", FAKE_HEADER_PAYLOAD),
        *[(2, None, FAKE_HEADER_PAYLOAD)] * 2,
        (None, "", "lost"),
    ]
    normalise_archives(
        write_pages(pages(spark, rows), f"{tmp_path}/a b"), f"{tmp_path}/c%20d"
    )
    records_df = read_records(read_index(spark, f"{tmp_path}/c%20d"))
    assert_rows(
        records_df.selectExpr("page_id", "url", "refers_to", "string(payload)"),
        [
            (1, "https://example.org/%C3%A4", 2, None),
            *[(2, "about:blank", None, FAKE_HEADER_PAYLOAD)] * 2,
        ],
    )


def test_normalise_writes_one_gzip_member_per_record_and_skips_corrupt_archives(
    spark, tmp_path
):
    records = [
        make_warc_record("warcinfo", b""),
        make_warc_record(
            "resource", bytes(range(256)) * 9000, "WARC-Target-URI: urn:a\r\n\tb\r\n"
        ),
        make_warc_record("metadata", FAKE_HEADER_PAYLOAD.encode()),
    ]
    single_member_gzip = gzip.compress(b"".join(records))
    # The last three archives are intentionally corrupt.
    archives = {
        "whole": single_member_gzip,
        "nested/whole": b"".join(map(gzip.compress, records)),
        "cut": single_member_gzip[:-30],
        "short": gzip.compress(records[2][:-20]),
        "plain": b"no archive",
    }
    (tmp_path / "in" / "nested").mkdir(parents=True)
    for name, content in archives.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)

    archives_df = list_archives(spark, f"{tmp_path}/in")
    report_df = normalise_archives(archives_df.union(archives_df), f"{tmp_path}/out")
    assert_rows(
        report_df.selectExpr("records", "error IS NULL"),
        [(3, True)] * 2 + [(0, False)] * 3,
    )
    output_paths = sorted((tmp_path / "out").glob("*.warc.gz*"))
    assert [path.suffix for path in output_paths] == [".gz", ".jsonl"] * 2
    for archive in output_paths[::2]:
        data, lines = (
            archive.read_bytes(),
            Path(f"{archive}.index.jsonl").read_text().splitlines(),
        )
        byte_ranges = [
            (entry["offset"], entry["length"]) for entry in map(json.loads, lines)
        ]
        assert [
            gzip.decompress(data[start : start + size]) for start, size in byte_ranges
        ] == records
        assert sum(size for _, size in byte_ranges) == len(data)

    resources_df = read_records(
        read_index(spark, f"{tmp_path}/out").where("record_type = 'resource'")
    )
    digest = hashlib.sha1(bytes(range(256)) * 9000).hexdigest()
    assert_rows(
        resources_df.select("url", "page_id", "payload_digest"),
        [("urn:a b", None, digest)] * 2,
    )


def test_write_pages_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(OutputConflictError):
        write_pages(pages(spark, []), str(tmp_path))
