from __future__ import annotations

import pytest

from tests.comparison import assert_rows
from tests.frames import make_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillstar.llm.dedup import fingerprints
from tillstar.llm.dedup.fingerprints import (
    format_fingerprint,
    chunk_documents,
    containment,
    fingerprint,
)


def brute_force_chunks(text: str | None) -> list[tuple[int, int]]:
    data = (text or "").encode()
    chunks = []
    start = 0
    gear_hash = 0
    gear_table = fingerprints._GEAR_TABLE.tolist()
    for end, byte in enumerate(data, start=1):
        gear_hash = ((gear_hash << 1) + gear_table[byte]) & 0xFFFF
        length = end - start
        zero_bits = 7 if length <= 64 else 5
        if (
            (length >= 16 and gear_hash >> (16 - zero_bits) == 0)
            or length == 256
            or end == len(data)
        ):
            chunks.append((start, length))
            start, gear_hash = end, 0
    return chunks


def test_chunks_match_rolling_hash_reference(spark):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(300, 1), generate_text(30_000, 2)])
    )
    rows.append(rows[-2])
    chunks_df = chunk_documents(documents(spark, [*rows, (None, "no id")])).drop(
        "digest"
    )
    assert_rows(
        chunks_df,
        [(n, *chunk) for n, text in rows for chunk in brute_force_chunks(text)],
    )


def test_containment_measures_byte_overlap_regardless_of_offset(spark):
    text = generate_text(2000, "text")
    other = generate_text(2000, "other")
    cases = [
        (text, text, 1),
        (text, f"x{text}", 1),
        (text, f"{other} {text} {other}", 1),
        (f"{other} {text}", text, 0.5),
        (text, other, 0),
        (None, "", 1),
        ("", text, 0),
        (text, None, 0),
    ]
    pairs_df = make_df(
        spark, [case[:2] for case in cases], inner="string", outer="string"
    )
    scores_df = pairs_df.select(
        containment(fingerprint("inner"), fingerprint("outer")).alias("share")
    )
    assert values(scores_df, "share") == pytest.approx(
        [case[2] for case in cases], abs=0.03
    )


def test_fingerprint_is_independent_of_adjacent_rows(spark):
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(200, 1)]
    df = make_df(
        spark, [(text,) for text in texts + texts[::-1]], text="string"
    ).coalesce(1)
    formatted = values(
        df.select(format_fingerprint(fingerprint("text")).alias("print")), "print"
    )
    assert formatted == formatted[::-1] and len(set(formatted)) == len(texts)


def test_empty_input_returns_no_chunks_or_fingerprints(spark):
    assert chunk_documents(documents(spark, [])).collect() == []
    assert documents(spark, []).select(fingerprint("text")).collect() == []
