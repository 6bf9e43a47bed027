from __future__ import annotations

import random
import re
from itertools import count

import numpy as np
import pytest
import xxhash

from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, replace_words
from tillstar.llm import queries, queries_sql
from tillstar.llm.dedup import suffix_trees
from tillstar.llm.dedup.substrings import (
    RepeatSearch,
    remove_duplicate_spans_with_stats,
    find_maximal_repeats,
    remove_duplicate_spans,
)
from tillstar.llm.dedup.suffix_sieve import find_candidate_segments
from tillstar.llm.support.documents import select_document_texts

PASSAGE = generate_text(60, "passage")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_substring_dedup(
    rows: list[tuple], window_size: int
) -> dict[int, list[str]]:
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ]
    return remaining_words


@pytest.mark.parametrize(
    "search",
    [
        pytest.param(RepeatSearch(), id="defaults"),
        pytest.param(
            RepeatSearch(20, group_suffixes=400, waves=2), id="crowded prefixes"
        ),
        pytest.param(RepeatSearch(3, 4000, 1), id="short windows"),
        pytest.param(RepeatSearch(12), id="overlapping labels"),
    ],
)
def test_span_removal_matches_brute_force(spark, search):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(30, n)} {PASSAGE} {generate_text(n, -n)}"
            for n in range(12)
        ],
        replace_words(PASSAGE, [19, 40]),
        " ".join(PASSAGE.split()[:19]),
        PASSAGE.upper(),
        PASSAGE.replace(" ", "\t\v"),
        "again " * 400,
        "tick tock " * 150,
        *[" ".join(rng.choices("ab", k=500)) for _ in range(3)],
        f"{generate_text(40_000, 'long')} {generate_text(20_000, 'long')}",
    ]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    rows = list(zip(ids, texts, strict=True))
    rows += rows[8:12]
    expected = brute_force_substring_dedup(rows, search.min_words)

    actual = remove_duplicate_spans_with_stats(
        documents(spark, [*rows, (None, PASSAGE)]), search
    ).collect()
    assert_rows(
        [
            (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
            for row in actual
        ],
        [
            (
                n,
                expected[n],
                len(split_words(text)),
                len(split_words(text)) - len(expected[n]),
            )
            for n, text in rows
        ],
    )


def test_32_bit_word_hash_collision_does_not_cause_false_match(spark):
    words_by_hash = {}
    for word in map("word{}".format, count()):
        colliding_word = words_by_hash.setdefault(
            xxhash.xxh3_64_intdigest(word.encode()) % 2**32, word
        )
        if colliding_word != word:
            break
    rows = [
        (1, f"{generate_text(19, 1)} {word}"),
        (2, f"{generate_text(19, 1)} {colliding_word}"),
    ]
    assert find_maximal_repeats(documents(spark, rows)).collect() == []


def test_long_repeat_is_reported_as_one_span_with_earliest_source(spark):
    rows = [
        (7, f"{generate_text(5, 1)} {PASSAGE} end"),
        (3, f"a b {PASSAGE} c {PASSAGE}"),
        (9, PASSAGE),
    ]
    expected = [(3, 63, 60, 3, 2), (7, 5, 60, 3, 2), (9, 0, 60, 3, 2)]
    assert_rows(find_maximal_repeats(documents(spark, rows)), expected)


def test_span_removal_preserves_other_columns_whitespace_and_nulls(spark):
    rows = [
        (1, PASSAGE),
        (2, f" First\n\nline {PASSAGE}\nlast  one\n"),
        (3, None),
        (None, PASSAGE),
    ]
    expected_rows = [
        (1, PASSAGE),
        (2, " First\n\nline last  one\n"),
        (3, None),
        (None, PASSAGE),
    ]
    result = remove_duplicate_spans(documents(spark, rows))
    expected = documents(spark, expected_rows)
    assert result.columns == expected.columns
    assert_rows(result, expected)


def test_prefix_partitions_stay_within_size_limit_under_skew(spark):
    rows = [(n, generate_text(100, n // 2) + " the" * 70) for n in range(60)]
    segments = find_candidate_segments(
        select_document_texts(documents(spark, rows)), 20
    ).checkpoint()
    plan = suffix_trees.plan_prefix_partitions(segments, 20, group_suffixes=1000)
    assert list(plan.crowded) == [
        1,
        2,
        4,
        8,
        16,
        20,
    ] and plan.first_leaves.tolist() == [[0, 100]]
    [batch] = segments.toArrow().combine_chunks().to_batches()
    _, partitions = suffix_trees._partition_leaves(batch, plan, wave=0, waves=1)
    sizes = [
        len(partition.as_py()) // suffix_trees._leaf_dtype(20).itemsize
        for partition in partitions
    ]
    assert max(sizes) <= 1000 and sum(sizes) >= 60 * 151


def test_build_subtree_returns_sort_order_and_lcp_array():
    paths = np.array([[2, 1, 1], [1, 2, 3], [1, 2, 2], [1, 3, 3], [1, 2, 3]], np.uint32)
    order, lcp = suffix_trees.build_subtree(paths)
    assert paths[order].tolist() == sorted(paths.tolist())
    assert lcp.tolist() == [0, 2, 3, 1, 0]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans_with_stats(documents(spark, [])).collect() == []


@pytest.mark.parametrize("dataset", ["sf0.001"], indirect=True)
def test_query_matches_reference_sql(spark, dataset):
    sql = queries_sql.WORDS_LEFT_BY_SUBSTRING_DEDUP
    assert_matches_sql(queries.substring_dedup(spark, dataset), sql, dataset)
