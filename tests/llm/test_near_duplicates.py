from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, replace_words
from tillstar.llm.dedup.alignment import are_similar, banded_edit_distance
from tillstar.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillstar.llm.dedup.order_minhash import label_occurrences, compute_sketches
from tillstar.llm.support.components import connected_components
from tillstar.llm.support.ragged import offsets_from_sizes
from tillstar.llm.support.scratch import scratch_tables


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_duplicate_clusters(texts: dict[int, str]) -> dict[int, int]:
    shingles, clusters = {}, {doc_id: doc_id for doc_id in texts}
    for doc_id, text in texts.items():
        words = re.findall(r"\w+", text.lower())
        shingles[doc_id] = [
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        ]
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        max_len = max(len(left), len(right))
        if (
            clusters[left_id] != clusters[right_id]
            and 2 * len(set(left) & set(right)) >= max_len
        ):
            if 5 * edit_distance(left, right) <= max_len:
                low, high = sorted([clusters[left_id], clusters[right_id]])
                clusters = {
                    key: low if value == high else value
                    for key, value in clusters.items()
                }
    return clusters


def test_banded_edit_distance_matches_full_matrix():
    rng = np.random.default_rng(2)
    for _ in range(300):
        left = rng.integers(0, rng.choice([2, 30]), rng.integers(1, 90))
        right = np.delete(
            np.roll(left, rng.choice([0, 0, 3, 15])), rng.integers(0, len(left), 3)
        )
        right = np.insert(right, rng.integers(0, len(right) + 1, rng.integers(1, 6)), 0)
        longer, shorter = sorted([left, right], key=len, reverse=True)
        distance = edit_distance(left.tolist(), right.tolist())
        assert banded_edit_distance(longer, shorter, distance // 2) == distance
        assert banded_edit_distance(longer, shorter, 0) >= distance
        for threshold_tenths in (3, 8):
            expected = 10 * distance <= (10 - threshold_tenths) * len(longer)
            assert are_similar(left, right, threshold_tenths / 10) == expected


def test_sketches_are_sensitive_to_order_and_repetition():
    base = np.random.default_rng(3).integers(0, 2**63, 300).astype(np.uint64)
    sequences = [base, base, base[:270], base[::-1], np.tile(base, 4), base[:2]]
    offsets = offsets_from_sizes([len(sequence) for sequence in sequences])
    sketches = compute_sketches(
        label_occurrences(np.concatenate(sequences), offsets),
        offsets,
        tables=500,
        picks=3,
    )
    collision_rates = (sketches[1:] == sketches[0]).mean(axis=1)
    assert collision_rates == pytest.approx([1, 0.9**3, 0, 0.25**3, 0], abs=0.06)


def test_clusters_match_brute_force_with_skew_chains_and_boilerplate(spark):
    rng = random.Random(4)
    original = generate_text(104, "original")
    boilerplate = generate_text(70, "notice")
    chain_base = generate_text(104, "chain")
    texts = [
        *[original] * 40,
        *[replace_words(original, rng.sample(range(104), n % 7), n) for n in range(50)],
        *[f"{boilerplate} {generate_text(30, n)}" for n in range(40)],
        *[
            f"{boilerplate} {replace_words(generate_text(30, n), [10])}"
            for n in range(30, 40)
        ],
        *[replace_words(chain_base, range(5, 5 + 15 * step, 5)) for step in range(7)],
        f"{generate_text(30, 1)} {boilerplate}",
        original.upper().replace(" ", ", "),
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    clusters = brute_force_duplicate_clusters(texts_by_id)
    assert 50 < len(set(clusters.values())) < 70
    assert_rows(
        cluster_near_duplicates(documents(spark, list(texts_by_id.items()))),
        [(doc_id, root, doc_id != root) for doc_id, root in clusters.items()],
    )


def test_keeps_one_document_per_cluster_with_edge_case_long_and_duplicate_rows(spark):
    long_text = generate_text(60_000, "long")
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, long_text), (3, "one"), (None, "one")]
    near_duplicates = [
        (30, "ONE."),
        (31, "?!"),
        (32, "Start. " + replace_words(long_text, [9, 999])),
    ]
    result = drop_near_duplicates(documents(spark, rows + near_duplicates))
    expected = documents(spark, [row for row in rows if row[1] != ""])
    assert result.columns == expected.columns
    assert_rows(result, expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("tillstar.llm.support.components._EDGES_PER_TASK", 4)
    path = random.Random(5).sample(range(12), 12)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(99, n) for n in range(50, 60)],
        (70, 70),
    ]
    with scratch_tables(spark, "components") as store:
        actual = connected_components(
            make_df(spark, edges, a="bigint", b="bigint"), store
        ).collect()
    assert_rows(
        actual,
        [*[(n, 0) for n in range(1, 12)], *[(n, 50) for n in (*range(51, 60), 99)]],
    )
