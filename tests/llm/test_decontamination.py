from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast, SparkContext

from tests.comparison import assert_rows
from tests.frames import make_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, replace_words
from tillstar.llm import queries
from tillstar.llm.filters.bm25 import Bm25Index
from tillstar.llm.filters.decontamination import (
    DecontaminationSettings,
    to_completion_items,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from tillstar.llm.support.ragged import parent_indices
from tillstar.llm.support.words import split_terms

QUESTION = generate_text(40, "question")
ESSAY = generate_text(300, "essay")
ANSWER = "Seven green herons crossed the northern marsh before the tide came in."
# Synthetic test items, not taken from any real benchmark.
BENCHMARK_ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, ESSAY, None),
    (3, "What is the capital of Zembla?", "The town of Onhava"),
    (4, "the", ""),
    (5, None, None),
    *[(n, generate_text(30, f"item {n}"), "B") for n in range(6, 30)],
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, item_id="bigint", question="string", answer="string")


@pytest.mark.parametrize("min_score", [0.05, 0.41, 0.83])
def test_block_max_wand_matches_exhaustive_scoring(min_score):
    rng = random.Random(9)
    vocab = [f"w{i}" for i in range(150)]
    weights = [1 / rank for rank in range(1, 151)]
    entries = [
        Counter(rng.choices(vocab, weights, k=rng.randrange(1, 30))) for _ in range(101)
    ]
    query_terms = [
        set(rng.choices(vocab, weights, k=rng.randrange(120))) for _ in range(80)
    ]
    doc_freq = Counter(term for entry in entries for term in entry)
    mean_length = sum(entry.total() for entry in entries) / len(entries)
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * entry.total() / mean_length)
        impacts = {
            term: math.log(102 / (doc_freq[term] + 0.5))
            * count
            * 2.2
            / (count + length_norm)
            for term, count in entry.items()
        }
        for query_id, terms in enumerate(query_terms):
            score = sum(impacts.get(term, 0) for term in terms) / sum(impacts.values())
            if score >= min_score:
                expected[query_id, entry_id] = score

    index = Bm25Index.build(
        split_terms(pa.array([" ".join(entry.elements()) for entry in entries]))
    )
    passages = split_terms(pa.array([" ".join(terms) for terms in query_terms]))
    terms = passages.positions_in(index.terms)
    hits = index.search(
        parent_indices(passages.bounds)[terms >= 0], terms[terms >= 0], min_score
    )
    assert len(hits[0]) == len(expected) > 0
    actual = {
        (query_id, entry_id): score
        for query_id, entry_id, score in zip(*hits, strict=True)
    }
    assert actual == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("index_bytes", [1 << 24, 3000], ids=["one index", "shards"])
def test_detects_leaks_at_any_offset_without_false_positives(spark, index_bytes):
    shuffled = " ".join(random.Random(10).sample(QUESTION.split(), 40))
    leak_cases = {
        100: (f"{generate_text(70_000, 'long')} {QUESTION} {ANSWER}", 1, 1.0, 1.0),
        101: (QUESTION.upper().replace(" ", " - "), 1, 1.0, 0.0),
        102: (
            f"{generate_text(90, 1)} {replace_words(QUESTION, [7, 30])} {ANSWER}",
            1,
            0.95,
            1.0,
        ),
        103: (f"{generate_text(20, 2)} {ANSWER}", 1, 0.0, 1.0),
        104: (f"{generate_text(33, 3)} {ESSAY}", 2, 1.0, 0.0),
        105: ("Q: what is the capital of Zembla? A: the town of Onhava.", 3, 1.0, 1.0),
        106: (" ".join(QUESTION.split()[8:32]), 1, 0.6, 0.0),
        **{
            200
            + n: (
                f"{generate_text(n, n)} {QUESTION} {generate_text(99, 0)}",
                1,
                1.0,
                0.0,
            )
            for n in range(140)
        },
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        shuffled,
        "What is the capital of Zembla?",
        "the",
        generate_text(900, "clean"),
    ]
    rows = [
        *enumerate(clean_texts),
        *[(n, case[0]) for n, case in leak_cases.items()] * 2,
        (None, ESSAY),
    ]
    settings = DecontaminationSettings(index_bytes=index_bytes)
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark), settings)
    assert_rows(
        leaks_df.drop("score"), [(n, *case[1:]) for n, case in leak_cases.items()]
    )


def test_flags_all_13_gram_overlaps_but_no_12_gram_overlaps(spark):
    words = generate_text(205, "excerpts").split()
    items = [*BENCHMARK_ITEMS, (99, " ".join(words[:200]), " ".join(words[200:]))]
    rows = [
        (
            1000 * size + n,
            f"{generate_text(n, n)} xq {' '.join(words[n : n + size])} xq {generate_text(n % 70, 0)}",
        )
        for size in (12, 13)
        for n in range(len(words) - size + 1)
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items))
    result_df = leaks_df.selectExpr("doc_id", "item_id", "score > 0 AND score < 1")
    assert_rows(result_df, [(n, 99, True) for n, _ in rows if n >= 13_000])


def test_scores_are_independent_of_shard_count(spark):
    rows = [
        (n, " ".join(question.split()[:22])) for n, question, _ in BENCHMARK_ITEMS[6:]
    ]
    unsharded, sharded = (
        sorted(find_leaks(documents(spark, rows), benchmark(spark), settings).collect())
        for settings in (
            DecontaminationSettings(),
            DecontaminationSettings(index_bytes=3000),
        )
    )
    assert len(unsharded) == len(rows) and all(row.score < 1 for row in unsharded)
    assert sharded == unsharded


def test_index_broadcast_is_destroyed_before_next_broadcast(spark, monkeypatch):
    calls = []

    def spy_on(cls: type, name: str) -> None:
        method = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda *args: calls.append(name) or method(*args)
        )

    spy_on(SparkContext, "broadcast")
    spy_on(Broadcast, "destroy")
    settings = DecontaminationSettings(index_bytes=5000)
    leaks_df = find_leaks(documents(spark, [(1, QUESTION)]), benchmark(spark), settings)
    assert calls == ["broadcast", "destroy"] * 2
    assert values(leaks_df, "item_id") == [1]


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    clean_rows = [(1, generate_text(50, 1)), (1, generate_text(50, 1)), (2, None)]
    filtered_df = drop_contaminated(
        documents(spark, [*clean_rows, (3, QUESTION)]), benchmark(spark)
    )
    assert_rows(filtered_df, documents(spark, clean_rows))


def test_report_handles_empty_corpus_or_benchmark(spark):
    assert (
        build_contamination_report(documents(spark, []), benchmark(spark)).collect()
        == []
    )
    for items in ([], [(1, "", "?")]):
        report_df = build_contamination_report(
            documents(spark, [(1, QUESTION)]), benchmark(spark, items)
        )
        assert_rows(report_df, [(1, False, 0, 0.0, 0.0)])


def test_completion_items_use_trailing_words_as_answer(spark):
    rows = [(1, "a b c\nd e f g h"), (2, "a"), (3, None)]
    items_df = make_df(spark, rows, item_id="int", text="string")
    assert_rows(
        to_completion_items(items_df),
        [(1, "a b c d e f", "g h"), (2, "a", ""), (3, "", "")],
    )


@pytest.mark.parametrize("dataset", ["sf0.01"], indirect=True)
def test_query_flags_documents_containing_benchmark_items(spark, dataset):
    items = (
        pq.read_table(f"{dataset}/benchmark.parquet")
        .to_pandas()
        .text.str.lower()
        .tolist()
    )
    rows = pq.read_table(f"{dataset}/documents.parquet").to_pylist()
    expected_ids = [
        row["doc_id"]
        for row in rows
        if any(map(row["text"].lower().__contains__, items))
    ]
    report_df = queries.benchmark_contamination(spark, dataset)
    assert expected_ids and sorted(
        values(report_df.where("contaminated"), "doc_id")
    ) == sorted(expected_ids)
    assert report_df.count() == len(rows)
