from __future__ import annotations

import hashlib
import random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillstar.llm import queries
from tillstar.llm.tables import COUNTING_TOKENIZER, PIECE_MODEL
from tillstar.llm.tokens.counts import count_tokens
from tillstar.llm.tokens.files import tokenizer_path


def reference_token_counts(tokenizer_name: str, texts: list[str]) -> list[int]:
    if tokenizer_name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(
                    model_file=tokenizer_path(tokenizer_name)
                ).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        " ",
        " ",
        "\n",
        " ",
        "\x1c",
        "a",
        "é",
        "'s",
        "'",
        "12",
        "!",
        "<|endoftext|>",
    ]
    random_texts = ["".join(rng.choices(fragments, k=25)) for _ in range(500)]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, "one", generate_text(30_000, "long")]
        ),
        (3, "one"),
    ]
    texts = [text or "" for _, text in rows]
    docs = documents(spark, [*rows, (None, "no id")])
    for tokenizer_name in (COUNTING_TOKENIZER, "word_bpe_49k.json", PIECE_MODEL):
        counts = zip(
            rows, texts, reference_token_counts(tokenizer_name, texts), strict=True
        )
        assert_rows(
            count_tokens(docs, tokenizer_path(tokenizer_name), str(tmp_path)),
            [
                (doc_id, len(text.encode()), count)
                for (doc_id, _), text, count in counts
            ],
        )
    assert spark.read.parquet(str(tmp_path)).distinct().count() == 3 * len(set(texts))


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer_file = tokenizer_path(COUNTING_TOKENIZER)
    cache_dir = str(tmp_path)
    count_tokens(documents(spark, [(1, "old text")]), tokenizer_file, cache_dir)
    # Seed the cache with a fake count to verify that cache hits bypass the tokenizer.
    fake_entries = [(hashlib.sha256(b"planted").digest(), 99)] * 2
    [partition_dir] = tmp_path.glob("tokenizer=*")
    make_df(spark, fake_entries, content="binary", n_tokens="bigint").write.parquet(
        str(partition_dir), "append"
    )

    rows = [(1, "planted"), (2, "old text"), (3, "a new text"), (4, "a new text")]
    counts = count_tokens(documents(spark, rows), tokenizer_file, cache_dir)
    assert_rows(counts, [(1, 7, 99), (2, 8, 2), (3, 10, 3), (4, 10, 3)])
    assert spark.read.parquet(cache_dir).count() == 4


def test_empty_input_returns_no_counts(spark, tmp_path):
    counts = count_tokens(
        documents(spark, []), tokenizer_path(COUNTING_TOKENIZER), str(tmp_path)
    )
    assert counts.collect() == []


@pytest.mark.parametrize("dataset", ["sf0.001"], indirect=True)
def test_query_matches_reference_tokenizer(spark, dataset):
    table = pq.read_table(f"{dataset}/documents.parquet").to_pydict()
    counts = reference_token_counts(COUNTING_TOKENIZER, table["text"])
    rows = zip(table["doc_id"], table["text"], counts, strict=True)
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in rows
    ]
    assert_rows(queries.token_counts(spark, dataset), expected)
