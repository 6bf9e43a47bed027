from __future__ import annotations

import pytest

import corpus_pipeline
from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import documents, generate_text, replace_words
from tillstar.llm.support.scratch import stored
from tillstar.llm.tables import PIECE_MODEL
from tillstar.llm.tokens.files import tokenizer_path
from tillstar.llm.tokens.pieces import decode_documents

BENCHMARK_TEXT = generate_text(30, "item")


@pytest.fixture
def folder(spark, tmp_path):
    labels = make_df(
        spark, [(1, None, None)], doc_id="bigint", quality="int", toxic="int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark = make_df(
        spark, [(1, BENCHMARK_TEXT), (None, None)], item_id="bigint", text="string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_or_updates_only_expected_rows(spark, folder):
    shared_passage = generate_text(60, "passage")
    unique_text = generate_text(200, "own")
    texts = {
        **{n: generate_text(150, n) for n in range(40)},
        40: None,
        41: generate_text(30_000, "long"),
        42: f"{generate_text(200, 42)} {shared_passage}",
        # These insults are synthetic test data.
        **{
            n: f"{generate_text(80, n)} Stupid idiot, worthless scum."
            for n in range(50, 58)
        },
        60: generate_text(150, 1),
        61: replace_words(generate_text(150, 2), [70]),
        62: "",
        70: f"{shared_passage} {unique_text}",
        80: f"{generate_text(100, 80)} {BENCHMARK_TEXT}",
    }
    expected_changes = {
        "toxicity": (range(50, 58), {}),
        "near_dedup": ([60, 61, 62], {}),
        "substring_dedup": ([], {70: unique_text}),
        "decontamination": ([80], {}),
    }

    def build_corpus():
        df = documents(spark, [*texts.items(), (0, texts[0])])
        return df.selectExpr(
            "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
        )

    *filters, (_, tokenize) = corpus_pipeline.STAGES
    docs = build_corpus()
    for name, stage in filters:
        dropped_ids, updated_texts = expected_changes[name]
        texts = {
            n: text for n, text in texts.items() if n not in dropped_ids
        } | updated_texts
        docs = stored(stage(spark, docs, folder), name)
        assert docs.dtypes == build_corpus().dtypes
        assert_rows(docs, build_corpus())
    decoded = decode_documents(
        tokenize(spark, docs, folder), tokenizer_path(PIECE_MODEL)
    )
    assert_rows(decoded, build_corpus().selectExpr("doc_id", "coalesce(text, '')"))


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "ids", "n_tokens"] and result.collect() == []
