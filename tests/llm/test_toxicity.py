"""Toxicity filter tests. The abusive texts are synthetic and do not target anyone."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.task_metrics import measured
from tillstar.errors import TooManyValuesError
from tillstar.llm import queries
from tillstar.llm.filters import toxic_terms
from tillstar.llm.filters.label_model import UNLABELLED, fit_label_model
from tillstar.llm.filters.toxicity import (
    ToxicityTrainingSettings,
    classify_toxicity,
    drop_toxic,
)
from tillstar.llm.filters.voters import BUILT_IN_VOTERS, extract_term_sets
from tillstar.llm.support import scratch
from tillstar.llm.tables import TOXICITY_SPLIT, read_table

INSULTS = ["idiot", "moron", "stupid", "pathetic", "scum", "trash"]


def make_toxic_document(doc_id: int, words: list[str]) -> tuple[int, str]:
    return (
        doc_id,
        f"{generate_text(40, doc_id)} {', '.join(random.Random(doc_id).sample(words, 3))}!",
    )


def test_label_model_recovers_accuracies_and_voter_dependency_without_labels():
    rng = np.random.default_rng(12)
    true_labels = (rng.random(60_000) < 0.2).astype(int)
    rates = np.array([[0.02, 0.05, 0.01, 0.10, 0.2], [0.7, 0.6, 0.4, 0.8, 0.2]])
    fired = rng.random((len(true_labels), 5)) < rates[true_labels]
    fired = np.column_stack([fired, fired[:, 3] & (rng.random(len(true_labels)) < 0.9)])
    votes, counts = np.unique(fired @ (1 << np.arange(6)), return_counts=True)

    model = fit_label_model(votes, counts, np.full(len(votes), UNLABELLED), voters=6)
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.rates[:, :5] == pytest.approx(rates, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[mask].mean() for mask in fired.T], abs=0.03
    )
    assert model.parents[5] == 3 and model.correlations[3, 5] > 0.8
    assert model.correlations[:5, :5] == pytest.approx(np.eye(5), abs=0.05)
    single_posterior, correlated_posterior = model.posterior(
        np.array([0b001000, 0b101000])
    )
    assert correlated_posterior == pytest.approx(single_posterior, abs=0.03)


@pytest.mark.parametrize(
    ("text", "voters"),
    [
        ("You are a MORON.", {"personal_attack"}),
        ("You stupid clown", {"belittling", "several_insults", "personal_attack"}),
        ("id1ot? Idiot! STOP!! Shut up.", {"shouting", "threat"}),
    ],
)
def test_only_expected_voters_fire(text, voters):
    texts = pa.array([text, "The idiomatic scumbling of a painter"])
    votes = {
        voter.name: voter.fires(texts, extract_term_sets(texts))
        for voter in BUILT_IN_VOTERS
    }
    assert {name for name, fired in votes.items() if fired[0]} == {
        "name_calling",
        *voters,
    }
    assert not any(fired[1] for fired in votes.values())


def test_learns_out_of_lexicon_terms_from_labels(spark):
    unknown_terms = [f"grobl{suffix}" for suffix in ("ak", "ust", "in", "or", "eme")]
    toxic = [
        make_toxic_document(n, unknown_terms if n % 2 else INSULTS)
        for n in range(1000, 1060)
    ]
    clean = [(n, generate_text(45, n)) for n in range(100, 400)]
    train_labels = [(n, int(n >= 1000)) for n, _ in toxic + clean if n % 3]
    long_toxic_doc = (2000, f"{generate_text(60_000, 'long')} Stupid, pathetic IDIOT.")
    rows = [*toxic, long_toxic_doc, *clean, *enumerate(EDGE_CASE_TEXTS), toxic[0]]
    labels = make_df(
        spark, [*train_labels, (1, None), train_labels[0]], doc_id="bigint", label="int"
    )
    model, scores = classify_toxicity(
        documents(spark, [*rows, (None, "idiot")]), labels
    )

    assert_rows(
        scores.selectExpr("doc_id", "score >= 0.7"), [(n, n >= 1000) for n, _ in rows]
    )
    assert_rows(model.score(documents(spark, rows)), scores)
    assert (
        model.score(documents(spark, [(1, "such groblesque stuff")])).first().score
        >= 0.7
    )
    assert (
        model.voter_report(spark).where("voter = 'learned_words'").first().accuracy
        > 0.9
    )


def test_labels_override_one_lexicon_term_without_affecting_others(spark):
    false_positives = [(n, f"{generate_text(40, n)} clown") for n in range(30)]
    toxic = [
        (n, f"{generate_text(40, n)} {('cretin', 'dimwit')[n % 2]}")
        for n in range(100, 104)
    ]
    rows = [
        *false_positives,
        *toxic,
        *[(n, generate_text(40, n)) for n in range(30, 100)],
    ]
    labels = make_df(
        spark, [(n, int(n >= 100)) for n, _ in rows[12:]], doc_id="bigint", label="int"
    )
    _, scores = classify_toxicity(
        documents(spark, rows), labels.where("doc_id < 40 OR label = 1")
    )
    assert_rows(
        scores.selectExpr("doc_id", "score >= 0.7"), [(n, n >= 100) for n, _ in rows]
    )


def test_duplicates_of_flagged_text_do_not_make_rare_terms_discriminative(spark):
    rare_terms = [f"r{n:03x}" for n in range(2500)]
    duplicates = [(n, f"{' '.join(rare_terms)} idiot") for n in range(1000, 1030)]
    toxic = [
        (n, f"{generate_text(40, n)} moron {generate_text(2, -n)} groblak")
        for n in range(200, 210)
    ]
    clean = [(n, generate_text(40, n)) for n in range(200)]
    model, _ = classify_toxicity(documents(spark, [*duplicates, *toxic, *clean]))
    assert "groblak" in model.terms and not set(rare_terms) & set(model.terms)


def test_only_candidate_duplicates_are_shuffled_and_hash_collisions_do_not_affect_counts(
    spark, monkeypatch
):
    clean = [(n, generate_text(8, n)) for n in range(200)]
    toxic = [make_toxic_document(n, INSULTS) for n in range(200, 220)]
    symbol_rows = [
        (n, "".join(random.Random(n).choices("-=+~#", k=20_000)))
        for n in range(300, 400)
    ]
    texts = make_df(
        spark,
        [*clean, *toxic, *toxic[:5] * 3, *symbol_rows],
        doc_id="bigint",
        text="string",
    )

    def find_terms() -> list:
        with scratch.scratch_tables(spark, "terms") as store:
            return toxic_terms.find_discriminative_terms(
                texts, 0.5, 1000, store, BUILT_IN_VOTERS
            )

    with measured(spark) as metrics:
        terms = find_terms()
    assert metrics.shuffled_bytes < sum(len(text) for _, text in symbol_rows) / 10
    assert set(INSULTS) <= {row.term for row in terms}
    monkeypatch.setattr(toxic_terms, "_COPY_SLOTS", 1)
    assert find_terms() == terms


def test_training_uses_at_most_one_map_in_arrow_per_stage(spark, monkeypatch, capsys):
    original_write = scratch._write_and_read
    monkeypatch.setattr(
        scratch,
        "_write_and_read",
        lambda df, path: df.explain() or original_write(df, path),
    )
    classify_toxicity(documents(spark, [(n, generate_text(40, n)) for n in range(20)]))
    stages = re.split("Exchange|Scan|Physical Plan", capsys.readouterr().out)
    assert max(stage.count("MapInArrow") for stage in stages) == 1


def test_keeps_all_discriminative_terms_and_raises_above_max_terms(spark):
    unknown_terms = [f"j{n:03x}" for n in range(2500)]
    toxic = [
        (n, " ".join(random.Random(n).sample(unknown_terms, len(unknown_terms))))
        for n in range(100, 108)
    ]
    rows = [*toxic, *[(n, generate_text(40, n)) for n in range(100)]]
    labels = make_df(
        spark, [(n, int(n >= 100)) for n, _ in rows], doc_id="bigint", label="int"
    )
    model, _ = classify_toxicity(documents(spark, rows), labels)
    assert set(unknown_terms) <= set(model.terms)
    with pytest.raises(TooManyValuesError):
        classify_toxicity(
            documents(spark, rows), labels, ToxicityTrainingSettings(max_terms=100)
        )


def test_drop_toxic_works_without_labels_and_preserves_columns(spark):
    clean = [
        *[(n, generate_text(45, n)) for n in range(100)],
        (500, None),
        (None, "no id"),
    ]
    toxic = [make_toxic_document(n, INSULTS) for n in range(100, 120)]
    assert_rows(drop_toxic(documents(spark, clean + toxic)), documents(spark, clean))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "kind words")]], ids=["empty", "harmless"]
)
def test_non_toxic_corpus_is_unchanged(spark, rows):
    assert_rows(drop_toxic(documents(spark, rows)), documents(spark, rows))


@pytest.mark.parametrize("dataset", ["sf0.01"], indirect=True)
def test_query_is_accurate_on_held_out_labels(spark, dataset):
    scores = queries.toxicity_scores(spark, dataset).where("held_out")
    eval_pdf = scores.join(read_table(spark, dataset, "labels"), "doc_id").toPandas()
    false_positive_rate, recall = eval_pdf.groupby("toxic").predicted.mean()
    assert false_positive_rate <= 0.02 and recall >= 0.7
    assert scores.join(
        TOXICITY_SPLIT.training_labels(spark, dataset), "doc_id"
    ).isEmpty()
