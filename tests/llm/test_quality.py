from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows
from tests.frames import make_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillstar.llm import queries
from tillstar.llm.filters.labels import clean_binary_labels
from tillstar.llm.filters.quality import Shrinkage, fit_quality_model, score_quality
from tillstar.llm.filters.text_statistics import STATISTICS, text_statistics
from tillstar.llm.tables import QUALITY_SPLIT, read_table


def labels(spark, rows):
    return make_df(spark, rows, doc_id="bigint", label="int")


def test_text_statistics_for_short_and_blank_texts():
    [row, blank_row] = text_statistics(
        pa.array(["BUY now!! | 42\nso so ends.\n\nso so ends.", " "])
    )
    actual = dict(
        zip(STATISTICS, [*np.expm1(row[:3]), *np.sin(row[3:]) ** 2], strict=True)
    )
    assert not blank_row.any()
    assert actual == pytest.approx(
        {
            "words": 10,
            "word_length": 2.9,
            "words_per_line": 10 / 3,
            "capitals": 0.1,
            "without_letters": 0.2,
            "with_digits": 0.1,
            "with_symbols": 0.2,
            "ending_sentences": 0.3,
            "short": 0.5,
            "overlong": 0,
            "stuttered_words": 0.2,
            "repeated_phrases": 0,
            "repeated_lines": 11 / 36,
        }
    )


def test_scores_match_regularized_qda_formula(spark):
    rng = np.random.default_rng(11)
    n_features = len(STATISTICS)
    classes = (np.arange(200) % 4 > 0).astype(int)
    features = 9 + rng.normal(size=(200, n_features)) * (1.3 - 0.3 * classes[:, None])
    features_df = make_df(
        spark,
        list(enumerate(features.tolist())),
        doc_id="bigint",
        statistics="array<double>",
    )
    model = fit_quality_model(
        features_df, labels(spark, list(enumerate(classes))), Shrinkage(0.2, 0.1)
    )

    class_covs = [np.cov(features[classes == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label, prior in enumerate([51 / 202, 151 / 202]):
        shrunk_cov = 0.8 * class_covs[label] + 0.2 * (
            class_covs[0] / 4 + 3 * class_covs[1] / 4
        )
        covariance = 0.9 * shrunk_cov + 0.1 * np.diag(features.var(axis=0))
        centered = features - features[classes == label].mean(axis=0)
        sq_distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            prior * np.exp(-sq_distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scores = values(model.score(features_df).orderBy("doc_id"), "score")
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_held_out_corrupted_texts_score_low_and_edge_cases_are_scored(spark):
    # Generate low-quality examples by deliberately corrupting clean text.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:30] * 20,
    ]
    clean = [(n, generate_text(60 + 9 * n, n)) for n in range(100, 160)]
    corrupted = [(n, corruptions[n % 3](generate_text(n, n))) for n in range(200, 230)]
    train_labels = [(n, int(n < 200)) for n, _ in clean + corrupted if n % 5]
    rows = [
        *clean,
        *corrupted,
        *enumerate(EDGE_CASE_TEXTS),
        clean[0],
        (99, generate_text(50_000, 0)),
        (None, "a"),
    ]
    actual = score_quality(
        documents(spark, rows), labels(spark, train_labels)
    ).collect()
    scores = dict(actual)
    assert len(actual) == len(rows) - 1 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        min(scores[n] for n, _ in clean) > 0.9
        and max(scores[n] for n, _ in corrupted) < 0.1
    )
    assert scores[0] == scores[1] == scores[2] == 0


@pytest.mark.parametrize(("known", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, known, score
):
    scores = score_quality(
        documents(spark, [(1, "a b"), (2, "c")]), labels(spark, known)
    )
    assert_rows(scores, [(1, score), (2, score)])


def test_empty_input_returns_no_scores(spark):
    assert score_quality(documents(spark, []), labels(spark, [(1, 1)])).collect() == []


def test_drops_null_invalid_duplicate_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert_rows(clean_binary_labels(labels(spark, rows)), [(1, 1), (5, 0)])


@pytest.mark.parametrize("dataset", ["sf0.01"], indirect=True)
def test_query_is_accurate_on_held_out_labels(spark, dataset):
    scores = queries.quality_scores(spark, dataset).where("held_out")
    eval_pdf = scores.join(read_table(spark, dataset, "labels"), "doc_id").toPandas()
    assert (eval_pdf.predicted == eval_pdf.quality).groupby(
        eval_pdf.quality
    ).mean().min() >= 0.9
    assert scores.join(
        QUALITY_SPLIT.training_labels(spark, dataset), "doc_id"
    ).isEmpty()
