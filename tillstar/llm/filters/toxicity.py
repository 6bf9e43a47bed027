"""Document toxicity scoring with weak supervision.

1. Lexicon and regex voters (labelling functions) are applied to every document. Manual labels, if
   provided, are used to learn additional lexicons.
2. A label model estimates the voters' accuracies and dependencies from their agreement.
3. A logistic regression over terms is trained on the label model's probabilities for all documents;
   manual labels override those probabilities. It also learns weights for terms that co-occur with
   the votes, so it generalises beyond the voters.

The texts are scanned to detect duplicates, select the vocabulary and extract terms. Duplicates are
counted once, and only candidate duplicates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import create_local_df
from tillstar.errors import TooManyValuesError
from tillstar.llm.filters.label_model import UNLABELLED, LabelModel, fit_label_model
from tillstar.llm.filters.labels import clean_binary_labels, sigmoid
from tillstar.llm.filters.toxic_terms import (
    learn_lexicon_voters,
    find_discriminative_terms,
)
from tillstar.llm.filters.voters import (
    BUILT_IN_VOTERS,
    LexiconVoter,
    Voter,
    compute_vote_masks,
    extract_term_sets,
)
from tillstar.llm.support.documents import (
    select_document_texts,
    map_chunks,
    exclude_documents,
)
from tillstar.llm.support.ragged import (
    to_list_array,
    offsets_from_sizes,
    parent_indices,
)
from tillstar.llm.support.scratch import Store, scratch_tables, stored

TOXICITY_THRESHOLD = 0.7
# Limits the number of vote combinations whose counts are collected to the driver.
_MAX_VOTERS = 20
_MIN_TERM_PRECISION = 0.5


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Training configuration: voters, broadcast size limits and regularisation.

    Lexicons are learned from at most ``lexicon_labels`` labelled documents, sampled by id hash;
    all other steps use every document and label. Every term with enough evidence is used; if more
    than ``max_terms`` qualify, training raises ``TooManyValuesError``. ``penalty`` is the
    classifier's L2 regularisation strength relative to the summed loss.
    """

    voters: Sequence[Voter] = BUILT_IN_VOTERS
    lexicon_labels: int = 200_000
    max_terms: int = 1_000_000
    penalty: float = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, their label model, and the linear classifier trained on its soft labels."""

    voters: Sequence[Voter]
    label_model: LabelModel
    terms: Sequence[str]
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each document, including ones unseen in training."""
        return self.score_listed(
            _extract_votes_and_terms(select_document_texts(documents), [], self.terms)
        )

    def score_listed(self, features_df: DataFrame) -> DataFrame:
        """Score rows whose ``terms`` column already holds their in-vocabulary terms."""
        vocabulary = pa.array(self.terms, pa.string())
        weights = self.weights
        intercept = self.intercept

        def score_batch(terms: pa.Array) -> pa.Array:
            term_indices = pc.index_in(terms.flatten(), vocabulary).to_numpy()
            counts = terms.value_lengths().to_numpy()
            weight_sums = np.bincount(
                parent_indices(offsets_from_sizes(counts)),
                weights[term_indices],
                len(terms),
            )
            return pa.array(
                sigmoid(intercept + weight_sums / np.sqrt(np.maximum(counts, 1)))
            )

        return features_df.select(
            "doc_id", F.arrow_udf(score_batch, "double")("terms").alias("score")
        )

    def voter_report(self, spark: SparkSession) -> DataFrame:
        """Report each voter's estimated accuracy and recall, and the voter it depends on."""
        model, rows = self.label_model, []
        for index, (voter, parent) in enumerate(
            zip(self.voters, model.parents, strict=True)
        ):
            dependency = self.voters[parent].name, model.correlations[index, parent]
            metrics = model.accuracies[index], model.rates[1, index]
            rows.append(
                (
                    voter.name,
                    *metrics,
                    *((None, None) if parent == index else dependency),
                )
            )
        column_names = "voter", "accuracy", "recall", "depends_on", "correlation"
        column_types = "string", "double", "double", "string", "double"
        return create_local_df(
            spark, rows, dict(zip(column_names, column_types, strict=True))
        )


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> tuple[ToxicityModel, DataFrame]:
    """Train on a corpus and return the model with each row's ``doc_id`` and ``score`` (0 to 1).

    ``labels`` has ``doc_id`` and ``label`` columns and may be omitted or empty; see
    ``clean_binary_labels`` for how null and duplicate labels are handled. Null and empty texts
    score the same as any text with no vocabulary terms. Duplicate rows get identical scores, and
    other columns are ignored.
    """
    spark = documents.sparkSession
    texts = select_document_texts(documents)
    if labels is None:
        labels = create_local_df(spark, [], {"doc_id": "bigint", "label": "int"})
    with scratch_tables(spark, "weak-supervision") as store:
        labels = store(clean_binary_labels(labels))
        label_sample = labels.orderBy(F.xxhash64("doc_id")).limit(
            settings.lexicon_labels
        )
        learned_voters = learn_lexicon_voters(
            texts.join(F.broadcast(label_sample), "doc_id"), settings.max_terms, store
        )
        voters = [*settings.voters, *learned_voters]
        if len(voters) > _MAX_VOTERS:
            raise TooManyValuesError(f"There are more than {_MAX_VOTERS} voters")

        terms = _select_vocabulary(texts, voters, settings.max_terms, store)
        features_df = stored(
            _extract_votes_and_terms(texts, voters, terms), "toxicity-votes"
        )
        training_df = features_df.join(labels, "doc_id", "left").fillna(
            {"label": UNLABELLED}
        )
        group_counts = store(training_df.groupBy("terms", "votes", "label").count())
        label_model = _fit_label_model_from_votes(group_counts, len(voters))
        examples = store(_build_soft_label_examples(group_counts, label_model))
        weights, intercept = _fit_logistic_regression(examples, terms, settings.penalty)
    model = ToxicityModel(voters, label_model, terms, weights, intercept)
    return model, model.score_listed(features_df)


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame | None = None,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    _, scores = classify_toxicity(documents, labels)
    toxic_ids = stored(
        scores.where(F.col("score") >= threshold).select("doc_id"), "toxic"
    )
    return exclude_documents(documents, toxic_ids)


def _select_vocabulary(
    texts: DataFrame, voters: list[Voter], max_terms: int, store: Store
) -> list[str]:
    """Return the lexicon terms plus the terms most associated with texts that a voter flags."""
    discriminative_terms = find_discriminative_terms(
        texts, _MIN_TERM_PRECISION, max_terms, store, voters
    )
    lexicons = [voter.terms for voter in voters if isinstance(voter, LexiconVoter)]
    return sorted({row.term for row in discriminative_terms}.union(*lexicons))


def _extract_votes_and_terms(
    texts: DataFrame, voters: Sequence[Voter], terms: Sequence[str]
) -> DataFrame:
    """Return each text's ``votes`` bitmask and the subset of ``terms`` it contains."""
    vocabulary = pa.array(terms, pa.string())

    def extract_features(chunk: pa.RecordBatch) -> tuple:
        term_sets = extract_term_sets(chunk["text"])
        term_indices = term_sets.positions_in(vocabulary)
        offsets = offsets_from_sizes(term_sets.sums(term_indices >= 0))
        matched_terms = to_list_array(
            vocabulary.take(term_indices[term_indices >= 0]), offsets
        )
        return (
            chunk["doc_id"],
            compute_vote_masks(voters, chunk["text"], term_sets),
            matched_terms,
        )

    features_df = map_chunks(
        texts, extract_features, "doc_id bigint, votes bigint, terms array<string>"
    )
    return features_df.withColumn("terms", F.sort_array("terms"))


def _fit_label_model_from_votes(group_counts: DataFrame, num_voters: int) -> LabelModel:
    vote_counts = group_counts.groupBy("votes", "label").sum("count").toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    return fit_label_model(votes, counts, labels, num_voters)


def _build_soft_label_examples(
    group_counts: DataFrame, label_model: LabelModel
) -> DataFrame:
    """Expand each group into one training example per class, weighted by its expected count."""

    def compute_posterior(votes: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(votes.to_numpy()))

    manual_label = F.nullif("label", F.lit(UNLABELLED))
    soft_label = F.arrow_udf(compute_posterior, "double")("votes")
    return group_counts.withColumn(
        "toxic", F.coalesce(manual_label, soft_label)
    ).selectExpr(
        "terms",
        "stack(2, 1D, count * toxic, 0D, count * (1 - toxic)) AS (label, weight)",
    )


def _fit_logistic_regression(
    examples: DataFrame, terms: list[str], penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its weights and intercept.

    Feature vectors are L2-normalised, so one discriminative term counts nearly as much as several.
    """
    total_weight, toxic_weight = (
        examples.selectExpr("sum(weight)", "sum(weight * label)").fillna(0).first()
    )
    if not terms or not 0 < toxic_weight < total_weight:
        return np.zeros(len(terms)), math.log(
            (toxic_weight + 1) / (total_weight - toxic_weight + 1)
        )
    vectors_df = CountVectorizerModel.from_vocabulary(
        terms, "terms", "flags"
    ).transform(examples)
    normalised_df = Normalizer(inputCol="flags", outputCol="features").transform(
        vectors_df
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = regression.fit(normalised_df)
    return model.coefficients.toArray(), model.intercept
