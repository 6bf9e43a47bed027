"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

The features of high-quality text cluster tightly, while low-quality text deviates in many
directions. Each class is therefore a Gaussian with its own covariance, shrunk towards the pooled
covariance and a spherical target so that few labels or a constant feature cannot make it singular.
Only sums and sums of products are collected to the driver, so training can use every labelled row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.arrays import as_matrix
from tillstar.llm.filters.labels import clean_binary_labels, sigmoid
from tillstar.llm.filters.text_statistics import STATISTICS, text_statistics
from tillstar.llm.support.documents import select_document_texts, map_chunks
from tillstar.llm.support.ragged import to_list_array
from tillstar.llm.support.scratch import stored

_NUM_FEATURES = len(STATISTICS)


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking a class covariance towards the pooled one, then a spherical target."""

    to_pooled: float = 0.05
    to_sphere: float = 0.05


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian.

    Stores the inverse Cholesky factor, so a Mahalanobis distance needs only one matrix product.
    """

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        mahalanobis_sq = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return self.log_weight - mahalanobis_sq / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian for label 0 (poor) and one for label 1 (good)."""

    poor: Gaussian
    good: Gaussian

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return (doc_id, score) per ``extract_quality_features`` row; texts with no words score 0."""

        def score_batch(statistics: pa.Array) -> pa.Array:
            features = as_matrix(statistics)
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(
                sigmoid(log_odds) * (features[:, STATISTICS.index("words")] > 0)
            )

        score = F.arrow_udf(score_batch, "double")("statistics")
        return features_df.select("doc_id", score.alias("score"))


def score_quality(
    documents: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1, in a single scan.

    ``labels`` has ``doc_id`` and ``label``; see ``clean_binary_labels`` for null and duplicate
    handling. Null and empty texts score 0. If either class has no labelled rows, all other texts
    get the smoothed prior of label 1. Duplicate rows get identical results, and other columns are
    ignored.
    """
    features_df = stored(extract_quality_features(documents), "text-statistics")
    return fit_quality_model(features_df, labels, shrinkage).score(features_df)


def extract_quality_features(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and transformed ``statistics``, in ``STATISTICS`` order."""

    def extract_features(chunk: pa.RecordBatch) -> tuple:
        values = text_statistics(chunk["text"]).ravel()
        return chunk["doc_id"], to_list_array(
            values, np.arange(len(chunk) + 1) * _NUM_FEATURES
        )

    schema = "doc_id bigint, statistics array<double>"
    return map_chunks(select_document_texts(documents), extract_features, schema)


def fit_quality_model(
    features_df: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> QualityModel:
    """Fit both class Gaussians to all labelled rows from ``extract_quality_features``."""
    moments = _class_moments(features_df.join(clean_binary_labels(labels), "doc_id"))
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *[
                Gaussian.of(np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES), p)
                for p in priors
            ]
        )

    means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    # The target is spherical once each feature is scaled by its overall standard deviation.
    target_cov = np.diag(
        np.maximum(_mean_and_covariance(moments.sum(axis=0))[1].diagonal(), 1e-3)
    )
    gaussians = []
    for mean, class_cov, prior in zip(means, covariances, priors, strict=True):
        blended_cov = (
            1 - shrinkage.to_pooled
        ) * class_cov + shrinkage.to_pooled * pooled_cov
        shrunk_cov = (
            1 - shrinkage.to_sphere
        ) * blended_cov + shrinkage.to_sphere * target_cov
        gaussians.append(Gaussian.of(mean, shrunk_cov, prior))
    return QualityModel(*gaussians)


def _class_moments(labelled_features: DataFrame) -> np.ndarray:
    """Sum the outer product of (1, statistics) with itself over the rows of each class."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design_matrix = np.column_stack(
                [np.ones(len(batch)), as_matrix(batch["statistics"])]
            )
            class_matrices = (
                design_matrix[batch["label"].to_numpy() == label] for label in (0, 1)
            )
            sums = np.ravel([matrix.T @ matrix for matrix in class_matrices])
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partial_sums = labelled_features.mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[flat_index] = value
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
