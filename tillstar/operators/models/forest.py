"""Random forests trained with MLlib and stored as a table of nodes.

Prediction uses hard voting (one vote per tree), whereas MLlib averages the trees' probabilities.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.arrays import as_matrix
from tillstar.core.frames import create_local_df
from tillstar.functions.randomness import DEFAULT_SEED
from tillstar.operators.features.samples import Samples
from tillstar.operators.models.tree import (
    DEFAULT_DEPTH,
    parse_tree_nodes,
    to_labelled_vectors,
)
from tillstar.schemas import Schema

DEFAULT_TREES = 100
# Candidate thresholds per feature. Ensembling smooths splits, so a forest needs fewer than a tree.
_BINS = 128
FOREST_TABLE: Schema = {
    "tree": "int",
    "node_id": "int",
    "feature": "string",
    "threshold": "double",
    "prediction": "string",
}


class ForestNode(NamedTuple):
    """Node i routes to 2i if ``feature <= threshold``, else to 2i + 1; leaves hold predictions."""

    tree: int
    node_id: int
    feature: str | None
    threshold: float | None
    prediction: str | None


@dataclass(frozen=True)
class RandomForest:
    """A fitted forest: the nodes of all trees and the training classes in ascending order."""

    nodes: tuple[ForestNode, ...]
    classes: tuple[str, ...]

    @classmethod
    def from_table(cls, nodes_df: DataFrame, classes: list[str]) -> RandomForest:
        """Load a forest from a DataFrame with the ``FOREST_TABLE`` schema."""
        return cls(
            tuple(sorted(ForestNode(*row) for row in nodes_df.collect())),
            tuple(classes),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per node."""
        return create_local_df(spark, self.nodes, FOREST_TABLE)

    def predict(self, samples: Samples) -> DataFrame:
        """Add per-class ``votes`` and the top class as ``predicted``; ties go to the first."""
        features = samples.features

        def count_batch_votes(vectors: pa.Array) -> pa.Array:
            return pa.array(list(self._count_votes(as_matrix(vectors), features)))

        vote_counts = F.arrow_udf(count_batch_votes, "array<int>")(samples.vector())
        class_names = F.lit(list(self.classes)).cast("array<string>")
        votes = F.arrays_zip(
            class_names.alias("class_name"), vote_counts.alias("trees")
        )
        votes_df = samples.rows.where(F.lit(bool(self.nodes))).withColumn(
            "votes", votes
        )
        argmax = "int(array_position(votes.trees, array_max(votes.trees)))"
        return votes_df.withColumn(
            "predicted", F.expr(f"element_at(votes.class_name, {argmax})")
        )

    def _count_votes(
        self, vectors: np.ndarray, features: tuple[str, ...]
    ) -> np.ndarray:
        """Count votes by vectorized traversal; nodes must be sorted by tree, parents first."""
        votes = np.zeros((len(vectors), len(self.classes)), np.int32)
        all_rows, pending = np.arange(len(vectors)), {}
        for node in self.nodes:
            rows = pending.pop(node.node_id, all_rows)
            if node.feature is None:
                votes[rows, self.classes.index(node.prediction)] += 1
            else:
                left = vectors[rows, features.index(node.feature)] <= node.threshold
                pending[2 * node.node_id], pending[2 * node.node_id + 1] = (
                    rows[left],
                    rows[~left],
                )
        return votes


def fit_forest(
    train: Samples,
    n_trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
) -> RandomForest:
    """Fit a random forest using Gini impurity and a bootstrap sample of all rows for each tree.

    Each split considers a random subset of ceil(sqrt(number of features)) features.
    """
    classes = train.classes()
    if not classes:
        return RandomForest((), ())
    estimator = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=_BINS,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    debug_string = estimator.fit(to_labelled_vectors(train, classes)).toDebugString
    features = dict(enumerate(train.features))
    class_names = dict(enumerate(map(str, classes)))
    nodes = [
        ForestNode(
            tree_id,
            node_id,
            features.get(feature_id),
            threshold,
            class_names.get(class_id),
        )
        for tree_id, tree_text in enumerate(
            re.split(r"Tree \d+ \(weight", debug_string)[1:]
        )
        for node_id, feature_id, threshold, class_id in parse_tree_nodes(tree_text)
    ]
    return RandomForest(tuple(sorted(nodes)), tuple(class_names.values()))
