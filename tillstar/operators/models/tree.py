"""Decision trees trained with MLlib and stored as a node table for inference in Spark SQL."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import create_local_df
from tillstar.functions.columns import column, quoted
from tillstar.functions.randomness import DEFAULT_SEED
from tillstar.operators.features.samples import Samples
from tillstar.schemas import Schema

DEFAULT_DEPTH = 4
# Candidate thresholds per feature. MLlib's default of 32 is noticeably worse than exact splits.
DEFAULT_BINS = 512
NODE_TABLE: Schema = {
    "node_id": "int",
    "depth": "int",
    "feature": "string",
    "threshold": "double",
    "samples": "bigint",
    "class_counts": "array<bigint>",
    "impurity": "double",
    "prediction": "string",
}
_ROOT = 1
# Matches an internal node or a leaf in MLlib's debug string, which lists nodes in pre-order.
_NODE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\d+)")

_Splits = Mapping[int, tuple[str, float]]


class Node(NamedTuple):
    """A tree node. Node i routes ``feature <= threshold`` to child 2i and other rows to 2i + 1.

    For a leaf, ``feature`` and ``threshold`` are None.
    """

    node_id: int
    depth: int
    feature: str | None
    threshold: float | None
    samples: int
    class_counts: list[int]
    impurity: float
    prediction: str


@dataclass(frozen=True)
class DecisionTree:
    """A fitted decision tree. It has no nodes if the training set was empty."""

    nodes: tuple[Node, ...]

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> DecisionTree:
        """Load a tree from a DataFrame with the ``NODE_TABLE`` schema."""
        return cls(tuple(sorted(Node(**row.asDict()) for row in nodes_df.collect())))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with ``class_counts`` in ascending order of training class."""
        return create_local_df(spark, self.nodes, NODE_TABLE)

    def pruned(self, depth: int) -> DecisionTree:
        """Return the tree pruned to ``depth``.

        Training is greedy, so this is equivalent to refitting with that maximum depth.
        """
        leaf_fields = {"feature": None, "threshold": None}
        retained_nodes = (node for node in self.nodes if node.depth <= depth)
        return DecisionTree(
            tuple(
                n._replace(**leaf_fields) if n.depth == depth else n
                for n in retained_nodes
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` class as a string and its leaf probability as ``confidence``."""
        splits = {
            node.node_id: (node.feature, node.threshold)
            for node in self.nodes
            if node.feature
        }
        predictions_df = create_local_df(
            df.sparkSession,
            [
                (node.node_id, node.prediction, max(node.class_counts) / node.samples)
                for node in self.nodes
            ],
            {"_leaf": "int", "predicted": "string", "confidence": "double"},
        )
        with_leaf_df = df.withColumn("_leaf", _leaf_id(splits))
        return with_leaf_df.join(F.broadcast(predictions_df), "_leaf").drop("_leaf")


def fit_tree(
    train: Samples,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
    seed: int = DEFAULT_SEED,
) -> DecisionTree:
    """Fit a tree using Gini impurity. Each node predicts its majority class (the first if tied)."""
    classes = train.classes()
    if not classes:
        return DecisionTree(())
    classifier = DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed
    )
    debug_string = classifier.fit(to_labelled_vectors(train, classes)).toDebugString
    splits = {
        node_id: (train.features[feature_idx], threshold)
        for node_id, feature_idx, threshold, _ in parse_tree_nodes(debug_string)
        if feature_idx is not None
    }

    class_counts: dict[int, list[int]] = defaultdict(lambda: [0] * len(classes))
    leaf_counts_df = train.rows.groupBy(
        _leaf_id(splits), _class_index(train, classes)
    ).count()
    for node_id, class_idx, row_count in leaf_counts_df.collect():
        while node_id >= _ROOT:
            class_counts[node_id][class_idx] += row_count
            node_id //= 2
    return DecisionTree(
        tuple(
            _build_node(node_id, splits, class_counts[node_id], classes)
            for node_id in sorted(class_counts)
        )
    )


def to_labelled_vectors(train: Samples, classes: Sequence) -> DataFrame:
    """Convert samples to MLlib input: a class index as ``label`` and a ``features`` vector."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    return train.rows.select(
        _class_index(train, classes)
        .cast("double")
        .alias("label", metadata=label_metadata),
        array_to_vector(train.vector()).alias("features"),
    )


def parse_tree_nodes(debug_string: str) -> Iterator[tuple]:
    """Parse a tree's debug string into (node_id, feature index, threshold, class index) tuples.

    The class index is None for internal nodes; the feature index and threshold are None for leaves.
    """
    stack = [_ROOT]
    for feature_idx, threshold, class_idx in _NODE_LINE.findall(debug_string):
        node_id = stack.pop()
        if feature_idx:
            stack += [2 * node_id + 1, 2 * node_id]
            yield node_id, int(feature_idx), float(threshold), None
        else:
            yield node_id, None, None, int(class_idx)


def _class_index(samples: Samples, classes: Sequence) -> Column:
    return F.array_position(F.lit(list(classes)), column(samples.label)) - 1


def _leaf_id(splits: _Splits) -> Column:
    def build_subtree_sql(node_id: int) -> str:
        if node_id not in splits:
            return f"int({node_id})"
        feature, threshold = splits[node_id]
        left = build_subtree_sql(2 * node_id)
        right = build_subtree_sql(2 * node_id + 1)
        return f"IF({quoted(feature)} <= {threshold!r}D, {left}, {right})"

    return F.expr(build_subtree_sql(_ROOT))


def _build_node(
    node_id: int, splits: _Splits, class_counts: list[int], classes: list
) -> Node:
    num_samples = sum(class_counts)
    return Node(
        node_id,
        node_id.bit_length() - 1,
        *splits.get(node_id, (None, None)),
        num_samples,
        class_counts,
        1 - sum((count / num_samples) ** 2 for count in class_counts),
        str(classes[class_counts.index(max(class_counts))]),
    )
