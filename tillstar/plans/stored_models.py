"""Classifier persistence and inference using self-contained directories of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.core.frames import create_local_df
from tillstar.core.session import run_concurrently
from tillstar.functions.columns import quoted
from tillstar.operators.features.samples import Samples
from tillstar.operators.features.scaling import SCALING_TABLE, MinMaxScaling
from tillstar.operators.models.forest import FOREST_TABLE, RandomForest
from tillstar.operators.models.neighbors import (
    exact_neighbors,
    predict_by_majority_vote,
)
from tillstar.operators.models.tree import NODE_TABLE, DecisionTree
from tillstar.schemas import Schema
from tillstar.sources.exports import read_parquet, write_parquet

TREE = "DecisionTree"
FOREST = "RandomForest"
NEIGHBORS = "KNN"
# Name of the table that stores the fitted state of each model type.
_MODEL_ARTIFACT_NAMES = {TREE: "tree", FOREST: "forest", NEIGHBORS: "points"}
_MODEL_KIND_SCHEMA: Schema = {"model": "string", "setting": "int"}
_CLASSES_SCHEMA: Schema = {"position": "int", "class_name": "string"}


@dataclass(frozen=True)
class StoredModel:
    """A persisted classifier with its ``kind``, ``scaling`` and ``classes`` tables."""

    spark: SparkSession
    folder: str

    def save(
        self,
        model_type: str,
        setting: int,
        model_df: DataFrame,
        scaling: MinMaxScaling,
        classes: Sequence,
    ) -> None:
        """Save a model. ``setting`` is its hyperparameter: tree depth or number of neighbours."""
        tables = {
            _MODEL_ARTIFACT_NAMES[model_type]: model_df,
            "scaling": scaling.to_table(self.spark),
            "classes": build_class_table(self.spark, classes),
            "kind": create_local_df(
                self.spark, [(model_type, setting)], _MODEL_KIND_SCHEMA
            ),
        }
        writes = [
            partial(write_parquet, tables[name], f"{self.folder}/{name}")
            for name in tables
        ]
        run_concurrently(self.spark, *writes)

    def predict(self, samples: Samples) -> DataFrame:
        """Classify unscaled, finite samples, returning id, label, ``predicted`` and ``confidence``.

        Confidence is the predicted class's share of the leaf or votes. A forest adds ``votes``.
        """
        [(model_type, setting)] = self._read("kind", _MODEL_KIND_SCHEMA).collect()
        scaling = MinMaxScaling.from_table(self._read("scaling", SCALING_TABLE))
        scaled = scaling.apply(samples.measured())
        base_cols = [quoted(samples.id), quoted(samples.label)]
        if model_type == TREE:
            tree = DecisionTree.from_table(
                self._read(_MODEL_ARTIFACT_NAMES[model_type], NODE_TABLE)
            )
            return tree.predict(scaled.rows).select(
                *base_cols, "predicted", "confidence"
            )
        if model_type == FOREST:
            classes = [
                name
                for _, name in sorted(self._read("classes", _CLASSES_SCHEMA).collect())
            ]
            forest = RandomForest.from_table(
                self._read(_MODEL_ARTIFACT_NAMES[model_type], FOREST_TABLE), classes
            )
            vote_share = "array_max(votes.trees) / aggregate(votes.trees, 0, (sum, n) -> sum + n)"
            predictions = forest.predict(scaled)
            return predictions.selectExpr(
                *base_cols, "predicted", f"{vote_share} AS confidence", "votes"
            )
        predictions = predict_by_majority_vote(
            exact_neighbors(
                self._read(_MODEL_ARTIFACT_NAMES[model_type]), scaled.points(), setting
            )
        )
        result_df = predictions.selectExpr(
            "id", "label", "string(predicted)", "votes / size(neighbors)"
        )
        return result_df.toDF(samples.id, samples.label, "predicted", "confidence")

    def _read(self, table: str, schema: Schema | None = None) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/{table}", schema)


def build_class_table(spark: SparkSession, classes: Sequence) -> DataFrame:
    """Build the (position, class_name) lookup table for a tree's ``class_counts``."""
    return create_local_df(spark, enumerate(map(str, classes)), _CLASSES_SCHEMA)
