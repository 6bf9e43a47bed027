"""Train, compare, save and apply classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.core.frames import create_local_df
from tillstar.core.session import run_concurrently
from tillstar.functions.columns import column
from tillstar.functions.randomness import DEFAULT_SEED
from tillstar.operators.features.samples import Samples
from tillstar.operators.features.scaling import MinMaxScaling, min_max_scale
from tillstar.operators.features.splitting import (
    DEFAULT_TEST_SIZE,
    Split,
    train_test_split,
)
from tillstar.operators.models.classification_scores import macro_scores
from tillstar.operators.models.forest import DEFAULT_TREES, fit_forest
from tillstar.operators.models.neighbors import (
    DEFAULT_NEIGHBORS,
    exact_neighbors,
    predict_by_majority_vote,
)
from tillstar.operators.models.tree import DEFAULT_DEPTH, DecisionTree, fit_tree
from tillstar.plans.stored_models import (
    FOREST,
    NEIGHBORS,
    TREE,
    StoredModel,
    build_class_table,
)
from tillstar.sources.exports import write_csv, write_parquet

_SCORE_COLUMNS = ("accuracy", "precision", "recall", "f1")
_COMPARISON_SCHEMA = {
    "model": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    **dict.fromkeys(_SCORE_COLUMNS, "double"),
}


def scale_and_split(
    samples: Samples, test_size: float = DEFAULT_TEST_SIZE, seed: int = DEFAULT_SEED
) -> Split:
    """Min-max scale all complete samples together, then split them into train and test sets."""
    return train_test_split(
        min_max_scale(samples.complete()), test_size, seed
    ).materialized()


def compare_classifiers(
    samples: Samples,
    folder: str,
    max_depth: int = DEFAULT_DEPTH,
    k: int = DEFAULT_NEIGHBORS,
) -> DataFrame:
    """Evaluate a decision tree and a k-nearest-neighbours classifier on the same test set.

    Returns one row per model, and writes that ``comparison``, the ``tree`` and its ``classes``.
    """
    spark = samples.spark
    split = scale_and_split(samples)

    def score_tree() -> tuple:
        tree = fit_tree(split.train, max_depth)
        write_parquet(tree.to_table(spark), f"{folder}/tree")
        write_parquet(
            build_class_table(spark, split.train.classes()), f"{folder}/classes"
        )
        return score_predictions(
            "DecisionTree", tree.predict(split.test.rows), samples.label
        )

    def score_knn() -> tuple:
        neighbors = exact_neighbors(split.train.points(), split.test.points(), k)
        return score_predictions(
            f"KNN(k={k})", predict_by_majority_vote(neighbors), "label"
        )

    def score_predictions(
        model_name: str, predictions: DataFrame, label_col: str
    ) -> tuple:
        [scores] = (
            macro_scores(predictions, label_col, "predicted")
            .select(*_SCORE_COLUMNS)
            .collect()
        )
        return (model_name, split.train_rows, split.test_rows, *scores)

    comparison = create_local_df(
        spark, run_concurrently(spark, score_tree, score_knn), _COMPARISON_SCHEMA
    )
    write_csv(comparison, f"{folder}/comparison")
    return comparison


def evaluate_tree(
    samples: Samples, folder: str, max_depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Fit a tree, write its ``scores`` to ``folder`` and return test set (id, label, predicted)."""
    split = scale_and_split(samples)
    predictions = fit_tree(split.train, max_depth).predict(split.test.rows)
    write_csv(macro_scores(predictions, samples.label, "predicted"), f"{folder}/scores")
    return predictions.select(column(samples.id), column(samples.label), "predicted")


def evaluate_forest(
    samples: Samples,
    folder: str,
    num_trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a random forest on the training set, save it as ``model`` and apply it to the test set.

    Returns (id, label, predicted, confidence, votes). These ``predictions`` and their ``scores``
    are also written to ``folder``.
    """
    spark = samples.spark
    complete = samples.complete()
    scaler, split = run_concurrently(
        spark,
        lambda: MinMaxScaling.fit(complete),
        lambda: train_test_split(complete, seed=seed).materialized(),
    )
    forest = fit_forest(scaler.apply(split.train), num_trees, max_depth, seed)
    model = StoredModel(spark, f"{folder}/model")
    model.save(FOREST, max_depth, forest.to_table(spark), scaler, forest.classes)
    predictions = write_parquet(model.predict(split.test), f"{folder}/predictions")
    write_csv(macro_scores(predictions, samples.label, "predicted"), f"{folder}/scores")
    return predictions


def train_and_store_tree(
    samples: Samples, model_folder: str, max_depth: int = DEFAULT_DEPTH
) -> DecisionTree:
    """Fit a scaler and a tree on all complete samples and save them with the class names."""
    spark = samples.spark
    complete = samples.complete()
    scaler, classes = run_concurrently(
        spark, lambda: MinMaxScaling.fit(complete), complete.classes
    )
    tree = fit_tree(scaler.apply(complete), max_depth)
    StoredModel(spark, model_folder).save(
        TREE, max_depth, tree.to_table(spark), scaler, classes
    )
    return tree


def store_neighbors(
    samples: Samples, model_folder: str, k: int = DEFAULT_NEIGHBORS
) -> None:
    """Scale all complete samples and save them as a k-nearest-neighbours classifier."""
    spark = samples.spark
    complete = samples.complete()
    scaler, classes = run_concurrently(
        spark, lambda: MinMaxScaling.fit(complete), complete.classes
    )
    points = scaler.apply(complete).points()
    StoredModel(spark, model_folder).save(NEIGHBORS, k, points, scaler, classes)


def predict_with_stored_model(
    samples: Samples, model_folder: str, output_path: str
) -> DataFrame:
    """Write and return (id, predicted, confidence) for the samples with finite features."""
    predictions = StoredModel(samples.spark, model_folder).predict(samples)
    return write_parquet(
        predictions.select(column(samples.id), "predicted", "confidence"), output_path
    )
