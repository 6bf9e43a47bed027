"""Classifier selection and hyperparameter tuning with k-fold cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import create_local_df, union_all
from tillstar.core.session import run_concurrently
from tillstar.functions.columns import column
from tillstar.functions.randomness import DEFAULT_SEED
from tillstar.operators.features.samples import Samples
from tillstar.operators.models.neighbors import (
    exact_neighbors,
    predict_by_majority_vote,
)
from tillstar.operators.models.tree import fit_tree
from tillstar.plans.classification import (
    scale_and_split,
    store_neighbors,
    train_and_store_tree,
)
from tillstar.plans.stored_models import NEIGHBORS, TREE
from tillstar.sources.exports import write_csv, write_run_metadata

DEFAULT_FOLDS = 5
DEFAULT_DEPTHS = (2, 4, 6)
DEFAULT_NEIGHBOR_COUNTS = (3, 5, 7)
_TIE_DECIMALS = 9
_SCORES_SCHEMA = {
    "model": "string",
    "setting": "int",
    "fold": "int",
    "test_rows": "bigint",
    "accuracy": "double",
    "mean_accuracy": "double",
    "chosen": "boolean",
}
_RUN_METADATA_SCHEMA = {
    "folds": "int",
    "seed": "bigint",
    "candidates": "array<struct<model:string,setting:int,mean_accuracy:double>>",
    "chosen": "struct<model:string,setting:int>",
}


class _FoldScore(NamedTuple):
    model: str
    setting: int
    fold: int
    test_rows: int
    accuracy: float


def select_classifier(
    samples: Samples,
    output_dir: str,
    depths: Sequence[int] = DEFAULT_DEPTHS,
    neighbor_counts: Sequence[int] = DEFAULT_NEIGHBOR_COUNTS,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    data_source: str | None = None,
) -> DataFrame:
    """Cross-validate each tree depth and KNN neighbour count, and save the best model.

    Candidates are ranked by mean accuracy; ties favour a tree, then the smaller hyperparameter. The
    best is refitted on all complete samples and written to ``model``, alongside the ``run``
    metadata and the returned ``scores``. With fewer samples than folds, none is scored or selected.
    """
    param_grid = {TREE: sorted(set(depths)), NEIGHBORS: sorted(set(neighbor_counts))}
    candidates = [
        (model, setting) for model in param_grid for setting in param_grid[model]
    ]
    if folds < 2 or min([setting for _, setting in candidates], default=0) < 1:
        raise ValueError(
            "Cross-validation needs two folds, and candidates with positive settings"
        )
    spark = samples.spark
    split = scale_and_split(samples, seed=seed)
    has_enough_samples = split.train_rows + split.test_rows >= folds
    tasks = [
        partial(_score_fold, split.samples, model, param_grid[model], fold, folds)
        for fold in range(folds if has_enough_samples else 0)
        for model in filter(param_grid.get, param_grid)
    ]
    scores = sorted(
        score for result in run_concurrently(spark, *tasks) for score in result
    )

    accuracies = {
        key: [s.accuracy for s in scores if s[:2] == key] for key in candidates
    }
    means = {key: fmean(values) for key, values in accuracies.items() if values}
    best = max(
        means,
        key=lambda candidate: round(means[candidate], _TIE_DECIMALS),
        default=None,
    )
    scores_df = create_local_df(
        spark, [(*s, means[s[:2]], s[:2] == best) for s in scores], _SCORES_SCHEMA
    )
    metadata = (folds, seed, [(*key, means.get(key)) for key in candidates], best)
    if best:
        save_model = train_and_store_tree if best[0] == TREE else store_neighbors
        save_model(samples, f"{output_dir}/model", best[1])
    write_csv(scores_df, f"{output_dir}/scores")
    write_run_metadata(
        create_local_df(spark, [metadata], _RUN_METADATA_SCHEMA),
        output_dir,
        data_source,
    )
    return scores_df


def _score_fold(
    shuffled: Samples, model: str, settings: list[int], fold: int, folds: int
) -> list[_FoldScore]:
    in_fold = (F.col("position") - 1) % folds == fold
    predict = _predict_with_trees if model == TREE else _predict_with_knn
    predictions = predict(shuffled.where(~in_fold), shuffled.where(in_fold), settings)
    counts = (
        predictions.groupBy("setting")
        .agg(F.count("*"), F.count_if("is_right"))
        .collect()
    )
    return [
        _FoldScore(model, setting, fold, total, correct / total)
        for setting, total, correct in counts
    ]


def _predict_with_trees(train: Samples, test: Samples, depths: list[int]) -> DataFrame:
    """Evaluate all depths with one fit, since pruning the deepest tree gives the shallower ones."""
    tree = fit_tree(train, max(depths))
    true_label = column(test.label).cast("string")
    is_correct = (F.col("predicted") == true_label).alias("is_right")
    return union_all(
        tree.pruned(depth)
        .predict(test.rows)
        .select(F.lit(depth).alias("setting"), is_correct)
        for depth in depths
    )


def _predict_with_knn(train: Samples, test: Samples, counts: list[int]) -> DataFrame:
    """Evaluate all values of k with one search, since neighbours are sorted nearest first."""
    neighbors = exact_neighbors(train.points(), test.points(), max(counts))
    exploded_df = neighbors.withColumn("setting", F.explode(F.lit(counts)))
    predictions = predict_by_majority_vote(
        exploded_df.withColumn("neighbors", F.slice("neighbors", 1, F.col("setting")))
    )
    return predictions.selectExpr("setting", "predicted = label AS is_right")
