from __future__ import annotations

import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_rows
from tests.frames import make_df, samples, values
from tillstar.operators.models import neighbors
from tillstar.operators.models.classification_scores import macro_scores
from tillstar.operators.models.space import SpatialIndex
from tillstar.operators.models.tree import fit_tree
from tillstar.plans import classification
from tillstar.plans.model_selection import select_classifier
from tillstar.plans.stored_models import StoredModel
from tillstar.queries import classifiers, inputs
from tillstar.sources.exports import read_csv


def trace_decision_path(nodes: dict, vector: np.ndarray) -> list[int]:
    features = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    path = [1]
    while (node := nodes[path[-1]]).feature:
        path.append(
            2 * node.node_id
            + int(vector[features.index(node.feature)] > node.threshold)
        )
    return path


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"], indirect=True)
class TestAgainstBruteForce:
    def test_tree_nodes_match_training_statistics_and_predictions(self, spark, dataset):
        train, test = brute_force.load_scaled_iris_points(dataset).split()
        nodes = {
            row.node_id: row
            for row in classifiers.decision_tree_nodes(spark, dataset).collect()
        }
        paths = [trace_decision_path(nodes, vector) for vector in train.vectors]
        for node_id, node in nodes.items():
            labels = train.labels[[node_id in path for path in paths]]
            counts = [Counter(labels)[name] for name in sorted(set(train.labels))]
            assert (node.class_counts, node.samples) == (counts, len(labels))
            assert node.prediction == brute_force.majority_vote(labels)
            assert node.impurity == pytest.approx(
                1 - np.square(counts).sum() / len(labels) ** 2
            )
            assert node.depth == node_id.bit_length() - 1 <= 4

        predicted = [
            nodes[trace_decision_path(nodes, vector)[-1]].prediction
            for vector in test.vectors
        ]
        expected = zip(test.ids.tolist(), test.labels, predicted, strict=True)
        assert_rows(classifiers.decision_tree_predictions(spark, dataset), expected)
        baseline = brute_force.predict_with_greedy_tree(train, test.vectors)
        assert (test.labels == predicted).sum() >= (test.labels == baseline).sum() - 3

    def test_comparison_reports_macro_scores_for_both_models(self, spark, dataset):
        train, test = brute_force.load_scaled_iris_points(dataset).split()
        models = {
            "DecisionTree": classifiers.decision_tree_predictions,
            "KNN(k=5)": classifiers.knn_predictions,
        }
        expected = []
        for name, predict in models.items():
            scores = macro_scores(
                predict(spark, dataset), "class_name", "predicted"
            ).first()
            expected.append((name, len(train.ids), len(test.ids), *scores[2:]))
        assert_rows(classifiers.classifier_comparison(spark, dataset), expected)

    def test_unlabelled_predictions_agree_with_greedy_baseline(self, spark, dataset):
        flowers = brute_force.load_iris_points(dataset)
        unlabelled = flowers[np.equal(flowers.labels, None)].scaled_like(
            flowers.labelled()
        )
        baseline = brute_force.predict_with_greedy_tree(
            brute_force.load_scaled_iris_points(dataset), unlabelled.vectors
        )
        actual = (
            classifiers.score_unlabelled_samples(spark, dataset)
            .orderBy("sample_id")
            .toPandas()
        )
        assert actual.sample_id.tolist() == unlabelled.ids.tolist()
        assert (actual.predicted == baseline).mean() >= 0.9

    def test_confidence_is_leaf_majority_class_fraction(self, spark, dataset, tmp_path):
        flowers = inputs.load_flowers(spark, dataset)
        train = brute_force.load_scaled_iris_points(dataset)
        tree = classification.train_and_store_tree(flowers, str(tmp_path))
        nodes = {node.node_id: node for node in tree.nodes}
        leaves = np.array(
            [trace_decision_path(nodes, vector)[-1] for vector in train.vectors]
        )
        labels_by_leaf = {leaf: train.labels[leaves == leaf] for leaf in set(leaves)}
        purity_by_leaf = {
            leaf: np.mean(labels == brute_force.majority_vote(labels))
            for leaf, labels in labels_by_leaf.items()
        }
        predictions_df = StoredModel(spark, str(tmp_path)).predict(flowers.labelled())
        expected = zip(train.ids.tolist(), map(purity_by_leaf.get, leaves), strict=True)
        assert_rows(predictions_df.select("sample_id", "confidence"), expected)

    def test_forest_votes_match_stored_trees_and_accuracy_is_near_baseline(
        self, spark, dataset, tmp_path
    ):
        train, test = brute_force.load_scaled_iris_points(dataset).split()
        predictions_df = classification.evaluate_forest(
            inputs.load_flowers(spark, dataset), str(tmp_path)
        )
        trees, expected = defaultdict(dict), []
        for node in spark.read.parquet(f"{tmp_path}/model/forest").collect():
            trees[node.tree][node.node_id] = node
        assert len(trees) == 100 and max(map(max, trees.values())) < 32
        for sample_id, label, vector in zip(
            test.ids.tolist(), test.labels, test.vectors, strict=True
        ):
            tree_predictions = [
                nodes[trace_decision_path(nodes, vector)[-1]].prediction
                for nodes in trees.values()
            ]
            votes = [
                (name, tree_predictions.count(name))
                for name in sorted(set(train.labels))
            ]
            expected.append(
                (sample_id, label, brute_force.majority_vote(tree_predictions), votes)
            )
        assert_rows(predictions_df.drop("confidence"), expected)
        assert_rows(classifiers.random_forest_predictions(spark, dataset), expected)

        forest_correct = sum(label == predicted for _, label, predicted, _ in expected)
        baseline_correct = (
            brute_force.predict_with_greedy_tree(train, test.vectors) == test.labels
        ).sum()
        assert forest_correct >= baseline_correct - max(3, 0.03 * len(expected))
        [scores] = read_csv(spark, f"{tmp_path}/scores").collect()
        assert float(scores.accuracy) == pytest.approx(forest_correct / len(expected))

    def test_cross_validation_scores_every_candidate_on_every_fold(
        self, spark, dataset
    ):
        flowers = brute_force.load_scaled_iris_points(dataset)
        folds = np.argsort(flowers.shuffled_order()) % 5
        scores = classifiers.classifier_cross_validation(spark, dataset).toPandas()
        for row in scores.itertuples():
            train, test = flowers[folds != row.fold], flowers[folds == row.fold]
            if row.model == "KNN":
                nearest = brute_force_nearest_neighbours(
                    test.vectors, train.vectors, row.setting
                )
                predicted = [
                    brute_force.majority_vote(train.labels[n]) for n in nearest
                ]
                tolerance = 1e-12
            else:
                predicted = brute_force.predict_with_greedy_tree(
                    train, test.vectors, row.setting
                )
                tolerance = max(0.05, 5 / len(test.ids))
            assert row.test_rows == len(test.ids)
            assert row.accuracy == pytest.approx(
                np.mean(test.labels == predicted), abs=tolerance
            )
        means = scores.groupby(["model", "setting"]).accuracy.transform("mean")
        assert len(scores) == 30 and scores.mean_accuracy.tolist() == pytest.approx(
            means.tolist()
        )
        assert scores[scores.chosen].mean_accuracy.tolist() == pytest.approx(
            [means.max()] * 5
        )

    def test_approximate_neighbors_are_valid_and_close_to_exact(self, spark, dataset):
        train, test = brute_force.embeddings(dataset).labelled().split()
        actual = (
            classifiers.approx_nearest_neighbors(spark, dataset)
            .orderBy("vec_id")
            .collect()
        )
        assert [(row.vec_id, row.label) for row in actual] == list(
            zip(test.ids, test.labels, strict=True)
        )
        distances = np.sqrt(brute_force.squared_distances(test.vectors, train.vectors))
        for row, train_distances in zip(actual, distances, strict=True):
            neighbor_indices = np.searchsorted(train.ids, row.neighbor_ids)
            ranking = list(
                zip(train_distances[neighbor_indices], row.neighbor_ids, strict=True)
            )
            assert ranking == sorted(set(ranking)) and len(ranking) == 5
            assert row.mean_distance == pytest.approx(
                train_distances[neighbor_indices].mean()
            )
            assert row.predicted == brute_force.majority_vote(
                train.labels[neighbor_indices]
            )
        assert (
            sum(row.mean_distance for row in actual)
            <= 1.05 * np.sort(distances)[:, :5].mean(axis=1).sum()
        )


def brute_force_nearest_neighbours(
    queries: np.ndarray, points: np.ndarray, k: int
) -> list[list[int]]:
    distances = brute_force.squared_distances(queries, points).round(12)
    return np.argsort(distances, kind="stable")[:, :k].tolist()


@pytest.mark.parametrize(("width", "k"), [(1, 1), (2, 5), (2, 700), (3, 5), (40, 5)])
def test_spatial_index_matches_brute_force_with_many_ties(width, k):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(6000, width)).round(1)
    queries = rng.normal(0, 2, (300, width)).round(1)
    nearest, _ = SpatialIndex(points).nearest(queries, k, tie_decimals=12)
    assert nearest.tolist() == brute_force_nearest_neighbours(queries, points, k)


@pytest.mark.parametrize(
    ("scale", "shift", "count"),
    [(1, 1, 30_000), (1e-8, 0, 150)],
    ids=["far off", "all tied"],
)
def test_spatial_index_search_uses_bounded_memory(scale, shift, count):
    rng = np.random.default_rng(22)
    points = rng.random((40_000, 4)) * scale
    queries = rng.random((count, 4)) * scale
    queries[:, 0] += shift
    index = SpatialIndex(points)
    tracemalloc.start()
    try:
        nearest, _ = index.nearest(queries, 5, tie_decimals=12)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert nearest[-40:].tolist() == brute_force_nearest_neighbours(
        queries[-40:], points, 5
    )
    assert peak_bytes < 64e6


def test_spatial_index_breaks_ties_by_id_when_outlier_dominates_scale():
    rng = np.random.default_rng(12)
    points = np.vstack([rng.random((3000, 2)) * 1e-6, [1.0, 1.0]])
    nearest, _ = SpatialIndex(points).nearest(points[-200:], 5, tie_decimals=12)
    assert nearest.tolist() == brute_force_nearest_neighbours(points[-200:], points, 5)


@pytest.mark.parametrize(
    "values_in_task", [1 << 22, 300], ids=["whole cells", "cells cut into blocks"]
)
def test_exact_neighbors_across_cells_with_duplicate_points(
    spark, monkeypatch, values_in_task
):
    monkeypatch.setattr(neighbors, "_MAX_VALUES_IN_TASK", values_in_task)
    rng = np.random.default_rng(9)
    train = rng.normal(size=(3000, 2)).round(1)
    queries = rng.normal(0, 2, (600, 2)).round(1)
    train[::3] = queries[::3] = 0.5
    neighbors_df = neighbors.exact_neighbors(
        samples(spark, train).points(), samples(spark, queries).points()
    )
    assert values(
        neighbors.predict_by_majority_vote(neighbors_df).orderBy("id"), "neighbor_ids"
    ) == brute_force_nearest_neighbours(queries, train, 5)


def test_exact_neighbors_bounds_result_size_per_block(spark, monkeypatch):
    original_compare_in_blocks = neighbors.compare_in_blocks

    def checked_compare_in_blocks(probes, targets, compare, *args):
        def compare_with_size_check(queries, block):
            result = compare(queries, block)
            if len(result) > 400:
                raise MemoryError(f"{len(result)} neighbours at once")
            return result

        return original_compare_in_blocks(
            probes, targets, compare_with_size_check, *args
        )

    monkeypatch.setattr(neighbors, "_MAX_FOUND_IN_TASK", 200, raising=False)
    monkeypatch.setattr(neighbors, "_ROWS_PER_LANDMARK", 2, raising=False)
    monkeypatch.setattr(neighbors, "compare_in_blocks", checked_compare_in_blocks)
    train, queries = np.split(np.random.default_rng(23).normal(size=(2600, 2)), [2000])
    neighbors_df = neighbors.exact_neighbors(
        samples(spark, train).points(), samples(spark, queries).points()
    )
    nearest = values(
        neighbors.predict_by_majority_vote(neighbors_df).orderBy("id"), "neighbor_ids"
    )
    assert nearest == brute_force_nearest_neighbours(queries, train, 5)


@pytest.mark.parametrize(
    "squeezed", [4, 1, 0], ids=["all features", "one feature", "none"]
)
def test_outlier_does_not_disable_cell_pruning(spark, monkeypatch, squeezed):
    probe_counts = []
    original_search = neighbors._search

    def spy_search(probes, *args):
        probe_counts.append(probes.count())
        return original_search(probes, *args)

    monkeypatch.setattr(neighbors, "_ROWS_PER_CELL", 100)
    monkeypatch.setattr(neighbors, "_search", spy_search)
    points = np.random.default_rng(18).random((7000, 4)).round(2)
    points[50, :squeezed] = 1e8
    train, queries = np.split(points / points.max(axis=0), [6500])
    neighbors_df = neighbors.exact_neighbors(
        samples(spark, train).points(), samples(spark, queries).points()
    )
    nearest = values(
        neighbors.predict_by_majority_vote(neighbors_df).orderBy("id"), "neighbor_ids"
    )
    assert nearest == brute_force_nearest_neighbours(queries, train, 5)
    assert probe_counts[0] / len(queries) <= (1 if squeezed == 4 else 10), "of 64 cells"


def test_model_selection_prefers_shallowest_tree_on_tie(spark, tmp_path):
    table = samples(spark, [0, 1] * 20, "ab" * 20)
    scores_df = select_classifier(
        table, str(tmp_path), [3, 1], [1], folds=2, data_source="garden"
    )
    expected = [("DecisionTree", 1, fold, 20, 1.0, 1.0, True) for fold in (0, 1)]
    assert_rows(scores_df.where("chosen"), expected)
    assert_rows(
        read_csv(spark, f"{tmp_path}/scores", dict(scores_df.dtypes)), scores_df
    )
    [run] = spark.read.json(f"{tmp_path}/run").collect()
    assert (run.data_source, len(run.candidates), run.chosen) == (
        "garden",
        3,
        ("DecisionTree", 1),
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/model/classes"), [(0, "a"), (1, "b")])


@pytest.mark.parametrize(
    "search", [neighbors.exact_neighbors, neighbors.approximate_neighbors]
)
def test_knn_uses_all_rows_when_fewer_than_k_and_breaks_ties_by_smallest_label(
    spark, search
):
    train = samples(spark, [0, 1, 2, 3], "bbaa").points()
    query = samples(spark, [0]).points()
    [row] = neighbors.predict_by_majority_vote(search(train, query)).collect()
    assert (row.neighbor_ids, row.mean_distance, row.predicted, row.votes) == (
        [0, 1, 2, 3],
        1.5,
        "a",
        2,
    )
    assert search(train.limit(0), query).isEmpty()


@pytest.mark.parametrize(
    ("points", "labels"), [([1, 2, 3], "aaa"), ([7, 7], "ba"), ([1], "a")]
)
def test_tree_without_valid_split_is_single_leaf(spark, points, labels):
    table = samples(spark, points, labels)
    tree = fit_tree(table)
    assert [node.node_id for node in tree.nodes] == [1]
    assert set(values(tree.predict(table.rows), "predicted")) == {"a"}


def test_scores_are_macro_averaged_over_true_and_predicted_classes(spark):
    df = make_df(
        spark, [(0, 0), (0, 0), (0, 1), (1, 1), (1, 2), (None, 1)], y="int", guess="int"
    )
    assert_rows(macro_scores(df, "y", "guess"), [(5, 3, 0.6, 0.5, 7 / 18, 13 / 30)])
