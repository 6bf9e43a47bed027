"""Brute-force reference implementations for validating the distributed mining algorithms."""

from __future__ import annotations

import hashlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq


@dataclass
class Points:
    ids: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def __getitem__(self, rows) -> Points:
        return Points(self.ids[rows], self.vectors[rows], self.labels[rows])

    def labelled(self) -> Points:
        return self[np.not_equal(self.labels, None)]

    def scaled_like(self, reference: Points) -> Points:
        mins = reference.vectors.min(axis=0)
        ranges = np.ptp(reference.vectors, axis=0)
        return Points(self.ids, (self.vectors - mins) / ranges, self.labels)

    def shuffled_order(self) -> np.ndarray:
        return np.argsort(
            [hashlib.md5(f"42:{n}".encode()).hexdigest() for n in self.ids]
        )

    def split(self) -> tuple[Points, Points]:
        order = self.shuffled_order()
        train_size = len(order) * 4 // 5
        return self[np.sort(order[:train_size])], self[np.sort(order[train_size:])]


def _to_finite_points(rows: list[tuple], num_features: int) -> Points:
    valid_rows = [
        (row_id, vector, label)
        for row_id, vector, label in sorted(rows)
        if len(vector or []) == num_features
        and np.isfinite(np.array(vector, dtype=float)).all()
    ]
    ids, vectors, labels = zip(*valid_rows, strict=True)
    return Points(np.array(ids), np.array(vectors), np.array(labels, dtype=object))


def load_iris_points(data_dir: str) -> Points:
    """Load the Iris samples with finite features, sorted by ascending ID."""
    rows = [
        list(row.values())
        for row in pq.read_table(f"{data_dir}/flower_samples.parquet").to_pylist()
    ]
    return _to_finite_points([(row[0], row[1:5], row[5]) for row in rows], 4)


def load_scaled_iris_points(data_dir: str) -> Points:
    labelled = load_iris_points(data_dir).labelled()
    return labelled.scaled_like(labelled)


def embeddings(data_dir: str) -> Points:
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    return _to_finite_points([tuple(row.values()) for row in rows], 64)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.square(right - vector).sum(axis=1) for vector in left])


def run_lloyd_kmeans(
    vectors: np.ndarray, centers: np.ndarray, max_iter: int = 300
) -> tuple[np.ndarray, ...]:
    """Return cluster centers and assignments at convergence or after ``max_iter`` iterations."""
    prev_assignments = None
    for _ in range(max_iter):
        assignments = squared_distances(centers, vectors).argmin(axis=0)
        centers = np.array(
            [
                (
                    vectors[assignments == cluster].mean(axis=0)
                    if cluster in assignments
                    else center
                )
                for cluster, center in enumerate(centers)
            ]
        )
        if np.array_equal(assignments, prev_assignments):
            break
        prev_assignments = assignments
    return centers, assignments


def best_inertia(vectors: np.ndarray, k: int) -> float:
    """Return the lowest k-means inertia over 20 random initializations."""
    rng = np.random.default_rng(0)
    distinct = np.unique(vectors, axis=0)
    fits = [
        run_lloyd_kmeans(vectors, rng.choice(distinct, k, replace=False))
        for _ in range(20)
    ]
    return min(
        np.square(vectors - centers[assignments]).sum() for centers, assignments in fits
    )


def silhouette_scores(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    masks = {label: labels == label for label in set(labels)}
    scores = []
    for distances, label in zip(
        np.sqrt(squared_distances(vectors, vectors)), labels, strict=True
    ):
        num_other_members = masks[label].sum() - 1
        a = distances[masks[label]].sum() / max(num_other_members, 1)
        b = min(
            distances[mask].mean() for other, mask in masks.items() if other != label
        )
        scores.append((b - a) / max(a, b) if num_other_members and max(a, b) else 0.0)
    return np.array(scores)


def adjusted_rand_index(contingency: Counter) -> float:
    """Compute the ARI from (class, cluster) counts, using exact integer intermediates."""
    marginals = Counter(), Counter()
    for cell, count in contingency.items():
        for marginal, group in zip(marginals, cell, strict=True):
            marginal[group] += count
    i, a, b = (
        sum(n * (n - 1) // 2 for n in counts.values())
        for counts in (contingency, *marginals)
    )
    num_pairs = contingency.total() * (contingency.total() - 1) // 2
    return 2 * (i * num_pairs - a * b) / ((a + b) * num_pairs - 2 * a * b)


def majority_vote(labels) -> object:
    counts = Counter(labels)
    return min(counts, key=lambda label: (-counts[label], label))


def predict_with_greedy_tree(
    train: Points, vectors: np.ndarray, depth: int = 4
) -> np.ndarray:
    """Predict labels with a Gini decision tree that evaluates every split threshold."""
    one_hot = train.labels[:, None] == np.array(sorted(set(train.labels)), dtype=object)
    splits = []
    for feature, values in enumerate(
        train.vectors.T if depth and one_hot.shape[1] > 1 else []
    ):
        distinct = np.unique(values)
        for threshold in (distinct[:-1] + distinct[1:]) / 2:
            children = one_hot[values <= threshold], one_hot[values > threshold]
            purity = sum(
                np.square(child.sum(axis=0)).sum() / len(child) for child in children
            )
            splits.append((-round(purity, 9), feature, threshold))
    predictions = np.full(len(vectors), majority_vote(train.labels), dtype=object)
    if splits:
        _, feature, threshold = min(splits)
        for compare in (np.less_equal, np.greater):
            mask = compare(vectors[:, feature], threshold)
            train_mask = compare(train.vectors[:, feature], threshold)
            predictions[mask] = predict_with_greedy_tree(
                train[train_mask], vectors[mask], depth - 1
            )
    return predictions
