from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.comparison import assert_rows
from tests.frames import samples, make_separable_samples, values
from tillstar.core.arrays import nearest_center
from tillstar.operators.models import kmeans, silhouette_bounds
from tillstar.operators.models.pca import fit_pca
from tillstar.plans.clustering import cluster_samples
from tillstar.sources.exports import read_csv


def assert_good_clustering(
    vectors: np.ndarray, centers: np.ndarray, inertia: float
) -> np.ndarray:
    """Assert that centers are sorted, converged and near-optimal; return cluster assignments."""
    distances = brute_force.squared_distances(centers, vectors)
    assignments = distances.argmin(axis=0)
    assert centers.tolist() == sorted(centers.tolist())
    for cluster_id, center in enumerate(centers):
        assert (
            np.linalg.norm(vectors[assignments == cluster_id].mean(axis=0) - center)
            <= 0.005
        )
    assert inertia == pytest.approx(distances.min(axis=0).sum())
    assert inertia <= 1.1 * brute_force.best_inertia(vectors, len(centers))
    return assignments


def test_kmeans_does_not_depend_on_partitioning(spark, monkeypatch):
    table = samples(spark, np.random.default_rng(5).normal(size=(3000, 3)))
    original_fit = kmeans.fit_kmeans(table, [4])[4]
    monkeypatch.setattr("tillstar.operators.models.centers._MAX_COLLECTED_SUMS", 0)
    repartitioned_fit = kmeans.fit_kmeans(
        table.with_rows(table.rows.repartition(3)), [4]
    )[4]
    np.testing.assert_allclose(original_fit.centers, repartitioned_fit.centers)


@pytest.mark.parametrize("far_off", [1.0, 1e9])
def test_nearest_center_is_exact_and_breaks_ties_by_lowest_index(far_off):
    grid = np.random.default_rng(15).integers(0, 9, (5000, 3)) / 8
    centers = np.vstack([grid[:40], grid[:5], [far_off] * 3])
    distances = brute_force.squared_distances(grid, centers)
    assignments, min_distances = nearest_center(grid, centers)
    assert assignments.tolist() == distances.argmin(axis=1).tolist()
    assert min_distances.tolist() == distances.min(axis=1).tolist()


def test_kmeans_finds_singleton_cluster_and_caps_k_at_distinct_point_count(spark):
    fits = kmeans.fit_kmeans(
        samples(spark, [0.1] * 4000 + [0.7] * 4000 + [0.1001]), [3, 5]
    )
    assert fits[3].sizes.tolist() == fits[5].sizes.tolist() == [4000, 1, 4000]


def test_kmeans_isolates_outliers_of_different_magnitudes(spark):
    inliers = np.random.default_rng(13).normal(size=(20_000, 2))
    table = samples(spark, np.vstack([inliers, [1e7, 0], [0, 500], [0, -500]]))
    assert sorted(kmeans.fit_kmeans(table, [4])[4].sizes) == [1, 1, 1, 20_000]


def test_refinement_keeps_empty_cluster_and_breaks_ties_by_lowest_index(spark):
    initial_centers = np.array([[0.0], [2.0], [50.0]])
    refined = kmeans.refine_until_stable(
        samples(spark, [0, 1, 2]), initial_centers, max_iterations=1
    )
    assert_rows(
        refined.to_table(spark), [(0, 2, 0.5, 0.5), (1, 1, 2.0, 0.0), (2, 0, 50.0, 0.0)]
    )


@pytest.mark.parametrize(
    ("width", "far_off", "tolerance", "cell_values"),
    [
        (2, 0, 1e-4, 1 << 21),
        (4, 1e6, 0.01, 1 << 21),
        (1, 0, 0.01, 1 << 21),
        (12, 0, 0.01, 500),
    ],
    ids=["refined", "far-off reading", "one feature", "too many cells"],
)
def test_bounded_silhouette_is_within_tolerance(
    spark, monkeypatch, width, far_off, tolerance, cell_values
):
    monkeypatch.setattr(silhouette_bounds, "_MAX_CELL_VALUES", cell_values)
    labels = np.append(np.arange(1500) % 2, 2)
    vectors = (
        np.random.default_rng(17).standard_t(3, (len(labels), width))
        + 2 * labels[:, None]
    )
    vectors[0] += far_off
    table = samples(spark, vectors, labels.astype(str).tolist())
    clustered_df = table.rows.selectExpr("*", "int(class) AS three", "0 AS one")
    actual = silhouette_bounds.mean_silhouettes(
        table.with_rows(clustered_df), ["three", "one"], tolerance
    )
    expected = brute_force.silhouette_scores(vectors, labels).mean()
    assert actual == [pytest.approx(expected, abs=tolerance), None]


def test_pca_centers_data_and_handles_zero_variance(spark):
    varying = samples(spark, [[0, 7], [1, 7], [4, 7], [6, 7]])
    constant = samples(spark, [[0.1, 7]] * 9)
    assert values(fit_pca(varying).project(varying.rows), "pc1") == pytest.approx(
        [-2.75, -1.75, 1.25, 3.25]
    )
    assert fit_pca(constant).project(constant.rows).first()[-3:] == (0.0, 0.0, None)


def test_clustering_job_recovers_separable_classes_and_writes_outputs(spark, tmp_path):
    cluster_samples(
        make_separable_samples(spark), str(tmp_path), ks=[2, 3], data_source="garden"
    )
    [run] = spark.read.json(f"{tmp_path}/run").collect()
    assert (run.k_primary, [result.k for result in run.experiment_results]) == (
        3,
        [2, 3],
    )
    assert run.ari > 0.9 and run.data_source == "garden"
    assert read_csv(spark, f"{tmp_path}/scores").count() == 2
    assert sorted(values(read_csv(spark, f"{tmp_path}/elbow"), "k")) == list("2345678")
    assert read_csv(spark, f"{tmp_path}/centers").count() == 3
    assert spark.read.parquet(f"{tmp_path}/scatter").count() == 153
    assert (
        spark.read.parquet(f"{tmp_path}/principal_components")
        .where("explained > 0.8")
        .count()
        == 150
    )
