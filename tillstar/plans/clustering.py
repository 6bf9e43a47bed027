"""Run k-means on labelled samples for several k and evaluate the clusters against the labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import create_local_df, union_all
from tillstar.core.session import run_concurrently
from tillstar.core.workspace import materialize
from tillstar.functions.columns import column
from tillstar.functions.randomness import DEFAULT_SEED
from tillstar.operators.features.samples import Samples
from tillstar.operators.features.scaling import min_max_scale
from tillstar.operators.models.centers import Clustering
from tillstar.operators.models.cluster_scores import adjusted_rand_index
from tillstar.operators.models.kmeans import fit_kmeans
from tillstar.operators.models.pca import fit_pca
from tillstar.operators.models.silhouette_bounds import mean_silhouettes
from tillstar.sources.exports import write_csv, write_parquet, write_run_metadata

PRIMARY_K = 3
SWEEP_KS = (2, 3, 4)
ELBOW_KS = tuple(range(2, 9))
_SCORES_SCHEMA = {
    "k": "int",
    "inertia": "double",
    "ari": "double",
    "silhouette": "double",
}


def cluster_samples(
    samples: Samples,
    folder: str,
    ks: Sequence[int] = SWEEP_KS,
    seed: int = DEFAULT_SEED,
    primary_k: int = PRIMARY_K,
    scatter_features: tuple[str, str] | None = None,
    data_source: str | None = None,
) -> DataFrame:
    """Scale the complete samples, fit and score each k, and write the results to ``folder``.

    Returns one row per k and cluster, with its size and centre and the scores for that k. The
    scatter table for the primary k uses ``scatter_features``, defaulting to the last two features.
    """
    spark, scaled = samples.spark, min_max_scale(samples.complete())
    models, scaled = run_concurrently(
        spark,
        partial(fit_kmeans, scaled, sorted({*ks, *ELBOW_KS, primary_k}), seed),
        scaled.materialized,
    )
    primary_model = models[primary_k]
    clustered = primary_model.assign(scaled.rows)
    x, y = scatter_features or (scaled.features * 2)[-2:]
    elbow = elbow_table(spark, {k: models[k] for k in ELBOW_KS}).drop("centers")
    scores, *_ = run_concurrently(
        spark,
        lambda: score_clusterings(
            scaled, {k: models[k] for k in sorted({*ks, primary_k})}
        ),
        lambda: write_csv(primary_model.to_table(spark), f"{folder}/centers"),
        lambda: write_csv(elbow, f"{folder}/elbow"),
        lambda: write_parquet(
            scatter_points(scaled, primary_model, x, y), f"{folder}/scatter"
        ),
        lambda: write_parquet(
            fit_pca(scaled).project(clustered), f"{folder}/principal_components"
        ),
    )
    run_concurrently(
        spark,
        lambda: write_csv(scores, f"{folder}/scores"),
        lambda: write_run_metadata(
            _build_run_record(scores, primary_k), folder, data_source
        ),
    )
    centers = union_all(
        models[k].to_table(spark).drop("inertia").withColumn("k", F.lit(k)) for k in ks
    )
    return centers.join(scores, "k")


def score_clusterings(scaled: Samples, models: Mapping[int, Clustering]) -> DataFrame:
    """Return (k, inertia, ari, silhouette) for each clustering. Expects materialized samples.

    All scores use every sample, and the silhouette is within 0.01 of the exact value.
    """
    cluster_cols = {k: f"cluster_of_{k}" for k in models}
    df = scaled.rows
    for k, model in models.items():
        df = (
            model.assign(df)
            .drop("squared_distance")
            .withColumnRenamed("cluster", cluster_cols[k])
        )

    def compute_ari_scores() -> list[float]:
        contingency = materialize(
            df.groupBy(column(scaled.label).alias("of"), *cluster_cols.values()).count()
        )
        ari_actions = [
            adjusted_rand_index(contingency, "of", name, "count").first
            for name in cluster_cols.values()
        ]
        return [row.ari for row in run_concurrently(scaled.spark, *ari_actions)]

    compute_silhouettes = partial(
        mean_silhouettes, scaled.with_rows(df), list(cluster_cols.values())
    )
    inertias = [model.inertia for model in models.values()]
    scores = zip(
        models,
        inertias,
        *run_concurrently(scaled.spark, compute_ari_scores, compute_silhouettes),
        strict=True,
    )
    return create_local_df(scaled.spark, scores, _SCORES_SCHEMA)


def elbow_table(spark: SparkSession, models: Mapping[int, Clustering]) -> DataFrame:
    """Return (k, inertia, centers) for each clustering. Does not select k automatically."""
    rows = [(k, model.inertia, model.centers.tolist()) for k, model in models.items()]
    return create_local_df(
        spark,
        rows,
        {"k": "int", "inertia": "double", "centers": "array<array<double>>"},
    )


def scatter_points(scaled: Samples, model: Clustering, x: str, y: str) -> DataFrame:
    """Return (kind, id, cluster, x, y) points for samples and centres; centres have a null id."""
    plot_cols = ["cluster", column(x).alias("x"), column(y).alias("y")]
    points = model.assign(scaled.rows).select(
        F.lit("sample").alias("kind"), column(scaled.id), *plot_cols
    )
    centers = model.to_table(scaled.spark).select(
        F.lit("center").alias("kind"), *plot_cols
    )
    return points.unionByName(centers, allowMissingColumns=True)


def _build_run_record(scores: DataFrame, primary_k: int) -> DataFrame:
    return scores.selectExpr(
        f"{primary_k} AS k_primary",
        f"max(ari) FILTER (WHERE k = {primary_k}) AS ari",
        f"max(silhouette) FILTER (WHERE k = {primary_k}) AS silhouette",
        "sort_array(collect_list(struct(*))) AS experiment_results",
    )
