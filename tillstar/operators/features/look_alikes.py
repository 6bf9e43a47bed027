"""Generate synthetic data that can be shared in place of a private feature table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillstar.core.workspace import materialize
from tillstar.functions.columns import column
from tillstar.functions.randomness import DEFAULT_SEED, standard_normal
from tillstar.operators.features.samples import Samples
from tillstar.operators.relational.lookups import lookup


def generate_synthetic_samples(samples: Samples, seed: int = DEFAULT_SEED) -> Samples:
    """Replace each complete sample's features with draws from per-class normal distributions.

    Every value is computed from the row's id and the seed, so it does not depend on partitioning.
    """
    complete_df = samples.complete().rows
    feature_cols = list(map(column, samples.features))
    class_stats_df = complete_df.groupBy(column(samples.label)).agg(
        F.array(*map(F.avg, feature_cols)).alias("_means"),
        F.array(*map(F.stddev_pop, feature_cols)).alias("_deviations"),
    )
    labels_df = complete_df.select(column(samples.id), column(samples.label))
    draws = [
        (
            F.col("_means")[index]
            + F.col("_deviations")[index] * standard_normal(name, samples.id, seed=seed)
        ).alias(name)
        for index, name in enumerate(samples.features)
    ]
    joined_df = lookup(labels_df, materialize(class_stats_df), [samples.label])
    return samples.with_rows(
        joined_df.select(column(samples.id), *draws, column(samples.label))
    )
