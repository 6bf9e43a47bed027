"""Helpers for building small test DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillstar.core.frames import create_local_df
from tillstar.operators.associations.baskets import Baskets
from tillstar.operators.features.samples import Samples
from tillstar.schemas.inputs import DATASET_TABLES


def make_df(spark: SparkSession, rows: Sequence[Sequence], **schema: str) -> DataFrame:
    return create_local_df(spark, rows, schema)


def make_dataset_table(
    spark: SparkSession, name: str, rows: Sequence[Sequence]
) -> DataFrame:
    return create_local_df(spark, rows, DATASET_TABLES[name])


def samples(
    spark: SparkSession, vectors, labels: Sequence[str] | None = None
) -> Samples:
    """Build samples with zero-based IDs and feature column names that require quoting."""
    vectors = np.array(vectors, dtype=float).reshape(len(vectors), -1)
    feature_schema = {f"size {i}.0 (cm)": "double" for i in range(vectors.shape[1])}
    labels = ["x"] * len(vectors) if labels is None else list(labels)
    rows = [(i, *vector, labels[i]) for i, vector in enumerate(vectors.tolist())]
    return Samples.of(
        create_local_df(
            spark, rows, {"no.": "bigint", **feature_schema, "class": "string"}
        ),
        "no.",
        "class",
    )


def baskets(spark: SparkSession, item_lists: Sequence[Sequence[str]]) -> Baskets:
    baskets_df = make_dataset_table(
        spark,
        "grocery_baskets",
        [(n, list(items)) for n, items in enumerate(item_lists)],
    )
    return Baskets.from_lists(baskets_df, "basket_id", "item_names")


def make_separable_samples(
    spark: SparkSession, per_class: int = 50, seed: int = 0
) -> Samples:
    """Generate synthetic flower samples in three well-separated classes."""
    labels = np.repeat([0, 1, 2], per_class)
    features = np.random.default_rng(seed).normal(
        2.0 * labels[:, None], 0.3, (len(labels), 4)
    )
    rows = [
        (n, *features[n].tolist(), f"kind {label}") for n, label in enumerate(labels)
    ]
    return Samples.of(
        make_dataset_table(spark, "flower_samples", rows), "sample_id", "class_name"
    )


def make_basket_receipts(spark: SparkSession, count: int) -> DataFrame:
    """Generate baskets of three random items; 40% add bread and milk, 25% beer and diapers."""
    random_items = (
        "transform(array(1, 2, 3), n -> concat('item ', pmod(xxhash64(id, n), 20)))"
    )
    bread_and_milk = (
        "IF(pmod(xxhash64(id, 4), 100) < 40, array('bread', 'milk'), array())"
    )
    beer_and_diapers = (
        "IF(pmod(xxhash64(id, 5), 100) < 25, array('beer', 'diapers'), array())"
    )
    items_expr = (
        f"concat({random_items}, {bread_and_milk}, {beer_and_diapers}) AS item_names"
    )
    return spark.range(count).selectExpr("id AS basket_id", items_expr)


def values(rows: DataFrame, column: str) -> list:
    return [row[column] for row in rows.collect()]
