"""Label decoding and one-hot encoding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import column
from tillstar.operators.features.samples import Samples
from tillstar.operators.relational.lookups import lookup

INDICATOR_PREFIX = "class_"


def decode_labels(df: DataFrame, lookup_df: DataFrame, code_col: str) -> DataFrame:
    """Left join a label lookup table on ``code_col``; null or unmatched codes get nulls."""
    return lookup(df, lookup_df, [code_col], "left")


def attach_labels(features: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """Left join labels to features on ``id_col``, keeping every feature row."""
    return features.join(labels, id_col, "left")


def one_hot(samples: Samples, categories: Sequence[Any]) -> DataFrame:
    """Return each labelled sample's id and a 0.0/1.0 ``class_<name>`` column per category.

    Spark cannot write columns whose names differ only in case, so those get a ``#<position>``
    suffix.
    """
    names = [f"{INDICATOR_PREFIX}{category}" for category in categories]
    name_counts = Counter(name.lower() for name in names)
    indicators = []
    for position, (category, name) in enumerate(zip(categories, names, strict=True)):
        unique_name = name if name_counts[name.lower()] == 1 else f"{name}#{position}"
        indicators.append(
            (column(samples.label) == category).cast("double").alias(unique_name)
        )
    return samples.labelled().rows.select(column(samples.id), *indicators)


def one_hot_long(samples: Samples, categories: Sequence[Any]) -> DataFrame:
    """Return the ``one_hot`` encoding in long format: (id, column_name, position, indicator)."""
    label_type = samples.rows.schema[samples.label].dataType.simpleString()
    categories_array = F.lit(list(categories)).cast(f"array<{label_type}>")
    exploded = samples.labelled().rows.select(
        column(samples.id),
        column(samples.label),
        F.posexplode(categories_array).alias("position", "_category"),
    )
    return exploded.select(
        column(samples.id),
        F.concat(F.lit(INDICATOR_PREFIX), "_category").alias("column_name"),
        "position",
        (column(samples.label) == F.col("_category")).cast("double").alias("indicator"),
    )
