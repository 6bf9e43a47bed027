"""Labelled feature tables. Features and labels are matched by id, never by row position."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import (
    collect_distinct_values,
    require_columns,
    repartition_for_parallelism,
)
from tillstar.core.workspace import materialize
from tillstar.functions.columns import column, quoted
from tillstar.functions.numbers import all_finite, finite_or_null, is_finite

# Models hold per-class state in memory, so the number of classes is capped.
MAX_CLASSES = 10_000


@dataclass(frozen=True)
class Samples:
    """Rows with a unique integer id, numeric features and a label."""

    rows: DataFrame
    id: str
    label: str
    features: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str,
        label_column: str,
        features: Sequence[str] | None = None,
    ) -> Samples:
        """Create samples from a DataFrame; features default to all columns except id and label."""
        if features is None:
            features = [
                name for name in df.columns if name not in (id_column, label_column)
            ]
        require_columns(df, [id_column, label_column, *features])
        dtypes = dict(df.dtypes)
        casts = {
            name: column(name).cast("double")
            for name in features
            if dtypes[name] != "double"
        }
        return cls(
            df.withColumns(casts) if casts else df,
            id_column,
            label_column,
            tuple(features),
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    def with_rows(self, df: DataFrame) -> Samples:
        """Return a copy backed by ``df``, with the same id, label and feature columns."""
        return replace(self, rows=df)

    def materialized(self) -> Samples:
        """Repartition the samples across all cores and materialize them for multi-pass jobs."""
        return self.with_rows(materialize(repartition_for_parallelism(self.rows)))

    def where(self, condition: Column | str) -> Samples:
        """Filter the samples by a condition."""
        return self.with_rows(self.rows.where(condition))

    def measured(self) -> Samples:
        """Return the samples whose features are all finite."""
        return self.where(all_finite(self.features))

    def labelled(self) -> Samples:
        """Return the samples with a non-null label."""
        return self.where(column(self.label).isNotNull())

    def unlabelled(self) -> Samples:
        """Return the samples with a null label."""
        return self.where(column(self.label).isNull())

    def complete(self) -> Samples:
        """Return the samples with a non-null label and finite features."""
        return self.labelled().measured()

    def vector(self) -> Column:
        """Assemble the features into an array column named ``vector``."""
        return F.expr(f"array({', '.join(map(quoted, self.features))}) AS vector")

    def points(self) -> DataFrame:
        """Return the samples as (id, label, vector)."""
        return self.rows.select(
            column(self.id).alias("id"),
            column(self.label).alias("label"),
            self.vector(),
        )

    def values(self) -> DataFrame:
        """Unpivot the features to (label, ``feature``, ``value``), keeping only finite values."""
        unpivoted_df = self.rows.unpivot(
            [column(self.label)],
            [column(name) for name in self.features],
            "feature",
            "value",
        )
        return unpivoted_df.where(is_finite("value"))

    def per_feature(self, **aggregates: Callable[[Column], Column]) -> DataFrame:
        """Aggregate the finite values of each ``feature`` into one row, even if it has none."""
        summaries = []
        for feature in self.features:
            value = finite_or_null(feature)
            fields = [
                aggregate(value).alias(name) for name, aggregate in aggregates.items()
            ]
            summaries.append(F.struct(F.lit(feature).alias("feature"), *fields))
        return self.rows.agg(F.array(*summaries).alias("features")).select(
            F.inline("features")
        )

    def classes(self) -> list[Any]:
        """Collect the distinct labels in ascending order; strings sort by code point."""
        labels_df = self.labelled().rows.select(column(self.label))
        return collect_distinct_values(labels_df, MAX_CLASSES, "classes")


def samples_from_arrays(
    df: DataFrame,
    id_column: str,
    label_column: str,
    array_column: str,
    num_features: int,
) -> Samples:
    """Create samples from an array column, keeping only arrays of length ``num_features``."""
    features = [f"{array_column}_{index}" for index in range(num_features)]
    unpacked_df = df.where(F.size(column(array_column)) == num_features).selectExpr(
        quoted(id_column),
        quoted(label_column),
        *[
            f"double(get({quoted(array_column)}, {index})) AS {quoted(name)}"
            for index, name in enumerate(features)
        ],
    )
    return Samples(unpacked_df, id_column, label_column, tuple(features))
