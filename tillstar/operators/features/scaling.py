"""Min-max scaling that is fitted once and can then be applied to any samples."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import create_local_df
from tillstar.functions.numbers import finite_or_null, is_finite
from tillstar.operators.features.samples import Samples
from tillstar.schemas import Schema

SCALING_TABLE: Schema = {"feature": "string", "min": "double", "max": "double"}


@dataclass(frozen=True)
class MinMaxScaling:
    """A fitted scaler with each feature's finite min and max, or None if no value was finite."""

    ranges: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, samples: Samples) -> MinMaxScaling:
        """Fit the scaler to the samples in a single scan."""
        return cls.from_table(feature_ranges(samples))

    @classmethod
    def from_table(cls, ranges_df: DataFrame) -> MinMaxScaling:
        """Load a scaler from (feature, min, max) rows."""
        return cls(
            {name: (min_val, max_val) for name, min_val, max_val in ranges_df.collect()}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted ranges as (feature, min, max) rows."""
        rows = [(feature, *bounds) for feature, bounds in self.ranges.items()]
        return create_local_df(spark, rows, SCALING_TABLE)

    def apply(self, samples: Samples) -> Samples:
        """Map the fitted ranges to [0, 1] without clipping.

        Constant features become 0 (MLlib's scaler gives 0.5). Non-finite values become null.
        """
        scaled_cols = {
            name: _scale_column(name, *self.ranges[name]) for name in samples.features
        }
        return samples.with_rows(samples.rows.withColumns(scaled_cols))


def min_max_scale(samples: Samples) -> Samples:
    """Fit a min-max scaler and apply it to the same samples."""
    return MinMaxScaling.fit(samples).apply(samples)


def feature_ranges(samples: Samples, decimals: int | None = None) -> DataFrame:
    """Return (feature, min, max) over the finite values, rounded if ``decimals`` is given."""
    ranges_df = samples.per_feature(min=F.min, max=F.max)
    if decimals is None:
        return ranges_df
    return ranges_df.withColumns(
        {name: F.round(name, decimals) for name in ("min", "max")}
    )


def _scale_column(name: str, min_val: float | None, max_val: float | None) -> Column:
    if min_val is None:
        return F.lit(None).cast("double")
    if min_val == max_val:
        return F.when(is_finite(name), 0.0)
    return (finite_or_null(name) - min_val) / (max_val - min_val)
