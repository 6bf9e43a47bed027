"""Quartiles and box plot statistics per group, for groups of any size.

Spark's ``percentile`` keeps a group's distinct values in one task's memory. This module computes
value counts first and range-partitions them, so a large group spans many partitions. Only the
partition sizes are combined per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.core.workspace import materialize
from tillstar.functions.columns import column

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Tukey's rule: fences lie this many interquartile ranges beyond the quartiles.
FENCE_FACTOR = 1.5
# Widen the fences by this tolerance so floating-point error does not produce false outliers.
FENCE_TOLERANCE = 1e-9


def exact_quartiles(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute exact quartiles per group using linear interpolation.

    Expects finite values and non-null group keys. Returns (group, n, q1, median, q3).
    """
    quartiles = _quartiles(_partitioned_value_counts(df, group_col, value_col))
    return quartiles.select(F.col("_group").alias(group_col), "n", *QUARTILES)


def box_statistics(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute exact quartiles plus ``whisker_low``, ``whisker_high`` and an ``outliers`` count."""
    counts = _partitioned_value_counts(df, group_col, value_col)
    # Replicate the quartiles per partition so a large group stays distributed in the join.
    quartiles = _quartiles(counts).withColumn("_slice", F.explode("_slices"))
    fence_margin = f"({FENCE_FACTOR}D * (q3 - q1) + {FENCE_TOLERANCE}D)"
    within_fences = f"value BETWEEN q1 - {fence_margin} AND q3 + {fence_margin}"
    return (
        counts.join(quartiles, ["_group", "_slice"])
        .groupBy(F.col("_group").alias(group_col), "n", *QUARTILES)
        .agg(
            F.expr(f"min(value) FILTER (WHERE {within_fences}) AS whisker_low"),
            F.expr(f"max(value) FILTER (WHERE {within_fences}) AS whisker_high"),
            F.expr(f"sum(IF({within_fences}, 0, count)) AS outliers"),
        )
    )


def approximate_quartiles(
    df: DataFrame, group_col: str, measures: Sequence[str], rank_error: float = 5e-4
) -> DataFrame:
    """Compute (group, measure, n, min, q1, median, q3, max) in one pass with mergeable sketches.

    Only the quartiles are approximate, with a rank error of at most ``rank_error * n``.
    """

    def summarize_measure(measure: str) -> Column:
        value = column(measure).cast("double")
        estimates = F.percentile_approx(
            value, list(QUARTILES.values()), round(1 / rank_error)
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("n"),
            F.min(value).alias("min"),
            *[estimates[i].alias(name) for i, name in enumerate(QUARTILES)],
            F.max(value).alias("max"),
        )

    summaries = df.groupBy(column(group_col)).agg(
        F.array(*map(summarize_measure, measures)).alias("_measures")
    )
    return summaries.select(column(group_col), F.inline("_measures"))


def _partitioned_value_counts(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    counts = df.groupBy(
        column(group_col).alias("_group"), column(value_col).alias("value")
    ).count()
    partitioned = counts.repartitionByRange("_group", "value")
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def _quartiles(counts: DataFrame) -> DataFrame:
    partition_sizes = counts.groupBy("_group", "_slice").agg(
        F.sum("count").alias("size")
    )
    offsets = partition_sizes.selectExpr(
        "_group",
        "_slice",
        "sum(size) OVER (PARTITION BY _group) AS n",
        "sum(size) OVER (PARTITION BY _group ORDER BY _slice) - size AS before",
    )
    ranked = counts.join(offsets, ["_group", "_slice"]).selectExpr(
        "*",
        "before + sum(count) OVER (PARTITION BY _group, _slice ORDER BY value) AS through",
    )
    return ranked.groupBy("_group", "n").agg(
        *[
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.expr("sequence(min(_slice), max(_slice)) AS _slices"),
    )


def _quantile(probability: float) -> Column:
    position = f"({probability}D * (n - 1))"
    lower = f"min(IF(through > floor({position}), value, NULL))"
    upper = f"min(IF(through > ceil({position}), value, NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")
