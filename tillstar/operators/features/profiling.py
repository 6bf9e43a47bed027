"""Profile tables and features, returning summary statistics and chart data as DataFrames."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import create_local_df
from tillstar.functions.columns import ColumnOrName, column, quoted
from tillstar.functions.numbers import all_finite
from tillstar.operators.features.samples import Samples
from tillstar.operators.relational.quantiles import (
    QUARTILES,
    box_statistics,
    exact_quartiles,
)
from tillstar.operators.warehouse.cleaning import ANONYMOUS_CUSTOMER_ID

SUMMARY_COLUMNS = ("feature", "n", "mean", "std", "min", *QUARTILES, "max")
BOX_COLUMNS = ("feature", *QUARTILES, "whisker_low", "whisker_high", "outliers")
HISTOGRAM_BINS = 20
# Keeps a value that is on a bin's lower edge in that bin despite floating-point error.
_EDGE_TOLERANCE = 1e-9
# Distinct counts are exact up to 2**13 and have a standard error of about 1.1% above that.
_SKETCH_BITS = 13


def missing_counts(df: DataFrame) -> DataFrame:
    """Count null and NaN values per column as (column_name, missing, total_rows, complete_rows)."""
    predicates = {
        quoted(name): f"{quoted(name)} IS NULL"
        + (f" OR isnan({quoted(name)})" if dtype in ("float", "double") else "")
        for name, dtype in df.dtypes
    }
    counts_df = df.selectExpr(
        "count(*) AS total_rows",
        f"count_if(NOT ({' OR '.join(predicates.values())})) AS complete_rows",
        *[f"count_if({predicate}) AS {name}" for name, predicate in predicates.items()],
    )
    unpivoted_df = counts_df.unpivot(
        ["total_rows", "complete_rows"], list(predicates), "column_name", "missing"
    )
    return unpivoted_df.select("column_name", "missing", "total_rows", "complete_rows")


def class_distribution(samples: Samples) -> DataFrame:
    """Return the number of ``samples`` in each class."""
    grouped = samples.labelled().rows.groupBy(column(samples.label))
    return grouped.agg(F.count("*").alias("samples"))


def summary_statistics(samples: Samples) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per feature."""
    quartiles_df = exact_quartiles(samples.values(), "feature", "value").drop("n")
    return (
        _moments(samples).join(quartiles_df, "feature", "left").select(*SUMMARY_COLUMNS)
    )


def feature_box_statistics(samples: Samples) -> DataFrame:
    """Return each feature's quartiles, whiskers and outlier count using the 1.5 IQR rule."""
    return box_statistics(samples.values(), "feature", "value").drop("n")


def feature_profile(samples: Samples) -> DataFrame:
    """Return summary and box plot statistics per feature, computing the quartiles only once."""
    return _moments(samples).join(feature_box_statistics(samples), "feature", "left")


def correlation_matrix(samples: Samples) -> DataFrame:
    """Return the Pearson correlation of every ordered pair as (feature_x, feature_y, n, r).

    Uses the rows where both values are finite. ``r`` is null if a feature is constant over them.
    """
    pairs = list(combinations_with_replacement(samples.features, 2))
    pair_structs = ", ".join(
        f"named_struct('pair', {index}, 'x', {quoted(x)}, 'y', {quoted(y)})"
        for index, (x, y) in enumerate(pairs)
    )
    values_df = samples.rows.selectExpr(f"inline(array({pair_structs}))").where(
        all_finite("xy")
    )
    stats_df = values_df.groupBy("pair").agg(
        F.count("*").alias("n"),
        F.expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
        F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS ratio"),
    )
    rows = {
        (index, *names)
        for index, pair in enumerate(pairs)
        for names in (pair, pair[::-1])
    }
    pairs_df = create_local_df(
        samples.spark,
        sorted(rows),
        {"pair": "int", "feature_x": "string", "feature_y": "string"},
    )
    return pairs_df.join(stats_df, "pair", "left").selectExpr(
        "feature_x",
        "feature_y",
        "coalesce(n, 0) AS n",
        "IF(varies, IF(feature_x = feature_y OR abs(ratio) > 1, signum(ratio), ratio), NULL) AS r",
    )


def class_histograms(scaled_samples: Samples, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return (feature, label, bin, samples) for each non-empty, equal-width bin of [0, 1]."""
    grouped = scaled_samples.values().groupBy(
        "feature", column(scaled_samples.label), _bin_index("value", bins).alias("bin")
    )
    return grouped.agg(F.count("*").alias("samples"))


def pair_density(scaled_samples: Samples, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return pairwise 2D histograms as (feature_x, feature_y, label, bin_x, bin_y, samples)."""
    binned_df = scaled_samples.measured().rows.select(
        column(scaled_samples.label),
        F.array(*[_bin_index(name, bins) for name in scaled_samples.features]).alias(
            "_bins"
        ),
    )
    counts_df = (
        binned_df.select("*", F.posexplode("_bins").alias("_x", "bin_x"))
        .select("*", F.posexplode("_bins").alias("_y", "bin_y"))
        .where("_x < _y")
        .groupBy("_x", "_y", column(scaled_samples.label), "bin_x", "bin_y")
        .agg(F.count("*").alias("samples"))
    )
    names = F.lit(list(scaled_samples.features))
    return counts_df.select(
        names[F.col("_x")].alias("feature_x"),
        names[F.col("_y")].alias("feature_y"),
        "*",
    ).drop("_x", "_y")


def approximate_product_reach(sales_lines_df: DataFrame) -> DataFrame:
    """Count ``lines`` and estimate distinct ``invoices`` and ``customers`` per stock code.

    Theta sketches stay small for low-volume products, and unlike HyperLogLog their estimate depends
    only on the set of values and not on the order in which they arrive.
    """

    def estimate_distinct(value: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(value, _SKETCH_BITS))

    return sales_lines_df.groupBy("stock_code").agg(
        F.count("*").alias("lines"),
        # Hash first because sketches ignore the empty string, which is a valid invoice number.
        estimate_distinct(F.xxhash64("invoice_no")).alias("invoices"),
        estimate_distinct(F.nullif("customer_id", F.lit(ANONYMOUS_CUSTOMER_ID))).alias(
            "customers"
        ),
    )


def _moments(samples: Samples) -> DataFrame:
    return samples.per_feature(
        n=F.count, mean=F.avg, std=F.stddev_samp, min=F.min, max=F.max
    )


def _bin_index(value: ColumnOrName, bins: int) -> Column:
    return F.least(
        F.floor(column(value) * bins + _EDGE_TOLERANCE), F.lit(bins - 1)
    ).cast("int")
