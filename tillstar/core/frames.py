"""DataFrame helpers for enforcing schemas and moving small results to and from the driver."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.core.session import get_total_cores
from tillstar.errors import MissingColumnsError, TooManyValuesError
from tillstar.functions.columns import column, quoted
from tillstar.functions.text import WHITE_SPACE
from tillstar.schemas import Schema, to_ddl


def normalise_column_names(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Strip whitespace from the column names, then rename those listed in ``renames``."""
    names = [name.strip(WHITE_SPACE) for name in df.columns]
    return df.toDF(*[(renames or {}).get(name, name) for name in names])


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from the DataFrame."""
    actual_cols = df.columns
    missing = [name for name in required_cols if name not in actual_cols]
    if missing:
        raise MissingColumnsError(
            f"Required columns {missing} are missing; found {actual_cols}"
        )


def conform_to_schema(
    df: DataFrame, schema: Schema, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Select columns by name, then order and cast them to match the schema.

    Missing columns are filled with literals from ``defaults``; a default of None produces nulls.
    """
    missing = (defaults or {}).keys() - df.columns
    if missing:
        df = df.withColumns({name: F.lit(defaults[name]) for name in missing})
    require_columns(df, schema)
    return df.selectExpr(
        *[
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        ]
    )


def with_columns_evaluated_once(
    df: DataFrame, exprs: Mapping[str, Column]
) -> DataFrame:
    """Replace columns with expensive expressions, evaluating each only once per row.

    With ``withColumns``, Spark would inline an expression into each downstream filter that uses it.
    """
    if not exprs:
        return df
    passthrough_cols = [column(name) for name in df.columns if name not in exprs]
    values = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select(*passthrough_cols, F.inline(F.array(values))).select(
        *map(column, df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for compute-heavy scans with few input splits."""
    cores = get_total_cores(df.sparkSession)
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame with size statistics from a few local rows, such as model parameters."""
    struct = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_counts_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Create a single-row DataFrame with one column per count."""
    return create_local_df(
        spark, [list(counts.values())], dict.fromkeys(counts, "bigint")
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooManyValuesError`` if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyValuesError(f"There are more than {limit} {description}")
    return rows


def collect_distinct_values(df: DataFrame, limit: int, description: str) -> list[Any]:
    """Collect the sorted distinct values of a single non-null column; raise if over ``limit``."""
    return sorted(
        value for (value,) in collect_at_most(df.distinct(), limit, description)
    )
