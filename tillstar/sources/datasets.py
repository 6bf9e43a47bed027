"""Helpers for dataset directories, which store each input table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import to_ddl
from tillstar.schemas.inputs import DATASET_TABLES


def dataset_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a dataset directory."""
    return f"{data_dir}/{table}.parquet"


def read_dataset_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using the schema declared in ``DATASET_TABLES``."""
    return spark.read.schema(to_ddl(DATASET_TABLES[table])).parquet(
        dataset_path(data_dir, table)
    )
