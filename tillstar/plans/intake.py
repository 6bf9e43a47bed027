"""Ingest feature and basket tables, adding the row ids that the mining jobs require."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillstar.core.frames import create_local_df
from tillstar.core.session import run_concurrently
from tillstar.operators.features.profiling import summary_statistics
from tillstar.operators.features.samples import Samples
from tillstar.operators.relational.numbering import number_in_file_order
from tillstar.sources.exports import write_csv, write_json, write_parquet

ROW_NUMBER = "row_no"
_RUN_METADATA_SCHEMA = {
    "table_name": "string",
    "data_source": "string",
    "row_count": "bigint",
}


@dataclass(frozen=True)
class RawTable:
    """A scan of a source table without ids. For feature tables, ``label`` is the label column."""

    name: str
    scan: DataFrame
    data_source: str
    label: str | None = None


def ingest_tables(tables: Sequence[RawTable], folder: str) -> dict[str, DataFrame]:
    """Write each table with a 1-based ``row_no`` in file order, and return the tables by name.

    No row is changed, merged or dropped. A feature table also gets ``<name>_summary`` with the
    statistics of its unscaled features, and ``run`` records every table's source and row count.
    """
    spark = tables[0].scan.sparkSession
    numbered_dfs = run_concurrently(
        spark, *[partial(_ingest_table, table, folder) for table in tables]
    )
    ingested = {table.name: df for table, df in zip(tables, numbered_dfs, strict=True)}
    run_metadata = [
        (table.name, table.data_source, ingested[table.name].count())
        for table in tables
    ]
    write_json(
        create_local_df(spark, run_metadata, _RUN_METADATA_SCHEMA), f"{folder}/run"
    )
    return ingested


def _ingest_table(table: RawTable, folder: str) -> DataFrame:
    if ROW_NUMBER in table.scan.columns:
        raise ValueError(f"{table.data_source} already has a column {ROW_NUMBER}")
    df = write_parquet(
        number_in_file_order(table.scan, ROW_NUMBER), f"{folder}/{table.name}"
    )
    if table.label is not None:
        summary = summary_statistics(Samples.of(df, ROW_NUMBER, table.label))
        write_csv(summary, f"{folder}/{table.name}_summary")
    return df
