"""Read and write a star schema stored as one Parquet directory per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import conform_to_schema, create_local_df, union_all
from tillstar.core.session import run_concurrently
from tillstar.errors import MissingInputError, IncompleteLoadError
from tillstar.functions.columns import column
from tillstar.schemas import to_ddl
from tillstar.schemas.stars import Table
from tillstar.sources.files import (
    ensure_safe_to_overwrite,
    exists,
    read_marker,
    write_marker,
)

_STATUS_FILE = "_load_status"
_LOADING, _COMPLETE = "loading", "complete"
_SALTS_PER_MONTH = 4


@dataclass(frozen=True)
class Warehouse:
    """The tables of a star schema, stored under one root location."""

    spark: SparkSession
    location: str
    tables: Sequence[Table]

    @classmethod
    def open(
        cls, spark: SparkSession, candidates: Sequence[str], tables: Sequence[Table]
    ) -> Warehouse:
        """Open the first candidate location that exists, raising if its load is incomplete."""
        location = next((path for path in candidates if exists(spark, path)), None)
        if location is None:
            raise MissingInputError(
                f"No warehouse at any of {list(candidates)}; load one first"
            )
        if read_marker(spark, f"{location}/{_STATUS_FILE}") == _LOADING:
            raise IncompleteLoadError(
                f"The load of {location} is still running or has to be rerun"
            )
        return cls(spark, location, tables)

    def path(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.location}/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return exists(self.spark, self.path(table))

    def require(self, *tables: Table) -> None:
        """Raise ``MissingInputError`` listing any of the tables that do not exist."""
        missing = [table.name for table in tables if not self.has(table)]
        if missing:
            raise MissingInputError(
                f"The warehouse at {self.location} lacks the tables {missing}"
            )

    def read(self, table: Table) -> DataFrame:
        """Read a table. Fact tables include ``month_key``; filter on it for partition pruning."""
        schema = (
            {**table.schema, "month_key": "int"} if table.by_month else table.schema
        )
        return self.spark.read.schema(to_ddl(schema)).parquet(self.path(table))

    def read_star(self) -> dict[str, DataFrame]:
        """Read all tables, keyed by name. Raise ``MissingInputError`` if any is missing."""
        self.require(*self.tables)
        return {table.name: self.read(table) for table in self.tables}

    def read_all_columns(self, table: Table) -> DataFrame:
        """Read a table with the schema inferred from its files, including undeclared columns."""
        return self.spark.read.parquet(self.path(table))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite a table, matching columns by name."""
        ensure_safe_to_overwrite(self.spark, self.path(table))
        self._write(table, rows, "overwrite")

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        self._write(table, rows, "append")

    def recreate(self) -> None:
        """Overwrite every table with an empty one, starting with the fact table."""
        for table in reversed(self.tables):
            self.replace(table, create_local_df(self.spark, [], table.schema))

    def refresh(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Run a full refresh of the star schema from DataFrames keyed by table name.

        The warehouse cannot be opened during the load. Existing tables are truncated first so that
        a partial load never exposes stale facts that reference reassigned dimension keys.
        """
        for table in self.tables:
            ensure_safe_to_overwrite(self.spark, self.path(table))
        write_marker(self.spark, f"{self.location}/{_STATUS_FILE}", _LOADING)
        if any(self.has(table) for table in self.tables):
            self.recreate()
        writes = [
            partial(self.replace, table, table_dfs[table.name]) for table in self.tables
        ]
        run_concurrently(self.spark, *writes)
        write_marker(self.spark, f"{self.location}/{_STATUS_FILE}", _COMPLETE)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each existing table, keyed by name."""
        existing_tables = [table for table in self.tables if self.has(table)]
        counts = {table.name: 0 for table in existing_tables}
        if existing_tables:
            names_df = union_all(
                self.read(table).select(F.lit(table.name).alias("name"))
                for table in existing_tables
            )
            counts.update(names_df.groupBy("name").count().collect())
        return counts

    def sql(
        self, query: str, args: list[Any] | dict[str, Any] | None = None
    ) -> DataFrame:
        """Run Spark SQL on the stored tables, binding ``?`` or ``:name`` markers to ``args``."""
        for table in self.tables:
            if not self.has(table):
                # Drop stale temp views so the missing table cannot resolve to another warehouse.
                for view_name in filter(None, (table.name, table.alias)):
                    self.spark.catalog.dropTempView(view_name)
                continue
            df = self.read(table)
            df.createOrReplaceTempView(table.name)
            if table.alias:
                col_names = [
                    *table.alias_columns,
                    *list(table.schema)[len(table.alias_columns) :],
                ]
                df.drop("month_key").toDF(*col_names).createOrReplaceTempView(
                    table.alias
                )
        return self.spark.sql(query, args)

    def _write(self, table: Table, rows: DataFrame, mode: str) -> None:
        rows = conform_to_schema(rows, table.schema)
        partition_cols = ["month_key"] if table.by_month else []
        if table.by_month:
            rows = _repartition_by_month(rows)
        writer = rows.sortWithinPartitions(*partition_cols, *table.sort_by).write
        for col_name in table.bloom_filters:
            writer = writer.option(f"parquet.bloom.filter.enabled#{col_name}", True)
        writer.parquet(self.path(table), mode=mode, partitionBy=partition_cols)


def _repartition_by_month(facts_df: DataFrame) -> DataFrame:
    """Add ``month_key`` and rebalance by month and salt; AQE splits oversized partitions."""
    salt = F.pmod(column(facts_df.columns[0]), F.lit(_SALTS_PER_MONTH))
    salted_df = facts_df.withColumns(
        {"month_key": F.expr("int(date_key DIV 100)"), "_salt": salt}
    )
    return salted_df.hint("rebalance", "month_key", "_salt").drop("_salt")
