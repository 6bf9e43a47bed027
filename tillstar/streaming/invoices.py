"""Streaming jobs for invoice lines and workbooks.

Each job stores its output tables and checkpoint under its own location.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.core.session import run_concurrently, with_settings
from tillstar.functions.money import sum_to_cents
from tillstar.operators.warehouse.cleaning import (
    clean_lines_with_returns,
    clean_sales_lines,
    coerce_cells,
    filter_dated_lines,
    filter_known_customers,
    rejection_reason,
)
from tillstar.schemas.inputs import INVOICE_LINES
from tillstar.sources.batch_tables import BatchTable, UpsertTable
from tillstar.sources.workbooks import (
    BINARY_FILE,
    WORKBOOK_PATTERN,
    Workbooks,
    binary_files_to_uploads,
    parse_workbooks,
)
from tillstar.streaming import runner

_SALES_LINES_SCHEMA = {**INVOICE_LINES, "total_sales": "double"}
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LineCleaner:
    """Appends valid sales lines to a clean table and quarantines the rest with a reason."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = location
        self._clean = BatchTable(spark, f"{location}/clean", _SALES_LINES_SCHEMA)
        self._quarantine = BatchTable(
            spark, f"{location}/quarantine", {**INVOICE_LINES, "reason": "string"}
        )

    def start(
        self, raw_lines_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume cleaning a stream of typed invoice lines."""
        return runner.start(raw_lines_df, self._write_batch, self._location, interval)

    def clean_lines(self) -> DataFrame:
        """Return the valid lines processed so far, cleaned and with line totals."""
        return self._clean.read()

    def rejected_lines(self) -> DataFrame:
        """Return the unmodified quarantined lines, with the first failed rule as ``reason``."""
        return self._quarantine.read()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.withColumn("reason", rejection_reason()).where(
            "reason IS NOT NULL"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._clean.write(clean_sales_lines(batch_df), batch_id),
            lambda: self._quarantine.write(rejected_df, batch_id),
        )


class DailyCountrySales:
    """Aggregates sales and returns by country and day, with one state entry per group."""

    _SCHEMA = {
        "country": "string",
        "sales_date": "date",
        "lines": "bigint",
        "units_sold": "bigint",
        "units_returned": "bigint",
        "net_sales": "double",
    }

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = location
        self._days = UpsertTable(
            spark, f"{location}/days", self._SCHEMA, ["country", "sales_date"]
        )

    def start(
        self, raw_lines_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume aggregating a stream of typed invoice lines."""
        facts_df = filter_dated_lines(clean_lines_with_returns(raw_lines_df))
        daily_df = facts_df.groupBy(
            "country", F.to_date("invoice_date").alias("sales_date")
        ).agg(
            F.count("*").alias("lines"),
            F.expr("sum(greatest(quantity, 0)) AS units_sold"),
            F.expr("sum(greatest(-quantity, 0)) AS units_returned"),
            sum_to_cents("sales_amount").alias("net_sales"),
        )
        return runner.start(
            daily_df, self._days.write, self._location, interval, "update"
        )

    def days(self) -> DataFrame:
        """Return the current line count, units and net sales per country and day."""
        return self._days.read()


class CustomerTotals:
    """Maintains each known customer's totals, distinct invoice count and most frequent country.

    Each invoice has its own state entry, so a large account's state is spread across partitions
    and a micro-batch touches only the entries for its own lines. State must never expire, so it is
    stored in RocksDB rather than on the JVM heap.
    """

    _SCHEMA = {
        "customer_id": "bigint",
        "country": "string",
        "total_quantity": "bigint",
        "total_sales": "double",
        "invoice_count": "bigint",
        "first_purchase_date": "timestamp_ntz",
        "last_purchase_date": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = location
        self._customers = UpsertTable(
            spark, f"{location}/customers", self._SCHEMA, ["customer_id"]
        )

    def start(
        self, raw_lines_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume aggregating a stream of typed invoice lines."""
        lines_df = filter_known_customers(clean_sales_lines(raw_lines_df))
        # Streaming does not support countDistinct, so count one deduplicated row per invoice.
        invoices_df = lines_df.select("customer_id", "invoice_no")
        deduped_df = invoices_df.mapInArrow(
            _deduplicate_batches, invoices_df.schema
        ).dropDuplicates()
        events_df = lines_df.drop("invoice_no").unionByName(
            deduped_df, allowMissingColumns=True
        )
        customers_df = events_df.groupBy("customer_id").agg(
            F.mode("country", deterministic=True).alias("country"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_sales").alias("total_sales"),
            F.count("invoice_no").alias("invoice_count"),
            F.min("invoice_date").alias("first_purchase_date"),
            F.max("invoice_date").alias("last_purchase_date"),
        )
        with with_settings(raw_lines_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
            upsert_batch = self._customers.write
            return runner.start(
                customers_df, upsert_batch, self._location, interval, "update"
            )

    def customers(self) -> DataFrame:
        """Return the current totals for each customer."""
        return self._customers.read()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, as streaming ``dropDuplicates`` shuffles every duplicate."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


class WorkbookIngest:
    """Watches a folder, appends each workbook's cleaned lines once, and logs every file."""

    _LINES = {
        "workbook_id": "bigint",
        "file_name": "string",
        "sheet_row": "int",
        **{
            name: dtype
            for name, dtype in _SALES_LINES_SCHEMA.items()
            if name != "row_id"
        },
    }
    _LOG = {
        "workbook_id": "bigint",
        "file_name": "string",
        "status": "string",
        "error": "string",
        "raw_lines": "bigint",
        "clean_lines": "bigint",
        "total_sales": "double",
    }

    def __init__(self, spark: SparkSession, folder: str, location: str) -> None:
        self._spark = spark
        self._folder = folder
        self._location = location
        self._lines = BatchTable(spark, f"{location}/lines", self._LINES)
        self._log = BatchTable(spark, f"{location}/files", self._LOG)

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume ingestion. Files must be fully written before being renamed to .xlsx."""
        files_df = runner.watch_folder(
            self._spark,
            self._folder,
            BINARY_FILE,
            files_per_batch,
            "binaryFile",
            pathGlobFilter=WORKBOOK_PATTERN,
        )
        return runner.start(
            binary_files_to_uploads(files_df),
            self._write_batch,
            self._location,
            interval,
        )

    def lines(self) -> DataFrame:
        """Return the cleaned lines ingested so far, with their source file and sheet row."""
        return self._lines.read()

    def files(self) -> DataFrame:
        """Return the ingestion log: each file's status, any error, line counts and total sales."""
        return self._log.read()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_files_df = runner.get_batch_files(
            batch_df.sparkSession, self._location, batch_id
        )
        with runner.cached(parse_workbooks(batch_df).parsed) as parsed_df:
            workbooks = Workbooks(parsed_df, batch_files_df)
            self._lines.write(
                clean_sales_lines(coerce_cells(workbooks.cells())), batch_id
            )
            self._log.write(self._with_totals(workbooks.intake(), batch_id), batch_id)

    def _with_totals(self, status_df: DataFrame, batch_id: int) -> DataFrame:
        lines_by_file = self._lines.read_batches([batch_id]).groupBy("file_name")
        totals_df = lines_by_file.agg(
            F.count("*").alias("clean_lines"), F.sum("total_sales").alias("total_sales")
        )
        log_df = status_df.withColumnRenamed("data_rows", "raw_lines").join(
            totals_df, "file_name", "left"
        )
        return log_df.fillna(0, ["raw_lines", "clean_lines", "total_sales"])
