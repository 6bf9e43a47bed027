"""Incrementally load batches of invoice lines into a fact table and its monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import create_local_df
from tillstar.functions.money import EXACT_AMOUNT, exact_sum, round_to_cents
from tillstar.operators.warehouse.cleaning import (
    clean_lines_with_returns,
    filter_dated_lines,
)
from tillstar.operators.warehouse.olap import with_periods
from tillstar.schemas.inputs import INVOICE_LINES
from tillstar.sources.batch_tables import BatchTable, UpsertTable

_FACTS_SCHEMA = {
    **{
        name: data_type
        for name, data_type in INVOICE_LINES.items()
        if name != "description"
    },
    "is_return": "int",
    "sales_amount": "double",
}
_MONTH_COLUMNS = ["year", "month"]
_TOTALS_SCHEMA = {
    "year": "int",
    "month": "int",
    "lines": "bigint",
    "return_lines": "bigint",
    "net_sales": EXACT_AMOUNT,
}
_LEDGER_SCHEMA = {"first_row": "bigint", "last_row": "bigint"}


class IncrementalLoad:
    """Incremental loader for a fact table and monthly totals, equivalent to a single full load.

    A batch contains all lines in a ``row_id`` range. It is committed by its ledger entry, which is
    written last. Until then readers cannot see its rows, and the next batch overwrites its folders.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._facts = BatchTable(spark, f"{location}/facts", _FACTS_SCHEMA)
        self._totals = UpsertTable(
            spark, f"{location}/monthly_totals", _TOTALS_SCHEMA, _MONTH_COLUMNS
        )
        self._ledger = BatchTable(spark, f"{location}/ledger", _LEDGER_SCHEMA)

    def load(self, raw_lines: DataFrame, first_row: int, last_row: int) -> bool:
        """Load the lines from ``first_row`` to ``last_row``, skipping already committed ranges.

        Returns whether any of the range was new.
        """
        pending = self._pending_ranges(first_row, last_row)
        if not pending:
            return False
        batch_id = self._last_batch() + 1
        is_new = " OR ".join(
            f"row_id BETWEEN {first} AND {last}" for first, last in pending
        )
        self._facts.write(
            filter_dated_lines(clean_lines_with_returns(raw_lines.where(is_new))),
            batch_id,
        )
        self._totals.write(self._months_after(batch_id), batch_id)
        self._ledger.write(
            create_local_df(self._spark, [(first_row, last_row)], _LEDGER_SCHEMA),
            batch_id,
        )
        return True

    def load_in_batches(self, raw_lines: DataFrame, num_batches: int) -> None:
        """Backfill in equal-width ``row_id`` ranges. Call again to resume after an interruption."""
        [(first, last)] = raw_lines.agg(F.min("row_id"), F.max("row_id")).collect()
        if first is not None:
            bounds = [
                first + (last - first + 1) * i // num_batches
                for i in range(num_batches + 1)
            ]
            for start, stop in zip(bounds, bounds[1:], strict=False):
                self.load(raw_lines, start, stop - 1)

    def facts(self) -> DataFrame:
        """Return the cleaned lines of all committed batches."""
        return self._facts.read(self._last_batch())

    def monthly_totals(self) -> DataFrame:
        """Return (year, month, lines, return_lines, net_sales).

        Late-arriving lines count towards their invoice month.
        """
        return self._totals.read(self._last_batch()).withColumn(
            "net_sales", round_to_cents("net_sales")
        )

    def _last_batch(self) -> int:
        return self._ledger.latest()

    def _pending_ranges(self, first_row: int, last_row: int) -> list[tuple[int, int]]:
        committed = self._ledger.read().where(
            f"first_row <= {last_row} AND last_row >= {first_row}"
        )
        pending, start = [], first_row
        for committed_first, committed_last in sorted(committed.collect()):
            pending.append((start, committed_first - 1))
            start = max(start, committed_last + 1)
        return [
            (first, last)
            for first, last in [*pending, (start, last_row)]
            if first <= last
        ]

    def _months_after(self, batch_id: int) -> DataFrame:
        """Return updated totals for the months affected by a batch. Totals are stored unrounded."""
        batch_by_month = with_periods(self._facts.read_batches([batch_id])).groupBy(
            *_MONTH_COLUMNS
        )
        batch_totals = batch_by_month.agg(
            F.count("*").alias("lines"),
            F.sum("is_return").alias("return_lines"),
            exact_sum("sales_amount").alias("net_sales"),
            F.lit(True).alias("touched"),
        )
        previous_totals = self._totals.read(batch_id - 1).withColumn(
            "touched", F.lit(False)
        )
        sums = [
            F.sum(name).alias(name)
            for name in _TOTALS_SCHEMA
            if name not in _MONTH_COLUMNS
        ]
        merged = batch_totals.unionByName(previous_totals).groupBy(*_MONTH_COLUMNS)
        return merged.agg(*sums, F.bool_or("touched").alias("touched")).where("touched")
