"""Invoice line aggregations shared by several tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.core.session import get_total_cores
from tillstar.core.workspace import materialize
from tillstar.operators.relational.lookups import broadcast_if_small, lookup
from tillstar.operators.relational.numbering import number_rows
from tillstar.schemas import Schema

INVOICE_RECORD: Schema = {
    "invoice_no": "string",
    "invoice_date": "timestamp_ntz",
    "line_count": "bigint",
    "lines": "array<struct<row_id:bigint,stock_code:string,description:string,quantity:bigint>>",
}
INVOICE_PART: Schema = {
    "invoice_no": "string",
    "part_no": "bigint",
    "part_count": "bigint",
    **INVOICE_RECORD,
}
DEFAULT_PART_LINES = 50
# Invoices with up to this many lines are aggregated in a single task.
_MAX_GATHERED_LINES = 10_000
_LINES_PER_TASK = 500_000
_LINE_FIELDS = ("row_id", "stock_code", "description", "quantity")


def dominant_value(
    df: DataFrame,
    key: str,
    value: str,
    first_seen_by: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return the most frequent ``value`` per key, optionally weighted by the ``weight`` column.

    Ties are broken by the lowest ``first_seen_by``, if given, then by the smallest value. Counts
    are aggregated before they are compared, which reduces a hot key to a few rows.
    """
    tie_break = F.min(first_seen_by) if first_seen_by else F.lit(0)
    value_counts = df.groupBy(key, value).agg(
        (-F.sum(weight or F.lit(1))).alias("_rarity"), tie_break.alias("_tie_break")
    )
    most_frequent = F.min(F.struct("_rarity", "_tie_break", value))
    return value_counts.groupBy(key).agg(most_frequent[value].alias(value))


def line_totals() -> list[Column]:
    """Return the ``quantity``, ``sales``, ``first_date`` and ``last_date`` sales aggregates."""
    return [
        F.sum("quantity").alias("quantity"),
        F.sum("total_sales").alias("sales"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    ]


def sales_totals(sales_lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``line_totals`` and the number of distinct ``invoices`` per key."""
    invoice_count = F.count_distinct("invoice_no").alias("invoices")
    return sales_lines.groupBy(*keys).agg(*line_totals(), invoice_count)


def product_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return each distinct (stock_code, description) with its lowest row id as ``first_row``."""
    return lines.groupBy("stock_code", "description").agg(
        F.min("row_id").alias("first_row")
    )


def invoice_records(lines: DataFrame) -> DataFrame:
    """Build one nested record per invoice, with its lines in source order.

    Each record must fit in one task's memory; ``invoice_parts`` has no such limit.
    """
    earliest_date = F.min("invoice_date").alias("invoice_date")
    return lines.groupBy("invoice_no").agg(earliest_date, *_nested_line_aggregates())


def invoice_parts(lines: DataFrame, max_lines: int = DEFAULT_PART_LINES) -> DataFrame:
    """Split each invoice into nested records of ``max_lines`` lines, in source order.

    Only an invoice's last part can be shorter, and all parts use its earliest date. Regular
    invoices are shuffled once. Lines of very large invoices are numbered with a range-partitioned
    sort, so no single task has to hold the whole invoice.
    """
    if max_lines < 1:
        raise ValueError(f"A record has to hold at least one line, not {max_lines}")
    invoice_lines = lines.select("invoice_no", "invoice_date", *_LINE_FIELDS)
    invoice_lines = invoice_lines.where(F.col("invoice_no").isNotNull())
    # Line counts of all regular invoices are summed under a null key.
    large_invoice_no = F.when(F.col("count") > _MAX_GATHERED_LINES, F.col("invoice_no"))
    grouped = (
        invoice_lines.groupBy("invoice_no")
        .count()
        .groupBy(large_invoice_no.alias("invoice_no"))
    )
    line_counts = materialize(grouped.agg(F.sum("count").alias("lines")))
    [(num_large_invoices, num_regular_lines)] = line_counts.selectExpr(
        "count(invoice_no)", "coalesce(sum(lines) FILTER (WHERE invoice_no IS NULL), 0)"
    ).collect()
    num_partitions = max(
        num_regular_lines // _LINES_PER_TASK + 1, get_total_cores(lines.sparkSession)
    )
    if not num_large_invoices:
        return _build_parts_by_slicing(invoice_lines, max_lines, num_partitions)
    large_invoice_keys = broadcast_if_small(line_counts.select("invoice_no"))
    regular_df, large_df = (
        invoice_lines.join(large_invoice_keys, "invoice_no", how)
        for how in ("anti", "semi")
    )
    return _build_parts_by_slicing(regular_df, max_lines, num_partitions).unionByName(
        _build_parts_distributed(large_df, max_lines)
    )


def _build_parts_by_slicing(
    lines: DataFrame, max_lines: int, num_partitions: int
) -> DataFrame:
    records = invoice_records(lines.repartition(num_partitions, "invoice_no"))
    with_part_count = records.withColumn(
        "part_count", F.expr(f"(line_count - 1) DIV {max_lines} + 1")
    )
    part_size = f"int(least({max_lines}, line_count))"
    starts = f"sequence(1, size(lines), {part_size})"
    slices = f"transform({starts}, start -> slice(lines, start, {part_size}))"
    parts = with_part_count.selectExpr(
        "* EXCEPT (lines)", f"posexplode({slices}) AS (place, lines)"
    )
    return parts.selectExpr(
        "invoice_no",
        "place + 1L AS part_no",
        "part_count",
        "invoice_date",
        "bigint(size(lines)) AS line_count",
        "lines",
    )


def _build_parts_distributed(lines: DataFrame, max_lines: int) -> DataFrame:
    numbered = number_rows(lines, ["invoice_no", "row_id"], "place").select(
        "place", *lines.columns
    )
    invoices = numbered.groupBy("invoice_no").agg(
        F.min("place").alias("first_place"),
        F.min("invoice_date").alias("invoice_date"),
        F.expr(f"(count(*) - 1) DIV {max_lines} + 1 AS part_count"),
    )
    joined = lookup(
        numbered.drop("invoice_date"), materialize(invoices), ["invoice_no"]
    )
    part_no = F.expr(f"(place - first_place) DIV {max_lines} + 1 AS part_no")
    parts = joined.groupBy("invoice_no", part_no, "part_count", "invoice_date")
    return parts.agg(*_nested_line_aggregates())


def _nested_line_aggregates() -> list[Column]:
    sorted_lines = F.sort_array(F.collect_list(F.struct(*_LINE_FIELDS)))
    return [F.count("*").alias("line_count"), sorted_lines.alias("lines")]
