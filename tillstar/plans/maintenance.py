"""Adding new invoice lines to a warehouse that already exists, without renumbering it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstar.core.frames import create_counts_df
from tillstar.core.session import run_concurrently
from tillstar.core.workspace import materialize
from tillstar.operators.warehouse.cleaning import (
    clean_lines_with_returns,
    filter_dated_lines,
)
from tillstar.operators.warehouse.dimension_updates import (
    MERGED_PRODUCTS,
    UPSERTED_CUSTOMERS,
    merge_products,
    upsert_customers,
)
from tillstar.operators.warehouse.returns_star import resolve_keys
from tillstar.schemas.inputs import RETURNS_FACT
from tillstar.schemas.stars import Table
from tillstar.sources.batch_tables import VersionedTable
from tillstar.sources.exports import write_json
from tillstar.sources.warehouse import Warehouse

# Appended facts are keyed by source row ID, so their keys do not depend on previous loads.
APPENDED_FACTS = Table(
    "appended_facts",
    {
        "row_id": "bigint",
        **{
            name: dtype
            for name, dtype in RETURNS_FACT.items()
            if name not in ("fact_sales_key", "load_timestamp")
        },
    },
    sort_by=("date_key",),
)


@dataclass(frozen=True)
class AppendResult:
    """The fact table after an append, with counts of appended and unresolved lines."""

    facts: DataFrame
    appended: int
    unresolved: int


def merge_product_dimension(
    raw_lines: DataFrame, initial_df: DataFrame, path: str
) -> DataFrame:
    """Merge new products into the dimension at ``path``, then publish and return it.

    ``initial_df`` seeds the dimension if no version has been published yet.
    """
    table = VersionedTable(raw_lines.sparkSession, path, MERGED_PRODUCTS)
    existing_df = table.read() if table.exists() else initial_df
    table.publish(merge_products(existing_df, clean_lines_with_returns(raw_lines)))
    return table.read()


def upsert_customer_dimension(
    raw_lines: DataFrame, initial_df: DataFrame, geographies: DataFrame, path: str
) -> DataFrame:
    """Upsert customers into the dimension at ``path``, then publish and return it.

    ``initial_df`` seeds the dimension if no version has been published yet.
    """
    table = VersionedTable(raw_lines.sparkSession, path, UPSERTED_CUSTOMERS)
    existing_df = table.read() if table.exists() else initial_df
    table.publish(
        upsert_customers(existing_df, clean_lines_with_returns(raw_lines), geographies)
    )
    return table.read()


def append_resolved_lines(
    raw_lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    geographies: DataFrame,
    location: str,
) -> AppendResult:
    """Append new lines whose product and geography keys resolve against existing dimensions.

    Previously loaded lines are skipped, so reruns are idempotent. The counts of appended lines and
    of lines dropped as unresolved are also written to ``last_append`` as JSON.
    """
    spark = raw_lines.sparkSession
    warehouse = Warehouse(spark, location, [APPENDED_FACTS])
    facts, existing_count = filter_dated_lines(clean_lines_with_returns(raw_lines)), 0
    if warehouse.has(APPENDED_FACTS):
        existing_df = warehouse.read(APPENDED_FACTS)
        [(min_row_id, max_row_id)] = facts.selectExpr(
            "min(row_id)", "max(row_id)"
        ).collect()
        overlap_df = existing_df.where(
            existing_df["row_id"].between(min_row_id, max_row_id)
        )
        facts, existing_count = (
            materialize(facts.join(overlap_df, "row_id", "left_anti")),
            existing_df.count(),
        )
    incoming_count, _ = run_concurrently(
        spark,
        facts.count,
        lambda: warehouse.append(
            APPENDED_FACTS, resolve_keys(facts, products, customers, geographies)
        ),
    )
    appended_count = warehouse.read(APPENDED_FACTS).count() - existing_count
    counts = {"appended": appended_count, "unresolved": incoming_count - appended_count}
    write_json(create_counts_df(spark, counts), f"{location}/last_append")
    return AppendResult(warehouse.read(APPENDED_FACTS), **counts)
