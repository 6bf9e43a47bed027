"""Sales star schema: a year of priced sales to known customers, by customer, product and day.

The builders expect cleaned sales lines. Anonymous lines contribute to the product and time
dimensions but produce no customer or fact rows, so product totals can exceed fact table totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import conform_to_schema
from tillstar.core.session import run_concurrently
from tillstar.core.workspace import materialize
from tillstar.functions.categories import ELECTRONICS_KEYWORDS, keyword_category
from tillstar.functions.dates import calendar_attributes, date_key
from tillstar.operators.relational.lookups import Lookup, lookup_all
from tillstar.operators.relational.numbering import (
    IdOrder,
    number_distinct,
    number_rows,
)
from tillstar.operators.warehouse.cleaning import filter_known_customers
from tillstar.operators.warehouse.grouping import (
    dominant_value,
    line_totals,
    sales_totals,
)
from tillstar.schemas.stars import CUSTOMER_DIM, PRODUCT_DIM, SALES_FACT, TIME_DIM

_PRODUCT_NATURAL_KEY = ["stock_code", "description"]


def build_customer_dim(lines: DataFrame) -> DataFrame:
    """Return known customers keyed in id order, with their totals and most frequent country."""
    # Pre-aggregate by invoice and country once, for both the totals and the most frequent country.
    by_invoice = filter_known_customers(lines).groupBy(
        "customer_id", "invoice_no", "country"
    )
    invoices = materialize(by_invoice.agg(*line_totals(), F.count("*").alias("lines")))
    totals = invoices.groupBy("customer_id").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("sales").alias("sales"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    countries = dominant_value(invoices, "customer_id", "country", weight="lines")
    customers = totals.join(countries, "customer_id")
    return number_rows(customers, ["customer_id"], "customer_key").selectExpr(
        "customer_key",
        "customer_id AS customer_id_original",
        "country",
        "quantity AS customer_total_quantity",
        "sales AS customer_total_sales",
        "invoices AS invoice_count",
        "first_date AS first_purchase_date",
        "last_date AS last_purchase_date",
    )


def build_product_dim(
    lines: DataFrame, keywords: Sequence[str] = ELECTRONICS_KEYWORDS
) -> DataFrame:
    """Return (stock_code, description) pairs keyed in sort order, with totals and a category."""
    products = number_rows(
        sales_totals(lines, _PRODUCT_NATURAL_KEY), _PRODUCT_NATURAL_KEY, "product_key"
    )
    return products.withColumn(
        "category", keyword_category("description", keywords)
    ).selectExpr(
        "product_key",
        *_PRODUCT_NATURAL_KEY,
        "category",
        "quantity AS product_total_quantity",
        "sales AS product_total_sales",
        "invoices AS distinct_invoices",
        "first_date AS first_sale_date",
        "last_date AS last_sale_date",
    )


def build_time_dim(lines: DataFrame) -> DataFrame:
    """Build the time dimension with one row per day that has sales."""
    days = lines.select(F.to_date("invoice_date").alias("date")).distinct()
    return conform_to_schema(
        days.withColumns(calendar_attributes("date")), TIME_DIM.schema
    )


def build_sales_fact(lines: DataFrame) -> DataFrame:
    """Build only the fact table, with the same keys as the full star, skipping dimension totals."""
    facts = filter_known_customers(lines)
    row_order, customers, products = run_concurrently(
        lines.sparkSession,
        lambda: IdOrder.of(facts, "row_id"),
        lambda: number_distinct(facts, ["customer_id"], "customer_key"),
        lambda: number_distinct(lines, _PRODUCT_NATURAL_KEY, "product_key"),
    )
    return _add_fact_keys(facts, row_order, customers, products)


def build_sales_star(
    lines: DataFrame,
    keywords: Sequence[str] = ELECTRONICS_KEYWORDS,
    days: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the three dimensions and the fact table by name.

    To save a scan, pass ``days`` with an ``invoice_date`` for each day that occurs in ``lines``.
    """
    facts = filter_known_customers(lines)
    row_order, customer_dim, product_dim, time_dim = run_concurrently(
        lines.sparkSession,
        lambda: IdOrder.of(facts, "row_id"),
        lambda: build_customer_dim(lines),
        lambda: build_product_dim(lines, keywords),
        lambda: materialize(build_time_dim(lines if days is None else days)),
    )
    customers = customer_dim.selectExpr(
        "customer_id_original AS customer_id", "customer_key"
    )
    products = product_dim.select(*_PRODUCT_NATURAL_KEY, "product_key")
    return {
        CUSTOMER_DIM.name: customer_dim,
        PRODUCT_DIM.name: product_dim,
        TIME_DIM.name: time_dim,
        SALES_FACT.name: _add_fact_keys(facts, row_order, customers, products),
    }


def _add_fact_keys(
    facts: DataFrame, row_order: IdOrder, customers: DataFrame, products: DataFrame
) -> DataFrame:
    # Join products first so that the wide text columns pass through at most one shuffle join.
    keyed_facts = lookup_all(
        facts,
        Lookup(products, _PRODUCT_NATURAL_KEY, null_safe=True),
        Lookup(customers, ["customer_id"]),
    )
    numbered = row_order.number(keyed_facts, "fact_id")
    return conform_to_schema(
        numbered.withColumn("date_key", date_key("invoice_date")), SALES_FACT.schema
    )
