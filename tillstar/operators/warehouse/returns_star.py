"""Returns star schema: full history with returns and anonymous customers, in four dimensions.

The builders expect the output of ``clean_lines_with_returns``. A line without a date produces no
fact row but still contributes to the geography, product and customer dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import conform_to_schema
from tillstar.core.session import run_concurrently
from tillstar.core.workspace import materialize
from tillstar.functions.categories import GIFT_CATEGORIES, first_match_category
from tillstar.functions.dates import calendar_attributes, date_key, timestamp_literal
from tillstar.operators.relational.lookups import (
    Lookup,
    deduplicate_by_highest_key,
    lookup,
    lookup_all,
)
from tillstar.operators.relational.numbering import (
    IdOrder,
    number_distinct,
    number_rows,
)
from tillstar.operators.warehouse.cleaning import filter_dated_lines
from tillstar.operators.warehouse.grouping import (
    dominant_value,
    product_first_occurrences,
)
from tillstar.schemas.stars import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_SALES,
)

ANONYMOUS_CUSTOMER_KEY = 0
ANONYMOUS_CUSTOMER_NAME = "Anonymous"

# Defaults for attributes missing from invoices, used until another source populates them.
_GEOGRAPHY_DEFAULTS = {"region": None}
_PRODUCT_DEFAULTS = {
    "subcategory": None,
    "unit_of_measure": "each",
    "first_sale_date_key": None,
    "is_active": 1,
}
_CUSTOMER_DEFAULTS = {
    "gender": None,
    "birth_year": None,
    "customer_since_date_key": None,
    "segment": "Retail",
}


def build_calendar_dim(lines: DataFrame) -> DataFrame:
    """Build the date dimension from the first to the last invoice, including days without sales."""
    date_range = lines.selectExpr(
        "to_date(min(invoice_date)) AS first_day",
        "to_date(max(invoice_date)) AS last_day",
    )
    days = date_range.select(
        F.explode(F.sequence("first_day", "last_day")).alias("full_date")
    )
    attributes = calendar_attributes("full_date", full_month_name=True)
    return conform_to_schema(days.withColumns(attributes), DIM_DATE.schema)


def build_geography_dim(lines: DataFrame) -> DataFrame:
    """Build the geography dimension of distinct countries, keyed in code point order."""
    countries = number_distinct(lines, ["country"], "geography_key")
    return conform_to_schema(countries, DIM_GEOGRAPHY.schema, _GEOGRAPHY_DEFAULTS)


def build_product_catalog(
    lines: DataFrame, categories: Mapping[str, str] = GIFT_CATEGORIES
) -> DataFrame:
    """Return categorised (stock_code, description) pairs, keyed in order of first appearance."""
    products = number_rows(
        product_first_occurrences(lines), ["first_row"], "product_key"
    )
    products = products.withColumn(
        "category", first_match_category("description", categories)
    )
    return conform_to_schema(products, DIM_PRODUCT.schema, _PRODUCT_DEFAULTS)


def build_customer_geography_dim(lines: DataFrame) -> DataFrame:
    """Return customers keyed in id order with their modal geography, plus the anonymous member."""
    return _attach_customer_geography(
        *_build_customers_and_geographies(_aggregate_customer_countries(lines))
    )


def dominant_countries(lines: DataFrame) -> DataFrame:
    """Return each customer's most frequent country, breaking ties by first appearance."""
    known_customer_lines = lines.where("customer_id IS NOT NULL")
    return dominant_value(
        known_customer_lines, "customer_id", "country", first_seen_by="row_id"
    )


def with_current_category(
    lines: DataFrame, categories: Mapping[str, str] = GIFT_CATEGORIES
) -> DataFrame:
    """Add the ``category`` of each stock code's latest description, as assigned in the star."""
    latest_category = F.max_by(
        first_match_category("description", categories), "first_row"
    )
    products = (
        product_first_occurrences(lines)
        .groupBy("stock_code")
        .agg(latest_category.alias("category"))
    )
    return lookup(lines, materialize(products), ["stock_code"])


def resolve_keys(
    facts: DataFrame, products: DataFrame, customers: DataFrame, geographies: DataFrame
) -> DataFrame:
    """Add the four dimension keys to dated lines.

    Dimensions are deduplicated by stock code, customer or country, keeping the highest key.
    Lines with an unknown product or country are dropped; unknown customers become anonymous.
    """
    deduplicated_dims = run_concurrently(
        facts.sparkSession,
        lambda: deduplicate_by_highest_key(products, "stock_code", "product_key"),
        lambda: deduplicate_by_highest_key(customers, "customer_id", "customer_key"),
        lambda: deduplicate_by_highest_key(geographies, "country", "geography_key"),
    )
    return _join_dimension_keys(facts, *deduplicated_dims)


def build_returns_star(
    lines: DataFrame,
    loaded_at: datetime | None = None,
    categories: Mapping[str, str] = GIFT_CATEGORIES,
) -> dict[str, DataFrame]:
    """Return the four dimensions and the fact table by name. ``loaded_at`` defaults to UTC now."""
    row_order, products, customer_countries = run_concurrently(
        lines.sparkSession,
        lambda: IdOrder.of(filter_dated_lines(lines), "row_id"),
        lambda: build_product_catalog(lines, categories),
        lambda: _aggregate_customer_countries(lines),
    )
    latest_products, (customers, geographies) = run_concurrently(
        lines.sparkSession,
        lambda: deduplicate_by_highest_key(products, "stock_code", "product_key"),
        lambda: _build_customers_and_geographies(customer_countries),
    )
    keyed_facts, customer_dim = run_concurrently(
        lines.sparkSession,
        lambda: _join_dimension_keys(
            filter_dated_lines(lines), latest_products, customers, geographies
        ),
        lambda: _attach_customer_geography(customers, geographies),
    )
    load_time = timestamp_literal(
        loaded_at or datetime.now(timezone.utc).replace(tzinfo=None)
    )
    facts = row_order.number(keyed_facts, "fact_sales_key").withColumn(
        "load_timestamp", load_time
    )
    return {
        DIM_DATE.name: build_calendar_dim(
            customer_countries.selectExpr("explode(span) AS invoice_date")
        ),
        DIM_GEOGRAPHY.name: geographies,
        DIM_PRODUCT.name: products,
        DIM_CUSTOMER.name: customer_dim,
        FACT_SALES.name: conform_to_schema(facts, FACT_SALES.schema),
    }


def _join_dimension_keys(
    facts: DataFrame, products: DataFrame, customers: DataFrame, geographies: DataFrame
) -> DataFrame:
    """Look up surrogate keys in dimensions that are unique by stock code, customer and country."""
    keyed_facts = lookup_all(
        facts,
        Lookup(geographies.select("country", "geography_key"), ["country"]),
        Lookup(products.select("stock_code", "product_key"), ["stock_code"]),
        Lookup(
            customers.select("customer_id", "customer_key"),
            ["customer_id"],
            "left",
            defaults={"customer_key": ANONYMOUS_CUSTOMER_KEY},
        ),
    )
    return keyed_facts.withColumn("date_key", date_key("invoice_date"))


def _aggregate_customer_countries(lines: DataFrame) -> DataFrame:
    """Pre-aggregate by customer and country for the date, geography and customer dimensions."""
    aggregated = lines.groupBy("customer_id", "country").agg(
        F.count("*").alias("lines"),
        F.min("row_id").alias("first_row"),
        F.array(F.min("invoice_date"), F.max("invoice_date")).alias("span"),
    )
    return materialize(aggregated)


def _build_customers_and_geographies(customer_countries: DataFrame) -> list[DataFrame]:
    known_customers = customer_countries.where("customer_id IS NOT NULL")
    countries = dominant_value(
        known_customers, "customer_id", "country", "first_row", weight="lines"
    )
    return run_concurrently(
        customer_countries.sparkSession,
        lambda: number_rows(countries, ["customer_id"], "customer_key"),
        lambda: build_geography_dim(customer_countries),
    )


def _attach_customer_geography(
    customers: DataFrame, geographies: DataFrame
) -> DataFrame:
    with_geography = lookup(
        customers, geographies.select("country", "geography_key"), ["country"], "left"
    )
    anonymous_member = geographies.agg(
        F.lit(ANONYMOUS_CUSTOMER_KEY).alias("customer_key"),
        F.lit(ANONYMOUS_CUSTOMER_NAME).alias("customer_name"),
        F.min("geography_key").alias("geography_key"),
    )
    members = anonymous_member.unionByName(with_geography, allowMissingColumns=True)
    return conform_to_schema(members, DIM_CUSTOMER.schema, _CUSTOMER_DEFAULTS)
