"""Update stored dimensions while preserving the surrogate keys that facts may reference.

Both operators take the output of ``clean_lines_with_returns`` and return the full updated
dimension with an ``action`` per row. Both are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import conform_to_schema, union_all
from tillstar.core.workspace import materialize
from tillstar.operators.relational.lookups import deduplicate_by_highest_key, lookup
from tillstar.operators.relational.numbering import number_rows
from tillstar.operators.warehouse.grouping import product_first_occurrences
from tillstar.operators.warehouse.returns_star import dominant_countries
from tillstar.schemas import Schema
from tillstar.schemas.inputs import DATASET_TABLES

MERGED_PRODUCTS: Schema = {**DATASET_TABLES["stored_products"], "action": "string"}
UPSERTED_CUSTOMERS: Schema = {
    "customer_id": "bigint",
    "customer_key": "bigint",
    "geography_key": "bigint",
    "action": "string",
}


def merge_products(product_dim: DataFrame, lines: DataFrame) -> DataFrame:
    """Mark existing products "kept" and add new ones as "inserted", keyed in first-seen order."""
    natural_keys = product_dim.select("stock_code", "description").distinct()
    new_products = product_first_occurrences(lines).join(
        natural_keys, natural_keys.columns, "left_anti"
    )
    inserted = number_rows(
        new_products, ["first_row"], "product_key", _max_key(product_dim, "product_key")
    )
    existing = conform_to_schema(
        product_dim.drop("action"), MERGED_PRODUCTS, {"action": "kept"}
    ).distinct()
    return existing.unionByName(
        conform_to_schema(inserted, MERGED_PRODUCTS, {"action": "inserted"})
    )


def upsert_customers(
    customer_dim: DataFrame, lines: DataFrame, geography_dim: DataFrame
) -> DataFrame:
    """Upsert customers with the geography of their most frequent country in ``lines``.

    An existing customer's row with the highest key is "updated" if that geography is known and
    differs, otherwise "kept". New customers are "inserted" with new keys, in ascending id order.
    The anonymous member and rows with older keys are "retained" for facts that reference them.
    """
    customer_dim = customer_dim.select("customer_id", "customer_key", "geography_key")
    geography_keys = deduplicate_by_highest_key(
        geography_dim, "country", "geography_key"
    )
    incoming = lookup(
        dominant_countries(lines), geography_keys, ["country"], "left"
    ).selectExpr("customer_id", "geography_key AS new_geography")
    latest_record = F.max(F.struct("customer_key", "geography_key")).alias("newest")
    current = (
        customer_dim.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(latest_record)
    )
    customers = materialize(
        current.join(incoming, "customer_id", "full").selectExpr(
            "customer_id",
            "newest.customer_key",
            "coalesce(new_geography, newest.geography_key) AS geography_key",
            """CASE WHEN newest IS NULL THEN 'inserted'
                    WHEN new_geography IS NULL OR new_geography <=> newest.geography_key THEN 'kept'
                    ELSE 'updated' END AS action""",
        )
    )
    existing = customers.where("action != 'inserted'")
    new_customers = customers.where("action = 'inserted'")
    inserted = number_rows(
        new_customers,
        ["customer_id"],
        "customer_key",
        _max_key(customer_dim, "customer_key"),
    )
    retained = customer_dim.distinct().join(
        existing, ["customer_id", "customer_key"], "left_anti"
    )
    return union_all(
        [existing, inserted, retained.withColumn("action", F.lit("retained"))]
    )


def _max_key(dimension: DataFrame, key: str) -> int:
    [(max_key,)] = dimension.agg(F.coalesce(F.max(key), F.lit(0))).collect()
    return max_key
