"""Data quality checks for constraints that file-based tables cannot enforce."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import union_all
from tillstar.core.session import run_concurrently, scale_shuffle_partitions
from tillstar.core.workspace import materialize
from tillstar.errors import QualityCheckError
from tillstar.functions.categories import first_match_category
from tillstar.functions.dates import is_date_key
from tillstar.functions.money import sum_to_cents
from tillstar.operators.warehouse.cleaning import (
    ANONYMOUS_CUSTOMER_ID,
    filter_dated_lines,
    is_valid_sale,
    rejection_reason,
)
from tillstar.operators.warehouse.returns_star import with_current_category
from tillstar.operators.warehouse.trailing_window import (
    TrailingWindow,
    trailing_windows,
)
from tillstar.schemas.stars import CUSTOMER_DIM, SALES_FACT

logger = logging.getLogger(__name__)

# SQL predicates that flag invalid returns fact rows. A row passes if the predicate is null.
FACT_VIOLATION_CONDITIONS = {
    "amount_consistency": (
        "NOT isnan(sales_amount) AND NOT isnan(unit_price)"
        " AND sales_amount != quantity * unit_price"
    ),
    "null_fks": " OR ".join(
        f"{key} IS NULL"
        for key in ("date_key", "product_key", "customer_key", "geography_key")
    ),
    "return_flag": "CASE is_return WHEN 0 THEN quantity < 0 WHEN 1 THEN quantity > 0 END",
}


def count_violations(check_name: str) -> Column:
    """Return an aggregate that counts rows matching one of ``FACT_VIOLATION_CONDITIONS``."""
    return F.count_if(F.expr(FACT_VIOLATION_CONDITIONS[check_name]))


def check_facts(facts: DataFrame) -> DataFrame:
    """Return (check_name, violations, rows_checked) for every check, using a single scan."""
    counts = facts.agg(
        F.count("*").alias("rows_checked"),
        *[count_violations(name).alias(name) for name in FACT_VIOLATION_CONDITIONS],
    )
    checks = counts.unpivot(
        "rows_checked", list(FACT_VIOLATION_CONDITIONS), "check_name", "violations"
    )
    return checks.select("check_name", "violations", "rows_checked")


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every key value that violates a star schema constraint, with its row count.

    A table's first column is its primary key, and a column of the same name in another table is a
    foreign key to it. Violations are "duplicate" primary keys, "orphan" foreign keys and a
    "bad_date" in ``date_key``. Keys are aggregated before joining to avoid skew from hot keys. The
    audit runs eagerly, with shuffle partitions sized for the largest table.
    """
    tables_by_primary_key = {table.columns[0]: table for table in tables.values()}
    findings = []
    for table_name, table in tables.items():
        for key in table.columns:
            if key not in tables_by_primary_key and key != "date_key":
                continue
            counts = table.where(F.col(key).isNotNull()).groupBy(key).count()
            violations = {}
            if key == table.columns[0]:
                violations["duplicate"] = counts.where("count > 1")
            elif key in tables_by_primary_key:
                violations["orphan"] = counts.join(
                    tables_by_primary_key[key].select(key).distinct(), key, "anti"
                )
            if key == "date_key":
                violations["bad_date"] = counts.where(~is_date_key(key))
            findings += [
                invalid_keys.select(
                    F.lit(table_name).alias("table_name"),
                    F.lit(key).alias("column_name"),
                    F.lit(violation_type).alias("problem"),
                    F.col(key).cast("bigint").alias("key_value"),
                    F.col("count").alias("row_count"),
                )
                for violation_type, invalid_keys in violations.items()
            ]
    spark = findings[0].sparkSession
    row_counts = run_concurrently(spark, *[table.count for table in tables.values()])
    with scale_shuffle_partitions(spark, max(row_counts)):
        return materialize(union_all(findings))


def check_sales_star(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (check_name, violations) for sales star tables keyed by name; 0 means a pass."""
    facts = tables[SALES_FACT.name]

    def build_check(
        name: str, df: DataFrame, violations_expr: str = "count(*)"
    ) -> DataFrame:
        return df.agg(
            F.lit(name).alias("check_name"),
            F.expr(f"bigint({violations_expr}) AS violations"),
        )

    units_by_customer = facts.groupBy("customer_key").agg(
        F.sum("quantity").alias("units")
    )
    customers = tables[CUSTOMER_DIM.name].join(
        units_by_customer, "customer_key", "left"
    )
    checks = [
        build_check("key_problems", audit_keys(tables)),
        build_check(
            "line_totals", facts.where("NOT total_sales <=> quantity * unit_price")
        ),
        build_check("negative_sales", facts.where("total_sales < 0")),
        build_check(
            "customer_totals", customers.where("NOT units <=> customer_total_quantity")
        ),
        *[
            build_check(f"empty_{name}", table, "count(*) = 0")
            for name, table in tables.items()
        ],
    ]
    return union_all(checks)


def reconcile_load(raw_lines: DataFrame, as_of: date) -> DataFrame:
    """Summarise all raw lines by their sales load outcome as of the given date."""
    [window] = trailing_windows(raw_lines.where(is_valid_sale()), [as_of])
    return load_outcomes(raw_lines, window)


def load_outcomes(raw_lines: DataFrame, window: TrailingWindow) -> DataFrame:
    """Count lines and units by the first rule excluding them from the sales fact, or "loaded"."""
    is_known_customer = F.col("customer_id") != ANONYMOUS_CUSTOMER_ID
    valid_outcome = (
        F.when(~window.contains(), "outside_window")
        .when(is_known_customer, "loaded")
        .otherwise("anonymous")
    )
    return raw_lines.groupBy(
        F.coalesce(rejection_reason(), valid_outcome).alias("outcome")
    ).agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
    )


def recategorised_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sales whose returns star category differs from that of their own description.

    The star assigns a stock code's latest description to all of its lines, so a single rename or
    inventory note can recategorise a product's entire history. Expects the output of
    ``clean_lines_with_returns``.
    """
    facts = filter_dated_lines(with_current_category(lines)).withColumnRenamed(
        "category", "booked_category"
    )
    categorised = facts.withColumn("own_category", first_match_category("description"))
    mismatched = categorised.where("own_category != booked_category")
    return mismatched.groupBy("stock_code", "own_category", "booked_category").agg(
        F.count("*").alias("lines"), sum_to_cents("sales_amount").alias("net_sales")
    )


def enforce_checks(checks: Mapping[str, bool], strict: bool = True) -> None:
    """Raise ``QualityCheckError`` naming the checks that failed, or log them if not strict."""
    failed = [name for name, passed in checks.items() if not passed]
    if failed and strict:
        raise QualityCheckError(f"Failed checks: {'; '.join(failed)}")
    if failed:
        logger.warning("Failed checks: %s", "; ".join(failed))
