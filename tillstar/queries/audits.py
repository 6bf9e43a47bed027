"""Data quality checks for raw tables and stored star schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import union_all
from tillstar.operators.features.profiling import missing_counts
from tillstar.operators.relational.quantiles import box_statistics
from tillstar.operators.warehouse.quality import (
    audit_keys,
    check_facts,
    check_sales_star,
    recategorised_sales,
    reconcile_load,
)
from tillstar.queries import inputs
from tillstar.sources.datasets import read_dataset_table

_STORED_STAR = (
    "stored_facts",
    "stored_products",
    "stored_customers",
    "stored_geographies",
)
_STORED_SALES_STAR = {
    "customer_dim": "star_customers",
    "product_dim": "star_products",
    "time_dim": "star_dates",
    "sales_fact": "star_sales",
}


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and complete rows in the invoice and feature tables."""
    return union_all(
        missing_counts(read_dataset_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("invoice_lines", "flower_samples")
    )


def fact_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored fact rows with inconsistent amounts, null keys or an incorrect return flag."""
    return check_facts(read_dataset_table(spark, data_dir, "stored_facts"))


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, orphaned foreign keys and invalid dates in the star schema."""
    return audit_keys(
        {name: read_dataset_table(spark, data_dir, name) for name in _STORED_STAR}
    )


def stored_sales_star_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key violations, inconsistent totals and empty tables in a stored sales star schema."""
    tables = _STORED_SALES_STAR.items()
    return check_sales_star(
        {name: read_dataset_table(spark, data_dir, table) for name, table in tables}
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines loaded into the sales fact table and those rejected by each rule."""
    return reconcile_load(inputs.raw_lines(spark, data_dir), inputs.REPORTING_DATE)


def recategorised_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes whose latest description reassigns earlier sales to another category."""
    return recategorised_sales(inputs.history_lines(spark, data_dir))


def product_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price quartiles and count outliers, which may be data entry errors."""
    price_stats = box_statistics(
        inputs.sales_lines(spark, data_dir), "stock_code", "unit_price"
    )
    return price_stats.withColumnRenamed("n", "lines").drop(
        "whisker_low", "whisker_high"
    )
