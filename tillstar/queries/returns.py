"""Queries for building, reporting on and updating the returns star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.core.workspace import new_scratch_path
from tillstar.operators.warehouse import olap, returns_star
from tillstar.operators.warehouse.cleaning import filter_dated_lines
from tillstar.operators.warehouse.return_matching import match_returns
from tillstar.plans import maintenance
from tillstar.plans.incremental_load import IncrementalLoad
from tillstar.plans.returns_load import load_returns_star
from tillstar.queries import inputs
from tillstar.schemas.stars import FACT_SALES
from tillstar.sources.datasets import dataset_path, read_dataset_table
from tillstar.sources.exports import write_csv


def returns_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the returns star schema with its reports and checks, and return table row counts."""
    lines_path = dataset_path(data_dir, "invoice_lines")
    return load_returns_star(spark, lines_path, new_scratch_path(spark, "returns-star"))


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension with one row per day from the first to the last invoice."""
    return returns_star.build_calendar_dim(inputs.history_lines(spark, data_dir))


def geography_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension with a surrogate key for each invoice country."""
    return returns_star.build_geography_dim(inputs.history_lines(spark, data_dir))


def customer_geography_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with keys, dominant geography and an anonymous member."""
    return returns_star.build_customer_geography_dim(
        inputs.history_lines(spark, data_dir)
    )


def product_catalog_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with keys in first-seen order and keyword-based categories."""
    return returns_star.build_product_catalog(inputs.history_lines(spark, data_dir))


def returns_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact per dated line with signed amounts, a return flag and four dimension keys."""
    return returns_star.build_returns_star(inputs.history_lines(spark, data_dir))[
        FACT_SALES.name
    ]


def gross_sales_by_category_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales before returns by quarter and product category."""
    return olap.gross_sales_by_category_quarter(_facts_with_category(spark, data_dir))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of units returned to units sold for each product category."""
    return olap.return_rate_by_category(_facts_with_category(spark, data_dir))


def net_sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales net of returns by country and quarter, and export a CSV preview."""
    report = olap.net_sales_by_geography(inputs.flat_returns_facts(spark, data_dir))
    write_csv(olap.preview(report), new_scratch_path(spark, "net-sales-preview"))
    return report


def monthly_sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly net sales with the same month of the previous year."""
    return olap.year_over_year(inputs.flat_returns_facts(spark, data_dir))


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original sale and flag whether the sale covers it."""
    return match_returns(inputs.history_lines(spark, data_dir))


def lookup_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new lines that resolve against the stored dimensions and return their keys."""
    result = maintenance.append_resolved_lines(
        inputs.raw_lines(spark, data_dir),
        read_dataset_table(spark, data_dir, "stored_products"),
        read_dataset_table(spark, data_dir, "stored_customers"),
        read_dataset_table(spark, data_dir, "stored_geographies"),
        new_scratch_path(spark, "resolved-lines"),
    )
    return result.facts.select(
        "row_id", "date_key", "product_key", "customer_key", "geography_key"
    )


def product_dim_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new products into the stored product dimension and return the result."""
    return maintenance.merge_product_dimension(
        inputs.raw_lines(spark, data_dir),
        read_dataset_table(spark, data_dir, "stored_products"),
        new_scratch_path(spark, "products"),
    )


def customer_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the stored customer dimension and return each customer's current row."""
    dimension = maintenance.upsert_customer_dimension(
        inputs.raw_lines(spark, data_dir),
        read_dataset_table(spark, data_dir, "stored_customers"),
        read_dataset_table(spark, data_dir, "stored_geographies"),
        new_scratch_path(spark, "customers"),
    )
    return dimension.where("action != 'retained'")


def fact_incremental_load(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Load invoice lines incrementally in batches and return the stored monthly totals."""
    loader = IncrementalLoad(spark, new_scratch_path(spark, "incremental-load"))
    loader.load_in_batches(inputs.raw_lines(spark, data_dir), batches)
    return loader.monthly_totals()


def _facts_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = returns_star.with_current_category(inputs.history_lines(spark, data_dir))
    return olap.with_periods(filter_dated_lines(lines))
