"""Queries that load and report on the sales star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.core.workspace import new_scratch_path
from tillstar.functions.categories import keyword_category
from tillstar.operators.features.profiling import approximate_product_reach
from tillstar.operators.relational.quantiles import approximate_quartiles
from tillstar.operators.warehouse import olap, sales_star
from tillstar.operators.warehouse.quality import check_sales_star
from tillstar.operators.warehouse.trailing_window import (
    describe_windows,
    trailing_windows,
)
from tillstar.plans.forecasts import write_market_forecasts
from tillstar.plans.sales_load import load_sales_star, load_sales_star_from_workbooks
from tillstar.plans.sales_reports import HOME_COUNTRY, SalesReports
from tillstar.queries import inputs
from tillstar.schemas.stars import SALES_STAR
from tillstar.sources.datasets import dataset_path
from tillstar.sources.exports import write_parquet
from tillstar.sources.warehouse import Warehouse

# As-of dates after, within and before the invoice history.
WINDOW_DATES = (inputs.REPORTING_DATE, date(2025, 1, 1), date(2020, 1, 1))

# Pre-aggregate by invoice to reduce skew from large accounts in the customer join.
MARKET_SALES_BY_WEEKDAY = """
WITH invoices AS (
    SELECT f.customer_key, f.invoice_no, f.date_key,
           sum(CAST(f.total_sales AS decimal(38, 6))) AS total_sales
    FROM sales_fact f
    JOIN product_dim p USING (product_key)
    WHERE p.category = :category
    GROUP BY f.customer_key, f.invoice_no, f.date_key
)
SELECT t.day_of_week,
       count(DISTINCT i.invoice_no) AS invoices,
       count(DISTINCT i.customer_key) AS customers,
       CAST(round(sum(i.total_sales), 2) AS double) AS total_sales
FROM invoices i
JOIN customer_dim c USING (customer_key)
JOIN time_dim t USING (date_key)
WHERE c.country = :country
GROUP BY t.day_of_week
"""


def sales_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales star schema from invoice lines and return row counts per stage."""
    input_path = dataset_path(data_dir, "invoice_lines")
    output_path = new_scratch_path(spark, "sales-star")
    return load_sales_star(
        spark, input_path, output_path, inputs.REPORTING_DATE, strict=False
    )


def workbooks_to_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales star schema from uploaded workbooks and return row counts per stage."""
    input_path = inputs.create_workbook_folder(spark, data_dir)
    output_path = new_scratch_path(spark, "sales-star")
    return load_sales_star_from_workbooks(
        spark, input_path, output_path, inputs.REPORTING_DATE, strict=False
    )


def sales_olap_report(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Run the roll-up, drill-down, slice and country ranking reports against the warehouse."""
    reports = SalesReports.open(
        spark, [_build_sales_warehouse(spark, data_dir).location]
    )
    return reports.checked_overview(country, strict=False)


def sales_star_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales star schema and count key violations, inconsistent totals and empty tables."""
    return check_sales_star(_build_sales_warehouse(spark, data_dir).read_star())


def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    country: str = HOME_COUNTRY,
    category: str = "Electronics",
) -> DataFrame:
    """Query warehouse sales by weekday for one country and category, using parameterized SQL."""
    parameters = {"country": country, "category": category}
    return _build_sales_warehouse(spark, data_dir).sql(
        MARKET_SALES_BY_WEEKDAY, parameters
    )


def trailing_year_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing-year bounds and line count for each date in ``WINDOW_DATES``."""
    lines = inputs.sales_lines(spark, data_dir)
    return describe_windows(lines, trailing_windows(lines, WINDOW_DATES))


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trailing-year customer dimension with keys, totals and most frequent country."""
    return sales_star.build_customer_dim(inputs.recent_sales_lines(spark, data_dir))


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trailing-year product dimension with keys, totals and keyword-based category."""
    return sales_star.build_product_dim(inputs.recent_sales_lines(spark, data_dir))


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trailing-year time dimension, with one row per date that has sales."""
    return sales_star.build_time_dim(inputs.recent_sales_lines(spark, data_dir))


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trailing-year fact table for known customers, with its three dimension keys."""
    return sales_star.build_sales_fact(inputs.recent_sales_lines(spark, data_dir))


def sales_by_country_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing-year sales by country and quarter, largest first."""
    return olap.sales_by_country_quarter(inputs.flat_sales_facts(spark, data_dir))


def country_monthly_sales(
    spark: SparkSession, data_dir: str, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return monthly sales for one country over the trailing year."""
    return olap.monthly_sales(inputs.flat_sales_facts(spark, data_dir), country)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing-year sales by keyword-based category, largest first."""
    return olap.sales_by_category(inputs.flat_sales_facts(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 countries by trailing-year sales."""
    return olap.top_countries(inputs.flat_sales_facts(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 stock codes per country by trailing-year sales."""
    return olap.top_products_per_country(inputs.flat_sales_facts(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales cube by country, quarter and category, with all subtotals."""
    facts = inputs.flat_sales_facts(spark, data_dir)
    cube = olap.sales_cube(
        facts.withColumn("category", keyword_category("description"))
    )
    return write_parquet(cube, new_scratch_path(spark, "sales-cube"))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by trailing-year sales and compute their cumulative revenue share."""
    return olap.revenue_concentration(inputs.flat_sales_facts(spark, data_dir))


def market_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly sales per country 12 months ahead, with seasonality for large markets."""
    return write_market_forecasts(
        inputs.raw_lines(spark, data_dir), new_scratch_path(spark, "forecast")
    )


def approx_line_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of quantity, unit price and line total per country."""
    measures = ["quantity", "unit_price", "total_sales"]
    return approximate_quartiles(
        inputs.sales_lines(spark, data_dir), "country", measures
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of invoices and customers per stock code."""
    return approximate_product_reach(inputs.sales_lines(spark, data_dir))


def _build_sales_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "sales-star"), SALES_STAR)
    warehouse.refresh(
        sales_star.build_sales_star(inputs.recent_sales_lines(spark, data_dir))
    )
    return warehouse
