"""Input views over a dataset directory, shared by the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.core.workspace import new_scratch_path
from tillstar.operators.associations.baskets import Baskets
from tillstar.operators.features.samples import Samples, samples_from_arrays
from tillstar.operators.features.scaling import min_max_scale
from tillstar.operators.warehouse.cleaning import (
    clean_lines_with_returns,
    clean_sales_lines,
    filter_dated_lines,
    filter_known_customers,
)
from tillstar.operators.warehouse.olap import with_periods
from tillstar.operators.warehouse.trailing_window import filter_trailing_year
from tillstar.sources.datasets import read_dataset_table
from tillstar.sources.workbooks import unpack_uploads

# As-of date for the built-in queries, fixed to keep their results reproducible.
REPORTING_DATE = date(2025, 8, 12)
EMBEDDING_WIDTH = 64


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_dataset_table(spark, data_dir, "invoice_lines")


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales lines for the full history."""
    return clean_sales_lines(raw_lines(spark, data_dir))


def recent_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales lines for the trailing year, including anonymous customers."""
    return filter_trailing_year(sales_lines(spark, data_dir), REPORTING_DATE)


def flat_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denormalized facts for the sales star schema, avoiding dimension joins."""
    return with_periods(filter_known_customers(recent_sales_lines(spark, data_dir)))


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned invoice lines for the full history, including returns."""
    return clean_lines_with_returns(raw_lines(spark, data_dir))


def flat_returns_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denormalized facts for the returns star schema."""
    return with_periods(filter_dated_lines(history_lines(spark, data_dir)))


def create_workbook_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the uploaded workbooks to a new scratch directory and return its path."""
    workbook_dir = new_scratch_path(spark, "workbooks")
    unpack_uploads(
        read_dataset_table(spark, data_dir, "invoice_workbooks"), workbook_dir
    )
    return workbook_dir


def load_flowers(spark: SparkSession, data_dir: str) -> Samples:
    """Load all flower samples, including incomplete ones."""
    return Samples.of(
        read_dataset_table(spark, data_dir, "flower_samples"), "sample_id", "class_name"
    )


def load_scaled_flowers(spark: SparkSession, data_dir: str) -> Samples:
    """Load the complete flower samples with features scaled to [0, 1]."""
    return min_max_scale(load_flowers(spark, data_dir).complete())


def embeddings(spark: SparkSession, data_dir: str) -> Samples:
    """Load the embeddings that have the expected dimension and only finite values."""
    df = read_dataset_table(spark, data_dir, "embeddings")
    return samples_from_arrays(
        df, "vec_id", "label", "embedding", EMBEDDING_WIDTH
    ).measured()


def grocery_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Load one basket per grocery receipt."""
    receipts = read_dataset_table(spark, data_dir, "grocery_baskets")
    return Baskets.from_lists(receipts, "basket_id", "item_names")
