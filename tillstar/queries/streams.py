"""Replay dataset tables through the streaming jobs in micro-batches and return the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.workspace import new_scratch_path
from tillstar.queries import inputs
from tillstar.schemas.inputs import DATASET_TABLES
from tillstar.sources.datasets import dataset_path, read_dataset_table
from tillstar.streaming.invoices import (
    CustomerTotals,
    DailyCountrySales,
    LineCleaner,
    WorkbookIngest,
)
from tillstar.streaming.mining import NearestCenterScorer, PairRuleTracker
from tillstar.streaming.quality import FactMonitor
from tillstar.streaming.runner import compute_files_per_batch, replay


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks from a watched directory and return ingestion statistics per workbook."""
    workbook_count = read_dataset_table(spark, data_dir, "invoice_workbooks").count()
    job = WorkbookIngest(
        spark,
        inputs.create_workbook_folder(spark, data_dir),
        new_scratch_path(spark, "ingest"),
    )
    job.start(
        files_per_batch=compute_files_per_batch(workbook_count)
    ).awaitTermination()
    return job.files().selectExpr(
        "workbook_id",
        "error IS NULL AS readable",
        "raw_lines",
        "clean_lines",
        "total_sales",
    )


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of clean and quarantined lines, with a ``status`` column."""
    job = LineCleaner(spark, new_scratch_path(spark, "clean-lines"))
    job.start(_replay_table(spark, data_dir, "invoice_lines")).awaitTermination()
    clean_df = job.clean_lines().withColumn("status", F.lit("clean"))
    rejected_df = job.rejected_lines().withColumnRenamed("reason", "status")
    return clean_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_daily_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales and returns per country, including late-arriving lines."""
    job = DailyCountrySales(spark, new_scratch_path(spark, "daily-sales"))
    job.start(_replay_table(spark, data_dir, "invoice_lines")).awaitTermination()
    return job.days()


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's totals, invoice count and most frequent country."""
    job = CustomerTotals(spark, new_scratch_path(spark, "customer-totals"))
    job.start(_replay_table(spark, data_dir, "invoice_lines")).awaitTermination()
    return job.customers()


def stream_fact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the stored facts per load date."""
    job = FactMonitor(spark, new_scratch_path(spark, "fact-quality"))
    products = read_dataset_table(spark, data_dir, "stored_products")
    job.start(
        _replay_table(spark, data_dir, "stored_facts"), products
    ).awaitTermination()
    return job.faults()


def stream_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive pairwise association rules from the running basket, item and pair counts."""
    job = PairRuleTracker(spark, new_scratch_path(spark, "pair-rules"))
    job.start(
        _replay_table(spark, data_dir, "grocery_baskets"), "item_names"
    ).awaitTermination()
    return job.rules()


def stream_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming sample to the nearest class centroid, using saved scaling parameters."""
    samples = inputs.load_flowers(spark, data_dir)
    job = NearestCenterScorer(spark, new_scratch_path(spark, "nearest-center"))
    job.fit(samples)
    job.start(
        samples.with_rows(_replay_table(spark, data_dir, "flower_samples"))
    ).awaitTermination()
    return job.assignments().withColumnRenamed("id", samples.id)


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay(spark, dataset_path(data_dir, table), DATASET_TABLES[table])
