"""Customer segmentation by purchase behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.core.session import run_concurrently
from tillstar.operators.associations.segments import SEGMENTS, segment_customers
from tillstar.operators.warehouse.cleaning import clean_sales_lines
from tillstar.sources.exports import write_csv, write_parquet


def write_customer_segments(
    raw_lines: DataFrame, output_dir: str, k: int = SEGMENTS
) -> DataFrame:
    """Write centroids and sizes to ``segments``; write and return the segmented ``customers``."""
    spark = raw_lines.sparkSession
    segmentation = segment_customers(clean_sales_lines(raw_lines), k)
    segments = segmentation.clustering.to_table(spark).withColumnRenamed(
        "cluster", "segment"
    )
    customers, _ = run_concurrently(
        spark,
        lambda: write_parquet(segmentation.customers, f"{output_dir}/customers"),
        lambda: write_csv(segments, f"{output_dir}/segments"),
    )
    return customers
