"""Sanity checks whose results are stored alongside the tables they validate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillstar.core.frames import create_local_df
from tillstar.operators.warehouse.quality import enforce_checks
from tillstar.schemas import Schema
from tillstar.sources.exports import write_csv

CHECK_RESULTS_SCHEMA: Schema = {"check_name": "string", "passed": "boolean"}


def record_and_enforce_checks(
    spark: SparkSession, checks: Mapping[str, bool], output_dir: str, strict: bool
) -> None:
    """Write check results as CSV, then raise on failure, or only log it if not ``strict``."""
    write_csv(
        create_local_df(spark, checks.items(), CHECK_RESULTS_SCHEMA).coalesce(1),
        output_dir,
    )
    enforce_checks(checks, strict)
