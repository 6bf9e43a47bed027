"""Full refresh of the sales star schema. Idempotent, even after an interrupted run."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import create_counts_df
from tillstar.core.session import run_concurrently
from tillstar.core.workspace import materialize
from tillstar.functions.dates import ISO_DATES, TextDates
from tillstar.operators.warehouse.cleaning import (
    clean_sales_lines,
    coerce_cells,
    is_valid_sale,
    with_iso_dates,
)
from tillstar.operators.warehouse.sales_star import build_sales_star
from tillstar.operators.warehouse.trailing_window import trailing_windows
from tillstar.plans.sanity import record_and_enforce_checks
from tillstar.schemas.stars import (
    CUSTOMER_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    SALES_STAR,
    TIME_DIM,
)
from tillstar.sources.exports import write_json
from tillstar.sources.invoices import PARQUET, ExtractFormat, read_invoice_lines
from tillstar.sources.warehouse import Warehouse
from tillstar.sources.workbooks import read_workbook_folder

logger = logging.getLogger(__name__)

_DIMENSIONS = {"customers": CUSTOMER_DIM, "products": PRODUCT_DIM, "dates": TIME_DIM}


def load_sales_star(
    spark: SparkSession,
    input_path: str,
    location: str,
    as_of: date,
    extract_format: ExtractFormat = PARQUET,
    strict: bool = True,
) -> DataFrame:
    """Load the star schema from an extract of invoice lines; see ``refresh_sales_star``."""
    raw_lines = read_invoice_lines(spark, input_path, extract_format)
    return refresh_sales_star(raw_lines, location, as_of, strict)


def load_sales_star_from_workbooks(
    spark: SparkSession,
    input_dir: str,
    location: str,
    as_of: date,
    date_formats: TextDates = ISO_DATES,
    strict: bool = True,
) -> DataFrame:
    """Load the star schema from a directory of workbooks; see ``refresh_sales_star``.

    Workbooks that are unreadable or lack a required column do not fail the load. They are listed
    under ``rejected_workbooks`` in the warehouse. Lines whose date string matches none of the
    ``date_formats`` are dropped.
    """
    workbooks = read_workbook_folder(
        spark,
        input_dir,
        lambda cells: coerce_cells(with_iso_dates(cells, date_formats)),
    )
    raw_lines, _ = run_concurrently(
        spark,
        workbooks.ordered_cells,
        lambda: write_json(workbooks.rejected(), f"{location}/rejected_workbooks"),
    )
    return refresh_sales_star(raw_lines, location, as_of, strict)


def refresh_sales_star(
    raw_lines: DataFrame, location: str, as_of: date, strict: bool = True
) -> DataFrame:
    """Clean typed lines, filter to the year up to ``as_of`` and overwrite the star schema.

    Returns one row of counts for the ``raw``, ``cleaned`` and ``last_year`` stages and the stored
    ``customers``, ``products``, ``dates`` and ``fact`` rows. An empty dimension raises
    ``QualityCheckError`` and leaves existing tables unchanged, or is only logged if not ``strict``.
    Check results are always written to ``load_checks`` under ``location``.
    """
    spark = raw_lines.sparkSession
    warehouse = Warehouse(spark, location, SALES_STAR)
    daily_counts = materialize(_count_lines_by_day(raw_lines))
    [window] = trailing_windows(daily_counts.where("valid"), [as_of])
    load_filter = F.col("valid") & window.contains()
    stages = {"raw": F.lit(True), "cleaned": F.col("valid"), "last_year": load_filter}
    stage_counts_df = daily_counts.agg(
        *[
            F.sum(F.when(cond, F.col("lines"))).alias(name)
            for name, cond in stages.items()
        ]
    )
    lines = clean_sales_lines(raw_lines).where(window.contains())
    [stage_counts], tables = run_concurrently(
        spark,
        stage_counts_df.fillna(0).collect,
        lambda: build_sales_star(lines, days=daily_counts.where(load_filter)),
    )
    record_and_enforce_checks(
        spark,
        _check_dimensions_not_empty(spark, tables),
        f"{location}/load_checks",
        strict,
    )
    warehouse.refresh(tables)

    table_counts = warehouse.row_counts()
    counts = {
        **stage_counts.asDict(),
        **{name: table_counts[table.name] for name, table in _DIMENSIONS.items()},
        "fact": table_counts[SALES_FACT.name],
    }
    logger.info(
        "Loaded the sales star for %s to %s: %s", window.start, window.end, counts
    )
    return create_counts_df(spark, counts)


def _count_lines_by_day(raw_lines: DataFrame) -> DataFrame:
    """Return (valid, invoice_date, lines) for deriving the window, stage counts and time dimension.

    Windows end at midnight, so lines timestamped exactly at midnight are counted separately.
    """
    day = F.to_date("invoice_date")
    groups = raw_lines.groupBy(
        is_valid_sale().alias("valid"), day, F.col("invoice_date") == day
    )
    counts = groups.agg(
        F.min("invoice_date").alias("invoice_date"), F.count("*").alias("lines")
    )
    return counts.select("valid", "invoice_date", "lines")


def _check_dimensions_not_empty(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, bool]:
    names = [table.name for table in _DIMENSIONS.values()]
    first_rows = run_concurrently(spark, *[tables[name].first for name in names])
    named_rows = zip(names, first_rows, strict=True)
    return {f"{name} has rows": row is not None for name, row in named_rows}
