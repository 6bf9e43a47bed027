"""Queries for invoice workbook ingestion, cleaning and export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.core.workspace import new_scratch_path
from tillstar.functions.dates import DATE_LAYOUTS
from tillstar.operators.warehouse import cleaning
from tillstar.operators.warehouse.grouping import (
    INVOICE_PART,
    INVOICE_RECORD,
    invoice_parts,
    invoice_records,
)
from tillstar.queries import inputs
from tillstar.schemas.inputs import INVOICE_LINES
from tillstar.sources.datasets import read_dataset_table
from tillstar.sources.exports import read_csv, read_json, write_csv, write_json
from tillstar.sources.workbooks import parse_workbooks, read_workbook_folder


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw cells with their source workbook and row, and list rejected files as JSON."""
    workbooks = read_workbook_folder(
        spark, inputs.create_workbook_folder(spark, data_dir)
    )
    write_json(workbooks.rejected(), new_scratch_path(spark, "rejected-workbooks"))
    return workbooks.cells().drop("file_name")


def workbook_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded workbook can be loaded, with the rejection reason if not."""
    uploads = read_dataset_table(spark, data_dir, "invoice_workbooks")
    return parse_workbooks(uploads).intake().drop("error")


def workbook_mixed_dates(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = tuple(DATE_LAYOUTS)
) -> DataFrame:
    """Parse each row's date with the first matching format and flag whether the line is valid."""
    cells = read_workbook_folder(
        spark, inputs.create_workbook_folder(spark, data_dir)
    ).cells()
    return cleaning.audit_date_parsing(cells, layouts).select(
        "workbook_id", "sheet_row", "raw_date", "layout", "invoice_date", "valid"
    )


def clean_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text cells into valid sales lines, coercing bad numbers and dropping bad dates."""
    cells = read_dataset_table(spark, data_dir, "invoice_cells")
    return cleaning.clean_sales_lines(cleaning.coerce_cells(cells))


def strict_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text cells that would cause ``cast_cells_strictly`` to fail a load."""
    return cleaning.find_invalid_cells(
        read_dataset_table(spark, data_dir, "invoice_cells")
    )


def clean_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales lines for the full history, with normalized text and line totals."""
    return inputs.sales_lines(spark, data_dir)


def clean_lines_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and return lines with non-null keys, normalized text and signed amounts."""
    return inputs.history_lines(spark, data_dir)


def export_lines_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw lines as CSV and read them back."""
    output_dir = new_scratch_path(spark, "lines-csv")
    write_csv(inputs.raw_lines(spark, data_dir), output_dir)
    return read_csv(spark, output_dir, INVOICE_LINES)


def export_invoices_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested JSON record per invoice and read the records back."""
    output_dir = new_scratch_path(spark, "invoices-json")
    write_json(invoice_records(inputs.history_lines(spark, data_dir)), output_dir)
    return read_json(spark, output_dir, INVOICE_RECORD)


def export_invoice_parts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export invoices as JSON records of up to 50 lines and read them back."""
    output_dir = new_scratch_path(spark, "invoice-parts-json")
    write_json(invoice_parts(inputs.history_lines(spark, data_dir)), output_dir)
    return read_json(spark, output_dir, INVOICE_PART)
