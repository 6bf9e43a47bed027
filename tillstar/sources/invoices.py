"""Read CSV or Parquet extracts of invoice lines into the declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.core.frames import (
    conform_to_schema,
    require_columns,
    normalise_column_names,
)
from tillstar.functions.dates import ISO_DATES, TextDates
from tillstar.operators.relational.numbering import number_in_file_order
from tillstar.operators.warehouse.cleaning import (
    coerce_cells,
    cast_cells_strictly,
    with_iso_dates,
)
from tillstar.schemas.inputs import INVOICE_LINES, REQUIRED_HEADERS, SHEET_HEADERS
from tillstar.sources.exports import read_csv, read_parquet

FILE_TYPES = ("parquet", "csv")
_REQUIRED_COLUMNS: Sequence[str] = [
    SHEET_HEADERS[header] for header in REQUIRED_HEADERS
]
_OPTIONAL_COLUMNS = dict.fromkeys(
    name for name in SHEET_HEADERS.values() if name not in _REQUIRED_COLUMNS
)


@dataclass(frozen=True)
class ExtractFormat:
    """An extract's file type (one of ``FILE_TYPES``) and the formats of its date strings."""

    file_type: str = "parquet"
    dates: TextDates = ISO_DATES

    def __post_init__(self) -> None:
        if self.file_type not in FILE_TYPES:
            raise ValueError(
                f"The file type has to be one of {FILE_TYPES}, not {self.file_type!r}"
            )


PARQUET = ExtractFormat("parquet")
CSV = ExtractFormat("csv")


def read_invoice_lines(
    spark: SparkSession,
    path: str,
    extract_format: ExtractFormat = PARQUET,
    strict: bool = False,
) -> DataFrame:
    """Read raw invoice lines and conform them to the ``INVOICE_LINES`` schema.

    Columns may use sheet headers or schema names; surrounding whitespace is ignored. Description,
    customer and country are optional. A missing ``row_id`` is generated in order of file name and
    row position. Numeric and date strings are coerced; with ``strict``, invalid values raise.
    """
    reader = read_csv if extract_format.file_type == "csv" else read_parquet
    raw_df = reader(spark, path)
    extract_df = normalise_column_names(raw_df, SHEET_HEADERS)
    require_columns(extract_df, _REQUIRED_COLUMNS)
    if "row_id" not in extract_df.columns:
        extract_df = normalise_column_names(
            number_in_file_order(raw_df, "row_id"), SHEET_HEADERS
        )
    string_cols = [name for name, dtype in extract_df.dtypes if dtype == "string"]
    if "invoice_date" in string_cols:
        extract_df = with_iso_dates(extract_df, extract_format.dates)
    typed_df = (
        cast_cells_strictly(extract_df, string_cols)
        if strict
        else coerce_cells(extract_df, string_cols)
    )
    return conform_to_schema(typed_df, INVOICE_LINES, _OPTIONAL_COLUMNS)
