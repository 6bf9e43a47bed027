"""Cast and clean raw invoice lines. Nothing here shuffles, so it also works on streams.

The sales star schema keeps only sales with a valid price. The returns star schema keeps nearly
all lines.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import with_columns_evaluated_once
from tillstar.errors import InvalidCellsError
from tillstar.functions.dates import (
    ISO_DATES,
    TextDates,
    detect_layout,
    parse_timestamp,
)
from tillstar.functions.numbers import finite_or_null, parse_number, parse_whole_number
from tillstar.functions.text import strip

# Placeholders for a missing customer id, text value and product description.
ANONYMOUS_CUSTOMER_ID = -1
NULL_TEXT = "nan"
UNKNOWN_DESCRIPTION = "Unknown"

_STRICT_PARSERS = {
    "quantity": parse_whole_number,
    "invoice_date": parse_timestamp,
    "unit_price": parse_number,
    "customer_id": parse_whole_number,
}
TYPED_COLUMNS = tuple(_STRICT_PARSERS)
_EXAMPLES_IN_ERROR = 5


def has_required_identifiers() -> Column:
    """Check that the invoice number and stock code are non-null. Blank strings are accepted."""
    return F.expr("invoice_no IS NOT NULL AND stock_code IS NOT NULL")


def _sales_rules() -> dict[str, Column]:
    """Return the validation rules for raw lines in priority order, keyed by rejection reason."""
    price = F.col("unit_price")
    is_complete = F.expr(
        "quantity IS NOT NULL AND invoice_date IS NOT NULL"
        " AND unit_price IS NOT NULL AND NOT isnan(unit_price)"
    )
    return {
        "missing_field": has_required_identifiers() & is_complete,
        "negative_quantity": F.col("quantity") >= 0,
        "bad_price": (price > 0) & (price < math.inf),
    }


def is_valid_sale() -> Column:
    """Combine all validation rules into a predicate that can be pushed down to the Parquet scan."""
    is_complete, is_not_return, has_valid_price = _sales_rules().values()
    return is_complete & is_not_return & has_valid_price


def rejection_reason() -> Column:
    """Return the name of the first rule a raw line fails, or null for a valid sale."""
    return F.coalesce(*[F.when(~rule, name) for name, rule in _sales_rules().items()])


def clean_sales_lines(lines: DataFrame, null_text: str = NULL_TEXT) -> DataFrame:
    """Filter to valid sales, trim text, fill nulls and add ``total_sales``.

    Duplicates and zero-quantity lines are kept.
    """
    return lines.where(is_valid_sale()).withColumns(
        {
            "invoice_no": _strip_identifier("invoice_no"),
            "stock_code": _strip_identifier("stock_code"),
            "description": strip("description", null_text),
            "customer_id": F.coalesce("customer_id", F.lit(ANONYMOUS_CUSTOMER_ID)),
            "country": strip("country", null_text),
            "total_sales": F.expr("quantity * unit_price"),
        }
    )


def filter_known_customers(sales_lines: DataFrame) -> DataFrame:
    """Exclude anonymous customers from cleaned sales lines."""
    return sales_lines.where(F.col("customer_id") != ANONYMOUS_CUSTOMER_ID)


def clean_lines_with_returns(lines: DataFrame) -> DataFrame:
    """Keep lines with the required identifiers, trim text, flag returns and add signed amounts."""
    cleaned = lines.where(has_required_identifiers()).withColumns(
        {
            "invoice_no": _strip_identifier("invoice_no"),
            "stock_code": _strip_identifier("stock_code"),
            "description": strip("description", UNKNOWN_DESCRIPTION),
            "unit_price": finite_or_null("unit_price"),
            "country": strip("country", NULL_TEXT),
        }
    )
    return cleaned.selectExpr(
        "*",
        "IF(quantity < 0, 1, 0) AS is_return",
        "quantity * unit_price AS sales_amount",
        "abs(quantity * unit_price) AS sales_amount_abs",
    )


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null invoice date, which fact rows require."""
    return lines.where("invoice_date IS NOT NULL")


def with_iso_dates(raw_df: DataFrame, date_formats: TextDates) -> DataFrame:
    """Normalize ``invoice_date`` strings to ISO format so they can be cast to timestamps."""
    if date_formats == ISO_DATES:
        return raw_df
    return with_columns_evaluated_once(
        raw_df, {"invoice_date": date_formats.as_iso_text("invoice_date")}
    )


def audit_date_parsing(raw_df: DataFrame, layouts: Sequence[str]) -> DataFrame:
    """Coerce raw values and add the ``raw_date``, its detected ``layout`` and a ``valid`` flag."""
    date_formats = TextDates(layouts)
    candidates = dict.fromkeys([*layouts, "iso"])
    annotated = raw_df.withColumns(
        {
            "raw_date": F.col("invoice_date"),
            "layout": detect_layout("invoice_date", list(candidates)),
        }
    )
    return coerce_cells(with_iso_dates(annotated, date_formats)).withColumn(
        "valid", is_valid_sale()
    )


def coerce_cells(
    raw_df: DataFrame, columns: Collection[str] = TYPED_COLUMNS
) -> DataFrame:
    """Leniently cast manually entered values in the ``TYPED_COLUMNS`` listed in ``columns``.

    A non-numeric quantity or price becomes 0, and a fractional quantity is truncated. An invalid
    date or customer id becomes null. Nulls are preserved.
    """

    def parse_number_or_zero(name: str) -> Column:
        return F.when(
            F.col(name).isNotNull(), F.coalesce(parse_number(name), F.lit(0.0))
        )

    parsers = {
        **_STRICT_PARSERS,
        "quantity": lambda name: parse_number_or_zero(name).cast("bigint"),
        "unit_price": parse_number_or_zero,
    }
    return with_columns_evaluated_once(
        raw_df, {name: parsers[name](name) for name in parsers if name in columns}
    )


def find_invalid_cells(
    raw_df: DataFrame, columns: Collection[str] = TYPED_COLUMNS
) -> DataFrame:
    """Return (row_id, column_name, raw_value) for each non-null value that fails to parse.

    Lines without the required identifiers are skipped.
    """
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(_STRICT_PARSERS[name](name).isNull(), F.col(name)).alias(
                "raw_value"
            ),
        )
        for name in columns
    ]
    results = raw_df.where(has_required_identifiers()).select(
        "row_id", F.inline(F.array(*checks))
    )
    return results.where("raw_value IS NOT NULL")


def cast_cells_strictly(
    raw_df: DataFrame, columns: Collection[str] = TYPED_COLUMNS
) -> DataFrame:
    """Validate raw values eagerly and cast them. Raises ``InvalidCellsError`` if any is invalid."""
    columns = [name for name in TYPED_COLUMNS if name in columns]
    if columns and (
        examples := find_invalid_cells(raw_df, columns).take(_EXAMPLES_IN_ERROR)
    ):
        details = "; ".join(
            f"row {row_id}, {name}: {value!r}" for row_id, name, value in examples
        )
        raise InvalidCellsError(f"Some cells cannot be typed, such as {details}")
    return with_columns_evaluated_once(
        raw_df, {name: _STRICT_PARSERS[name](name) for name in columns}
    )


def _strip_identifier(name: str) -> Column:
    # Nulls are already filtered out. A non-nullable result keeps a downstream join from
    # evaluating the strip a second time for its null check.
    return strip(name, null_text="")
