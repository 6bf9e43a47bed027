"""Expressions for parsing manually entered numbers and detecting NaN and infinity."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.columns import ColumnOrName, column, quoted
from tillstar.functions.text import extract_full_match

# Stricter than Spark's cast, which also accepts "7.5d", "inf" and "NaN".
_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# A double represents every integer below this magnitude exactly.
_NUMBER_LIMIT = 1e15


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite, propagating nulls.

    NaN returns false because Spark orders it above infinity.
    """
    return F.abs(column(value)) < math.inf


def all_finite(col_names: Iterable[str]) -> Column:
    """Check whether all of the given columns are finite."""
    return F.expr(
        " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in col_names)
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a double; return null if invalid or out of range."""
    number = extract_full_match(text, _NUMBER).try_cast("double")
    return F.when(F.abs(number) < _NUMBER_LIMIT, number)


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse an integral value, such as ``17.0`` or ``1e2``, as a long; return null otherwise."""
    number = parse_number(text)
    return F.when(number % 1 == 0, number.cast("bigint"))
