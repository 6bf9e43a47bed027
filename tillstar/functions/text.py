"""Column functions for cleaning and searching strings."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.columns import ColumnOrName, column

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(value: ColumnOrName, null_text: str | None = None) -> Column:
    """Cast a value to string and trim Unicode whitespace, replacing null with ``null_text``."""
    text = column(value).cast("string")
    # Trimming a set of characters is slow, and most text starts and ends with printable ASCII.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_unpadded = text.between("!", "~") & last_byte.between(b"!", b"~")
    stripped = F.when(is_unpadded, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))
    return stripped if null_text is None else F.coalesce(stripped, F.lit(null_text))


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings, ignoring word boundaries."""
    return reduce(operator.or_, map(column(text).contains, substrings), F.lit(False))


def extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the trimmed text on a full regex match, else an empty string. Nulls stay null."""
    padding = f"[{WHITE_SPACE}]*+"
    return F.regexp_extract(column(text), rf"\A{padding}({pattern}){padding}\z", 1)
