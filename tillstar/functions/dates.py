"""Expressions for ``timestamp_ntz`` values, date keys and calendar attributes.

Nothing here depends on the session's time zone or locale.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.columns import ColumnOrName, column
from tillstar.functions.text import strip, extract_full_match

_YEAR = r"(?!0000)[0-9]{4}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
# yyyy-MM-dd with an optional HH:mm or HH:mm:ss. Spark's cast alone would also accept "2024-02".
_ISO_TIMESTAMP = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]{_TIME})?"
_SLASH_TIMESTAMP = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})( {_TIME})?"
# Layouts of manually entered dates, as (regex, replacement that produces year-month-day order).
DATE_LAYOUTS = {
    "iso": (_ISO_TIMESTAMP, "$0"),
    "month_first": (_SLASH_TIMESTAMP, "$3-$1-$2$4"),
    "day_first": (_SLASH_TIMESTAMP, "$3-$2-$1$4"),
    "month_only": (rf"{_YEAR}-[0-9]{{2}}", "$0-01"),
}


@dataclass(frozen=True)
class TextDates:
    """Accepted formats for date strings.

    The optional Spark datetime ``pattern`` is tried first, followed by each of the ``layouts``
    in order. ISO dates are always accepted.
    """

    layouts: Sequence[str] = ()
    pattern: str | None = None

    def __post_init__(self) -> None:
        if unknown := [name for name in self.layouts if name not in DATE_LAYOUTS]:
            raise ValueError(
                f"The date layouts {unknown} are not among {list(DATE_LAYOUTS)}"
            )

    def as_iso_text(self, text: ColumnOrName) -> Column:
        """Normalise matching dates to ISO for ``parse_timestamp``; leave other text unchanged."""
        text = as_iso_text(text, self.pattern) if self.pattern else column(text)
        return F.coalesce(
            *[parse_layout(text, name).cast("string") for name in self.layouts], text
        )


ISO_DATES = TextDates()


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date with an optional time as ``timestamp_ntz``; return null if invalid."""
    return extract_full_match(text, _ISO_TIMESTAMP).try_cast("timestamp_ntz")


def parse_layout(text: ColumnOrName, layout: str) -> Column:
    """Parse text as ``timestamp_ntz`` using one of ``DATE_LAYOUTS``; return null if invalid."""
    pattern, replacement = DATE_LAYOUTS[layout]
    normalised = F.regexp_replace(
        extract_full_match(text, pattern), pattern, replacement
    )
    return normalised.try_cast("timestamp_ntz")


def detect_layout(text: ColumnOrName, layouts: Sequence[str]) -> Column:
    """Return the first layout that parses the text to a valid timestamp, or "unreadable"."""
    matches = [F.when(parse_layout(text, name).isNotNull(), name) for name in layouts]
    return F.coalesce(*matches, F.lit("unreadable"))


def as_iso_text(text: ColumnOrName, pattern: str) -> Column:
    """Normalise text matching a Spark datetime pattern to ISO for ``parse_timestamp``.

    Non-matching text is left unchanged.
    """
    stripped = strip(text)
    # Use try_to_timestamp only for validation, since its result depends on the session time zone.
    is_parseable = F.try_to_timestamp(stripped, F.lit(pattern)).isNotNull()
    normalised = F.substring_index(F.to_timestamp_ntz(stripped, F.lit(pattern)), ".", 1)
    return F.when(is_parseable, normalised).otherwise(column(text))


def timestamp_literal(value: date) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime, or from a date at midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    day = F.to_date(column(timestamp))
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def is_date_key(key: ColumnOrName) -> Column:
    """Check whether an integer is a valid eight-digit yyyyMMdd date key."""
    digits = column(key).cast("string")
    iso_date = F.regexp_replace(digits, r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3")
    return parse_timestamp(iso_date).isNotNull()


def calendar_periods(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the ``year``, ``quarter`` and ``month`` columns that reports group by."""
    day = F.to_date(column(timestamp))
    return {"year": F.year(day), "quarter": F.quarter(day), "month": F.month(day)}


def calendar_attributes(
    timestamp: ColumnOrName, full_month_name: bool = False
) -> dict[str, Column]:
    """Return the attribute columns of a date dimension.

    Weekdays run from 1 (Monday) to 7 (Sunday). The week is the ISO week but the year is the
    calendar year, so 2024-12-30 is in year 2024 and week 1.
    """
    day = F.to_date(column(timestamp))
    day_of_week = F.weekday(day) + 1
    return {
        "date_key": date_key(day),
        **calendar_periods(day),
        "month_name": F.date_format(day, "MMMM" if full_month_name else "MMM"),
        "day": F.dayofmonth(day),
        "week_of_year": F.weekofyear(day),
        "day_of_week": day_of_week,
        "is_weekend": (day_of_week >= 6).cast("int"),
    }


def quarter_label(
    year: ColumnOrName = "year", quarter: ColumnOrName = "quarter"
) -> Column:
    """Format a year and quarter as a label such as ``2024-Q3``."""
    return F.concat_ws("-Q", column(year), column(quarter))


def month_label(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Format a year and month as a label such as ``2024-07``."""
    return F.concat_ws("-", column(year), F.lpad(column(month).cast("string"), 2, "0"))
