"""Select the trailing year of invoice lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import timestamp_literal

# The length of the window, and the age beyond which data counts as stale.
WINDOW_DAYS = 365
STALE_AFTER_DAYS = 30
_RECENT_DAYS = 90


@dataclass(frozen=True)
class TrailingWindow:
    """An inclusive range from 00:00 on ``start`` to 00:00 on ``end``; unbounded if ``keeps_all``."""

    as_of: date
    start: date | None
    end: date
    keeps_all: bool = False

    def contains(self) -> Column:
        """Return the window's filter predicate. The bounds are literals to allow data skipping."""
        if self.keeps_all:
            return F.lit(True)
        bounds = timestamp_literal(self.start), timestamp_literal(self.end)
        return F.col("invoice_date").between(*bounds)


def trailing_windows(
    lines: DataFrame,
    as_of_dates: Sequence[date],
    window_days: int = WINDOW_DAYS,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> list[TrailingWindow]:
    """Return the trailing window for each as-of date.

    A window ends at 00:00 on its as-of date. If the latest line is stale by then, it ends at 00:00
    on that line's date instead, which excludes the rest of that day. A window that would be empty
    falls back to all lines and starts on the earliest date.

    The last few months nearly always determine the bounds, so older files are read only if needed.
    """
    recent_cutoff = timestamp_literal(min(as_of_dates) - timedelta(days=_RECENT_DAYS))
    recent_bounds = _first_and_last_day(
        lines.where(F.col("invoice_date") >= recent_cutoff)
    )

    @cache
    def get_older_bounds() -> list[date]:
        return _first_and_last_day(lines.where(F.col("invoice_date") < recent_cutoff))

    def build_window(as_of: date) -> TrailingWindow:
        latest = max(recent_bounds or get_older_bounds(), default=as_of)
        end = latest if (as_of - latest).days > stale_after_days else as_of
        window = TrailingWindow(as_of, end - timedelta(days=window_days), end)
        contains_recent_day = any(window.start <= day < end for day in recent_bounds)
        if contains_recent_day or not lines.where(window.contains()).isEmpty():
            return window
        earliest = min(get_older_bounds() or recent_bounds, default=None)
        return TrailingWindow(as_of, earliest, end, keeps_all=True)

    return [build_window(as_of) for as_of in as_of_dates]


def filter_trailing_year(lines: DataFrame, as_of: date) -> DataFrame:
    """Filter lines to the trailing window for the given as-of date."""
    [window] = trailing_windows(lines, [as_of])
    return lines.where(window.contains())


def describe_windows(lines: DataFrame, windows: Sequence[TrailingWindow]) -> DataFrame:
    """Return each window's bounds, line count and timestamp range, computed in a single pass."""

    def build_summary(window: TrailingWindow) -> Column:
        date_in_window = F.when(window.contains(), F.col("invoice_date"))
        start = timestamp_literal(window.start) if window.start else F.lit(None)
        return F.struct(
            F.to_date(timestamp_literal(window.as_of)).alias("as_of"),
            start.cast("timestamp_ntz").alias("window_start"),
            timestamp_literal(window.end).alias("window_end"),
            F.count(date_in_window).alias("lines"),
            F.min(date_in_window).alias("first_line"),
            F.max(date_in_window).alias("last_line"),
        )

    summaries = lines.agg(F.array(*map(build_summary, windows)).alias("windows"))
    return summaries.select(F.inline("windows"))


def _first_and_last_day(lines: DataFrame) -> list[date]:
    """Return the earliest and latest invoice dates, or an empty list if there are none."""
    [bounds] = lines.selectExpr(
        "to_date(min(invoice_date))", "to_date(max(invoice_date))"
    ).collect()
    return [day for day in bounds if day is not None]
