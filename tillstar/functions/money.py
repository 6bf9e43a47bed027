"""Exact monetary sums that are independent of Spark's aggregation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.columns import ColumnOrName, column, quoted

EXACT_AMOUNT = "decimal(38,6)"


def to_exact_amount(amount_col: str) -> Column:
    """Cast an amount column to a decimal with scale 6. Non-finite values become null."""
    value = quoted(amount_col)
    # Spark casts a double to decimal via a string. Scaling to integer millionths is several times
    # faster, and gives the same result unless the amount is very large or near a rounding tie.
    return F.expr(f"""IF(typeof({value}) = 'double' AND abs({value}) < 1e8
                   AND abs({value} * 1e6 - rint({value} * 1e6)) < 0.25D,
               CAST(bigint(rint({value} * 1e6)) * 0.000001BD AS {EXACT_AMOUNT}),
               CAST({value} AS {EXACT_AMOUNT}))""")


def exact_sum(amount_col: str) -> Column:
    """Sum amounts as decimals with scale 6, ignoring null and non-finite values.

    The result can be summed again without losing precision, which makes pre-aggregation safe.
    """
    return F.sum(to_exact_amount(amount_col))


def round_to_cents(exact_amount: ColumnOrName) -> Column:
    """Round a decimal amount half away from zero to two places and cast it to double."""
    return F.round(column(exact_amount), 2).cast("double")


def sum_to_cents(amount_col: str) -> Column:
    """Sum amounts exactly, rounding only the final total to cents."""
    return round_to_cents(exact_sum(amount_col))
