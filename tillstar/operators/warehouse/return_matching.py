"""Match return lines to the sales that they most likely reverse.

This is an as-of join that avoids a window partitioned by customer and product. A single
range-partitioned sort orders all sales and returns, and running totals give each return the
sequence number of the preceding sale. A skewed (customer, product) key is therefore never forced
into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.workspace import materialize
from tillstar.operators.relational.lookups import lookup
from tillstar.operators.relational.numbering import running_totals
from tillstar.operators.warehouse.cleaning import filter_dated_lines

_PURCHASE_KEY = ["customer_id", "stock_code"]


def match_returns(lines: DataFrame) -> DataFrame:
    """Compute ``units``, ``sale_row_id``, ``days_to_return`` and ``status`` per dated return.

    Each return matches the customer's latest sale of that stock code at or before the return, with
    ties broken by highest ``row_id``. The status is "anonymous" if there is no customer,
    "unmatched" if there is no sale, "excess" once the sale's cumulative returns exceed the quantity
    sold, and otherwise "matched". Expects the output of ``clean_lines_with_returns``.
    """
    dated_lines = filter_dated_lines(lines).select(
        "row_id", *_PURCHASE_KEY, "invoice_date", "quantity"
    )
    returns = materialize(dated_lines.where("quantity < 0"))
    return_keys = materialize(returns.select(*_PURCHASE_KEY).distinct())
    events = returns.union(
        lookup(dated_lines.where("quantity > 0"), return_keys, _PURCHASE_KEY)
    )
    ordered = running_totals(
        events,
        [*_PURCHASE_KEY, "invoice_date", F.col("quantity") < 0, "row_id"],
        sale_number=F.expr("int(quantity > 0)"),
        returned_so_far=F.expr("CAST(greatest(-quantity, 0) AS decimal(19,0))"),
    )
    sales = ordered.where("quantity > 0").selectExpr(
        *_PURCHASE_KEY,
        "sale_number",
        "row_id AS sale_row_id",
        "invoice_date AS sale_date",
        "returned_so_far + quantity AS covered_up_to",
    )
    joined = lookup(
        ordered.where("quantity < 0"), sales, [*_PURCHASE_KEY, "sale_number"], "left"
    )
    return joined.selectExpr(
        "row_id",
        *_PURCHASE_KEY,
        "-quantity AS units",
        "sale_row_id",
        "datediff(to_date(invoice_date), to_date(sale_date)) AS days_to_return",
        """CASE WHEN customer_id IS NULL THEN 'anonymous'
                WHEN sale_row_id IS NULL THEN 'unmatched'
                WHEN returned_so_far > covered_up_to THEN 'excess'
                ELSE 'matched' END AS status""",
    )
