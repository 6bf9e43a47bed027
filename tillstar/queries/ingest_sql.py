"""DuckDB reference SQL for the ``ingest`` queries."""

from tillstar.queries.inputs_sql import RETURNS_FACTS, SALES_LINES, strip


def _parse_number_sql(column: str) -> str:
    trimmed = strip(column)
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}')
        AND abs(TRY_CAST({trimmed} AS DOUBLE)) < 1e15 THEN TRY_CAST({trimmed} AS DOUBLE) END"""


_ISO_DATE = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
_TYPED_CELLS = f"""
typed AS (
    SELECT *, {_parse_number_sql("quantity")} AS units, {_parse_number_sql("unit_price")} AS price,
           {_parse_number_sql("customer_id")} AS customer,
           CASE WHEN regexp_full_match({strip("invoice_date")}, '{_ISO_DATE}')
                THEN TRY_CAST({strip("invoice_date")} AS TIMESTAMP) END AS moment
    FROM invoice_cells WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
)"""

CLEAN_TEXT_CELLS = f"""
WITH {_TYPED_CELLS}
SELECT row_id, {strip("invoice_no")} AS invoice_no, {strip("stock_code")} AS stock_code,
       coalesce({strip("description")}, 'nan') AS description,
       trunc(coalesce(units, 0))::BIGINT AS quantity, moment AS invoice_date, price AS unit_price,
       CASE WHEN customer = trunc(customer) THEN customer::BIGINT ELSE -1 END AS customer_id,
       coalesce({strip("country")}, 'nan') AS country,
       trunc(coalesce(units, 0))::BIGINT * price AS total_sales
FROM typed
WHERE typed.quantity IS NOT NULL AND moment IS NOT NULL AND coalesce(units, 0) > -1 AND price > 0
"""

STRICT_TYPE_CHECK = f"""
WITH {_TYPED_CELLS}
SELECT row_id, column_name, raw_value
FROM (
    SELECT row_id, 'quantity' AS column_name, quantity AS raw_value, units = trunc(units) AS passes
    FROM typed
    UNION ALL SELECT row_id, 'customer_id', customer_id, customer = trunc(customer) FROM typed
    UNION ALL SELECT row_id, 'unit_price', unit_price, price IS NOT NULL FROM typed
    UNION ALL SELECT row_id, 'invoice_date', invoice_date, moment IS NOT NULL FROM typed)
WHERE raw_value IS NOT NULL AND passes IS NOT TRUE
"""

CLEAN_SALES_LINES = f"WITH {SALES_LINES} SELECT * FROM sales_lines"

CLEAN_LINES_WITH_RETURNS = f"WITH {RETURNS_FACTS} SELECT * FROM history_lines"

EXPORT_LINES_CSV = "SELECT * FROM invoice_lines"

EXPORT_INVOICES_JSON = f"""
WITH {RETURNS_FACTS}
SELECT invoice_no, min(invoice_date) AS invoice_date, count(*) AS line_count,
       list(struct_pack(row_id, stock_code, description, quantity) ORDER BY row_id) AS lines
FROM history_lines GROUP BY invoice_no
"""

EXPORT_INVOICE_PARTS_JSON = f"""
WITH {RETURNS_FACTS}
SELECT invoice_no, part_no, part_count, opened AS invoice_date, count(*) AS line_count,
       list(struct_pack(row_id, stock_code, description, quantity) ORDER BY row_id) AS lines
FROM (
    SELECT *, (row_number() OVER (invoice ORDER BY row_id) + 49) // 50 AS part_no,
           (count(*) OVER invoice + 49) // 50 AS part_count,
           min(invoice_date) OVER invoice AS opened
    FROM history_lines WINDOW invoice AS (PARTITION BY invoice_no))
GROUP BY invoice_no, part_no, part_count, opened
"""
