"""DuckDB SQL fragments that define the ``inputs`` views as CTEs."""


def strip(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def sum_to_cents(amount: str) -> str:
    """Build SQL that sums amounts exactly at six decimal places and rounds to cents."""
    return f"round(sum(({amount})::DECIMAL(38, 6)), 2)::DOUBLE"


def date_key(timestamp: str) -> str:
    """Build SQL that converts a timestamp to an integer yyyyMMdd date key."""
    return f"strftime({timestamp}, '%Y%m%d')::INT"


PERIODS = """year(invoice_date)::INT AS year, quarter(invoice_date)::INT AS quarter,
    month(invoice_date)::INT AS month"""

SALES_LINES = f"""
sales_lines AS (
    SELECT row_id, {strip("invoice_no")} AS invoice_no, {strip("stock_code")} AS stock_code,
           coalesce({strip("description")}, 'nan') AS description,
           quantity, invoice_date, unit_price, coalesce(customer_id, -1) AS customer_id,
           coalesce({strip("country")}, 'nan') AS country, quantity * unit_price AS total_sales
    FROM invoice_lines
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
      AND quantity >= 0 AND isfinite(unit_price) AND unit_price > 0
)"""

SALES_FACTS = f"""{SALES_LINES},
window_end AS (
    SELECT CASE WHEN max(invoice_date) < TIMESTAMP '2025-08-12' - INTERVAL 30 DAY
                THEN date_trunc('day', max(invoice_date)) ELSE TIMESTAMP '2025-08-12' END AS moment
    FROM sales_lines
),
in_window AS (
    SELECT * FROM sales_lines
    WHERE invoice_date BETWEEN (SELECT moment - INTERVAL 365 DAY FROM window_end)
                           AND (SELECT moment FROM window_end)
),
recent_lines AS (
    SELECT *, {PERIODS},
           CASE WHEN regexp_matches(upper(description), 'LED|LIGHT|LAMP|ELECTRIC|BATTERY')
                THEN 'Electronics' ELSE 'Other' END AS category
    FROM (SELECT * FROM in_window
          UNION ALL
          SELECT * FROM sales_lines WHERE NOT EXISTS (SELECT 1 FROM in_window))
),
sales_facts AS (SELECT * FROM recent_lines WHERE customer_id != -1)"""

RETURNS_FACTS = f"""
history_lines AS (
    SELECT *, coalesce(quantity < 0, false)::INT AS is_return,
           quantity * unit_price AS sales_amount, abs(quantity * unit_price) AS sales_amount_abs
    FROM (
        SELECT row_id, {strip("invoice_no")} AS invoice_no, {strip("stock_code")} AS stock_code,
               coalesce({strip("description")}, 'Unknown') AS description, quantity, invoice_date,
               CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price, customer_id,
               coalesce({strip("country")}, 'nan') AS country
        FROM invoice_lines WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL)
),
returns_facts AS (SELECT *, {PERIODS} FROM history_lines WHERE invoice_date IS NOT NULL)"""

FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def per_feature(template: str, separator: str = ", ") -> str:
    """Format the template with each feature's name ``{0}`` and index ``{1}``; join the results."""
    return separator.join(
        template.format(name, index) for index, name in enumerate(FEATURES)
    )


def unpivot_features_sql(table: str) -> str:
    """Build SQL that unpivots a table's feature columns to long format."""
    select_clause = (
        "SELECT sample_id, class_name, '{0}' AS feature, {1} AS place, {0} AS value"
    )
    return per_feature(f"{select_clause} FROM {table}", " UNION ALL ")


_MIN_MAX_SCALE_TEMPLATE = """CASE WHEN max({0}) OVER () > min({0}) OVER ()
    THEN ({0} - min({0}) OVER ()) / (max({0}) OVER () - min({0}) OVER ()) ELSE {0} * 0 END AS {0}"""
SCALED_FEATURES = per_feature(_MIN_MAX_SCALE_TEMPLATE)

SCALED_FLOWERS = f"""
complete AS (
    SELECT * FROM flower_samples
    WHERE class_name IS NOT NULL AND {per_feature("isfinite({0})", " AND ")}
),
scaled AS (SELECT sample_id, {SCALED_FEATURES}, class_name FROM complete),
shuffled AS (
    SELECT *, if(position <= floor(0.8 * count(*) OVER ()), 'train', 'test') AS split
    FROM (SELECT *, row_number() OVER (ORDER BY md5('42:' || sample_id), sample_id) AS position
          FROM scaled)
)"""
