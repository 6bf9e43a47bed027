"""DuckDB reference SQL for the queries in ``audits``."""

from tillstar.queries.inputs_sql import SALES_FACTS, SALES_LINES, sum_to_cents
from tillstar.queries.returns_sql import DIMENSIONS, GIFT_CATEGORY
from tillstar.schemas.inputs import DATASET_TABLES

BAD_AMOUNT = "NOT isnan(sales_amount) AND NOT isnan(unit_price) AND sales_amount != quantity * unit_price"
NULL_KEY = "list_count([date_key, product_key, customer_key, geography_key]) < 4"
BAD_FLAG = (
    "(sign(quantity) = -1 AND is_return = 0) OR (sign(quantity) = 1 AND is_return = 1)"
)
IS_OUTLIER = (
    "(value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9)"
)
QUARTILES = """quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3"""


def _missing_values_sql(table: str) -> str:
    conditions = {
        name: (
            f"coalesce(isnan({name}), true)" if dtype == "double" else f"{name} IS NULL"
        )
        for name, dtype in DATASET_TABLES[table].items()
    }
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
                   count(*) FILTER ({is_missing}) AS missing, count(*) AS total_rows,
                   count(*) FILTER (NOT ({" OR ".join(conditions.values())})) AS complete_rows
            FROM {table}""" for name, is_missing in conditions.items()
    )


def _key_violations_sql(table: str, key: str, violation: str, condition: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS column_name, '{violation}' AS problem, *
        FROM (SELECT {key}::BIGINT AS key_value, count(*) AS row_count FROM {table} GROUP BY 1)
        WHERE key_value IS NOT NULL AND {condition}"""


def _orphan_keys_sql(table: str, key: str, dimension: str) -> str:
    return _key_violations_sql(
        table, key, "orphan", f"key_value NOT IN (SELECT {key} FROM {dimension})"
    )


MISSING_VALUE_COUNTS = f"""
{_missing_values_sql("invoice_lines")} UNION ALL {_missing_values_sql("flower_samples")}
"""

FACT_QUALITY_CHECKS = f"""
SELECT 'amount_consistency' AS check_name, count(*) FILTER ({BAD_AMOUNT}) AS violations,
       count(*) AS rows_checked
FROM stored_facts
UNION ALL SELECT 'null_fks', count(*) FILTER ({NULL_KEY}), count(*) FROM stored_facts
UNION ALL SELECT 'return_flag', count(*) FILTER ({BAD_FLAG}), count(*) FROM stored_facts
"""

_INVALID_DATE_KEY = """(key_value NOT BETWEEN 10000000 AND 99999999
    OR try_strptime(key_value::VARCHAR, '%Y%m%d') IS NULL)"""
STAR_KEY_AUDIT = f"""
{_key_violations_sql("stored_facts", "fact_sales_key", "duplicate", "row_count > 1")}
UNION ALL {_key_violations_sql("stored_products", "product_key", "duplicate", "row_count > 1")}
UNION ALL {_key_violations_sql("stored_customers", "customer_key", "duplicate", "row_count > 1")}
UNION ALL {_key_violations_sql("stored_geographies", "geography_key", "duplicate", "row_count > 1")}
UNION ALL {_orphan_keys_sql("stored_facts", "product_key", "stored_products")}
UNION ALL {_orphan_keys_sql("stored_facts", "customer_key", "stored_customers")}
UNION ALL {_orphan_keys_sql("stored_facts", "geography_key", "stored_geographies")}
UNION ALL {_orphan_keys_sql("stored_customers", "geography_key", "stored_geographies")}
UNION ALL {_key_violations_sql("stored_facts", "date_key", "bad_date", _INVALID_DATE_KEY)}
"""

STORED_SALES_STAR_CHECKS = f"""
SELECT 'key_problems' AS check_name, count(*) AS violations FROM (
    {_key_violations_sql("star_sales", "fact_id", "duplicate", "row_count > 1")}
    UNION ALL {_key_violations_sql("star_customers", "customer_key", "duplicate", "row_count > 1")}
    UNION ALL {_key_violations_sql("star_products", "product_key", "duplicate", "row_count > 1")}
    UNION ALL {_key_violations_sql("star_dates", "date_key", "duplicate", "row_count > 1")}
    UNION ALL {_orphan_keys_sql("star_sales", "customer_key", "star_customers")}
    UNION ALL {_orphan_keys_sql("star_sales", "product_key", "star_products")}
    UNION ALL {_orphan_keys_sql("star_sales", "date_key", "star_dates")}
    UNION ALL {_key_violations_sql("star_sales", "date_key", "bad_date", _INVALID_DATE_KEY)}
    UNION ALL {_key_violations_sql("star_dates", "date_key", "bad_date", _INVALID_DATE_KEY)})
UNION ALL SELECT 'line_totals', count(*) FROM star_sales
    WHERE total_sales IS DISTINCT FROM quantity * unit_price
UNION ALL SELECT 'negative_sales', count(*) FROM star_sales WHERE total_sales < 0
UNION ALL SELECT 'customer_totals', count(*) FROM star_customers c
    WHERE customer_total_quantity IS DISTINCT FROM
          (SELECT sum(quantity) FROM star_sales s WHERE s.customer_key = c.customer_key)
UNION ALL SELECT 'empty_customer_dim', (count(*) = 0)::BIGINT FROM star_customers
UNION ALL SELECT 'empty_product_dim', (count(*) = 0)::BIGINT FROM star_products
UNION ALL SELECT 'empty_time_dim', (count(*) = 0)::BIGINT FROM star_dates
UNION ALL SELECT 'empty_sales_fact', (count(*) = 0)::BIGINT FROM star_sales
"""

REJECTION_REASON = """CASE
    WHEN invoice_no IS NULL OR stock_code IS NULL OR quantity IS NULL OR invoice_date IS NULL
         OR unit_price IS NULL OR isnan(unit_price) THEN 'missing_field'
    WHEN quantity < 0 THEN 'negative_quantity'
    WHEN unit_price <= 0 OR isinf(unit_price) THEN 'bad_price' END"""

LOAD_RECONCILIATION = f"""
WITH {SALES_FACTS},
outcomes AS (
    SELECT quantity, coalesce({REJECTION_REASON}, CASE
        WHEN row_id IN (SELECT row_id FROM sales_facts) THEN 'loaded'
        WHEN row_id IN (SELECT row_id FROM recent_lines) THEN 'anonymous'
        ELSE 'outside_window' END) AS outcome
    FROM invoice_lines
)
SELECT outcome, count(*) AS lines, sum(coalesce(quantity, 0))::BIGINT AS units
FROM outcomes GROUP BY outcome
"""

RECATEGORISED_PRODUCTS = f"""
WITH {DIMENSIONS}
SELECT stock_code, {GIFT_CATEGORY} AS own_category, category AS booked_category,
       count(*) AS lines, {sum_to_cents("sales_amount")} AS net_sales
FROM returns_facts JOIN newest_products USING (stock_code)
WHERE own_category != booked_category GROUP BY ALL
"""

PRODUCT_PRICE_OUTLIERS = f"""
WITH {SALES_LINES},
prices AS (SELECT stock_code, unit_price AS value FROM sales_lines),
quartiles AS (SELECT stock_code, {QUARTILES} FROM prices GROUP BY stock_code)
SELECT stock_code, count(*) AS lines, q1, median, q3, count(*) FILTER ({IS_OUTLIER}) AS outliers
FROM prices JOIN quartiles USING (stock_code) GROUP BY stock_code, q1, median, q3
"""
