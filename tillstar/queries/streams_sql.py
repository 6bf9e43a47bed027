"""DuckDB reference SQL for the queries in ``streams`` after all input has been processed."""

from tillstar.queries.audits_sql import BAD_AMOUNT, BAD_FLAG, NULL_KEY, REJECTION_REASON
from tillstar.queries.baskets_sql import GROCERY_RULES, SINGLE_ITEM_RULES
from tillstar.queries.clusters_sql import SQUARED_DISTANCE
from tillstar.queries.inputs_sql import (
    RETURNS_FACTS,
    SALES_LINES,
    SCALED_FLOWERS,
    sum_to_cents,
    per_feature,
)
from tillstar.queries.sales_sql import dominant_countries

STREAM_CLEAN_LINES = f"""
WITH {SALES_LINES}
SELECT *, 'clean' AS status FROM sales_lines
UNION ALL
SELECT *, NULL, {REJECTION_REASON} AS reason FROM invoice_lines WHERE reason IS NOT NULL
"""

STREAM_DAILY_COUNTRY_SALES = f"""
WITH {RETURNS_FACTS}
SELECT country, invoice_date::DATE AS sales_date, count(*) AS lines,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       {sum_to_cents("sales_amount")} AS net_sales
FROM returns_facts GROUP BY ALL
"""

STREAM_CUSTOMER_TOTALS = f"""
WITH {SALES_LINES}, homes AS ({dominant_countries("sales_lines")})
SELECT customer_id, homes.country, sum(quantity)::BIGINT AS total_quantity,
       sum(total_sales) AS total_sales, count(DISTINCT invoice_no) AS invoice_count,
       min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date
FROM sales_lines JOIN homes USING (customer_id) WHERE customer_id != -1 GROUP BY ALL
"""

STREAM_FACT_QUALITY = f"""
SELECT load_timestamp::DATE AS load_date, count(*) AS rows_checked,
       count(*) FILTER ({BAD_AMOUNT}) AS bad_amounts, count(*) FILTER ({NULL_KEY}) AS null_keys,
       count(*) FILTER ({BAD_FLAG}) AS bad_flags,
       count(product_key) FILTER (product_key NOT IN (SELECT product_key FROM stored_products))
           AS unknown_products
FROM stored_facts GROUP BY load_date
"""

_FITTED_SCALE_TEMPLATE = """coalesce(({0} - (SELECT min({0}) FROM complete))
    / (SELECT nullif(max({0}) - min({0}), 0) FROM complete), 0) AS {0}"""
STREAM_NEAREST_CENTER = f"""
WITH {SCALED_FLOWERS},
centers AS (SELECT class_name, {per_feature("avg({0}) AS {0}")} FROM scaled GROUP BY class_name),
arrivals AS (
    SELECT sample_id, {per_feature(_FITTED_SCALE_TEMPLATE)}
    FROM flower_samples WHERE {per_feature("isfinite({0})", " AND ")}
)
SELECT sample_id, class_name AS nearest_class, sqrt({SQUARED_DISTANCE}) AS distance
FROM arrivals a, centers b
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY distance, class_name) = 1
"""

STREAM_PAIR_RULES = f"WITH {GROCERY_RULES} {SINGLE_ITEM_RULES}"
