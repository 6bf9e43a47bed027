"""DuckDB reference SQL for the queries in ``returns``."""

from tillstar.queries.inputs_sql import RETURNS_FACTS, sum_to_cents, date_key

_AMOUNT = sum_to_cents("sales_amount")

GIFT_CATEGORY = """CASE
    WHEN description ILIKE '%mug%' THEN 'Mugs' WHEN description ILIKE '%bag%' THEN 'Bags'
    WHEN description ILIKE '%card%' THEN 'Cards' WHEN description ILIKE '%candle%' THEN 'Candles'
    ELSE 'Other' END"""

DIMENSIONS = f"""{RETURNS_FACTS},
days AS (
    SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY))
           ::DATE AS full_date
    FROM returns_facts
),
geographies AS (
    SELECT row_number() OVER (ORDER BY country) AS geography_key, country
    FROM history_lines GROUP BY country
),
products AS (
    SELECT row_number() OVER (ORDER BY min(row_id)) AS product_key, stock_code, description,
           {GIFT_CATEGORY} AS category
    FROM history_lines GROUP BY stock_code, description
),
newest_products AS (
    SELECT stock_code, max(product_key) AS product_key, arg_max(category, product_key) AS category
    FROM products GROUP BY stock_code
),
customers AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, *
    FROM (SELECT customer_id, country FROM history_lines WHERE customer_id IS NOT NULL
          GROUP BY customer_id, country
          QUALIFY row_number() OVER (
              PARTITION BY customer_id ORDER BY count(*) DESC, min(row_id)) = 1)
)"""

RETURNS_STAR_LOAD = f"""
WITH {DIMENSIONS}
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM days
UNION ALL SELECT 'dim_geography', count(*) FROM geographies
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_customer', count(*) + 1 FROM customers
UNION ALL SELECT 'fact_sales', count(*) FROM returns_facts
"""

CALENDAR_DIM = f"""
WITH {DIMENSIONS}
SELECT {date_key("full_date")} AS date_key, full_date, day(full_date)::INT AS day,
       month(full_date)::INT AS month, monthname(full_date) AS month_name,
       quarter(full_date)::INT AS quarter, year(full_date)::INT AS year,
       week(full_date)::INT AS week_of_year, isodow(full_date)::INT AS day_of_week,
       (isodow(full_date) > 5)::INT AS is_weekend
FROM days
"""

GEOGRAPHY_DIM = f"WITH {DIMENSIONS} SELECT *, NULL::VARCHAR AS region FROM geographies"

CUSTOMER_GEOGRAPHY_DIM = f"""
WITH {DIMENSIONS}
SELECT customer_key, customer_id, customer_name, NULL::VARCHAR AS gender, NULL::INT AS birth_year,
       geography_key, NULL::INT AS customer_since_date_key, 'Retail' AS segment
FROM (SELECT customer_key, customer_id, NULL::VARCHAR AS customer_name, geography_key
      FROM customers JOIN geographies USING (country)
      UNION ALL SELECT 0, NULL, 'Anonymous', min(geography_key) FROM geographies)
"""

PRODUCT_CATALOG_DIM = f"""
WITH {DIMENSIONS}
SELECT *, NULL::VARCHAR AS subcategory, 'each' AS unit_of_measure,
       NULL::INT AS first_sale_date_key, 1 AS is_active
FROM products
"""

RETURNS_FACT_WITHOUT_LOAD_TIME = f"""
WITH {DIMENSIONS}
SELECT row_number() OVER (ORDER BY row_id) AS fact_sales_key,
       {date_key("invoice_date")} AS date_key,
       product_key, coalesce(customer_key, 0) AS customer_key, geography_key, invoice_no, quantity,
       unit_price, sales_amount, sales_amount_abs, is_return
FROM returns_facts JOIN newest_products USING (stock_code) JOIN geographies USING (country)
LEFT JOIN customers USING (customer_id)
"""

GROSS_SALES_BY_CATEGORY_QUARTER = f"""
WITH {DIMENSIONS}
SELECT year, quarter, category, {_AMOUNT} AS total_sales
FROM returns_facts JOIN newest_products USING (stock_code) WHERE is_return = 0 GROUP BY ALL
"""

RETURN_RATE_BY_CATEGORY = f"""
WITH {DIMENSIONS}
SELECT *, ((units_returned::HUGEINT * 20000 + units_sold) // (2 * nullif(units_sold, 0))) / 10000
          AS return_rate
FROM (SELECT category, sum(greatest(-quantity, 0))::BIGINT AS units_returned,
             sum(greatest(quantity, 0))::BIGINT AS units_sold
      FROM returns_facts JOIN newest_products USING (stock_code) GROUP BY ALL)
"""

NET_SALES_BY_GEOGRAPHY = f"""
WITH {RETURNS_FACTS}
SELECT country, year, quarter, {_AMOUNT} AS net_sales,
       (row_number() OVER (ORDER BY country, year, quarter))::INT AS position
FROM returns_facts GROUP BY country, year, quarter
"""

MONTHLY_SALES_YEAR_OVER_YEAR = f"""
WITH {RETURNS_FACTS},
months AS (SELECT country, year, month, {_AMOUNT} AS net_sales FROM returns_facts GROUP BY ALL)
SELECT this.*, prior.net_sales AS prior_sales,
       (this.net_sales - prior.net_sales) / nullif(abs(prior.net_sales), 0) AS change_rate
FROM months this LEFT JOIN months prior
  ON prior.country = this.country AND prior.month = this.month AND prior.year = this.year - 1
"""

_STORED_GEOGRAPHY_KEYS = """
SELECT country, max(geography_key) AS geography_key FROM stored_geographies GROUP BY ALL"""

LOOKUP_STORED_KEYS = f"""
WITH {RETURNS_FACTS}
SELECT row_id, {date_key("invoice_date")} AS date_key, product_key,
       coalesce(customer_key, 0) AS customer_key, geography_key
FROM returns_facts
JOIN (SELECT stock_code, max(product_key) AS product_key FROM stored_products GROUP BY ALL)
     USING (stock_code)
JOIN ({_STORED_GEOGRAPHY_KEYS}) USING (country)
LEFT JOIN (SELECT customer_id, max(customer_key) AS customer_key FROM stored_customers GROUP BY ALL)
     USING (customer_id)
"""

PRODUCT_DIM_MERGE = f"""
WITH {DIMENSIONS}
SELECT DISTINCT *, 'kept' AS action FROM stored_products
UNION ALL
SELECT (SELECT coalesce(max(product_key), 0) FROM stored_products)
           + row_number() OVER (ORDER BY product_key),
       stock_code, description, 'inserted'
FROM products ANTI JOIN stored_products USING (stock_code, description)
"""

CUSTOMER_DIM_UPSERT = f"""
WITH {DIMENSIONS},
arrivals AS (
    SELECT customer_id, geography_key AS new_key
    FROM customers LEFT JOIN ({_STORED_GEOGRAPHY_KEYS}) USING (country)
),
stored AS (
    SELECT * FROM stored_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY customer_key DESC, geography_key DESC NULLS LAST) = 1
)
SELECT customer_id, customer_key, coalesce(new_key, geography_key) AS geography_key,
       CASE WHEN new_key IS NOT NULL AND new_key IS DISTINCT FROM stored.geography_key
            THEN 'updated' ELSE 'kept' END AS action
FROM stored LEFT JOIN arrivals USING (customer_id)
UNION ALL
SELECT customer_id,
       (SELECT coalesce(max(customer_key), 0) FROM stored_customers)
           + row_number() OVER (ORDER BY customer_id),
       new_key, 'inserted'
FROM arrivals ANTI JOIN stored USING (customer_id)
"""

FACT_INCREMENTAL_LOAD = f"""
WITH {RETURNS_FACTS}
SELECT year, month, count(*) AS lines, sum(is_return)::BIGINT AS return_lines,
       {_AMOUNT} AS net_sales
FROM returns_facts GROUP BY ALL
"""

MATCH_RETURNS_TO_SALES = f"""
WITH {RETURNS_FACTS},
traced AS (
    SELECT r.*, s.row_id AS sale_row_id, s.invoice_date AS sale_date, s.quantity AS sold
    FROM returns_facts r LEFT JOIN returns_facts s
      ON s.quantity > 0 AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code
     AND s.invoice_date <= r.invoice_date
    WHERE r.quantity < 0
    QUALIFY row_number() OVER (
        PARTITION BY r.row_id ORDER BY s.invoice_date DESC, s.row_id DESC) = 1
)
SELECT row_id, customer_id, stock_code, -quantity AS units, sale_row_id,
       (invoice_date::DATE - sale_date::DATE)::INT AS days_to_return,
       CASE WHEN customer_id IS NULL THEN 'anonymous'
            WHEN sale_row_id IS NULL THEN 'unmatched'
            WHEN sum(-quantity) OVER (PARTITION BY sale_row_id ORDER BY invoice_date, row_id) > sold
            THEN 'excess' ELSE 'matched' END AS status
FROM traced
"""
