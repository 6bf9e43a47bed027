"""DuckDB reference SQL for the queries in ``sales``."""

from tillstar.queries.inputs_sql import SALES_FACTS, SALES_LINES, sum_to_cents, date_key

_SALES = sum_to_cents("total_sales")


def dominant_countries(lines: str) -> str:
    """Return SQL for each customer's most frequent country, breaking ties alphabetically."""
    return f"""SELECT customer_id, country FROM {lines} GROUP BY customer_id, country
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1"""


SALES_STAR_LOAD = f"""
WITH {SALES_FACTS}
SELECT (SELECT count(*) FROM invoice_lines) AS raw, (SELECT count(*) FROM sales_lines) AS cleaned,
       count(*) AS last_year, count(DISTINCT nullif(customer_id, -1)) AS customers,
       count(DISTINCT (stock_code, description)) AS products,
       count(DISTINCT invoice_date::DATE) AS dates, count(nullif(customer_id, -1)) AS fact
FROM recent_lines
"""

SALES_OLAP_REPORT = f"""
WITH {SALES_FACTS}
SELECT 'rollup' AS report, country AS member, year || '-Q' || quarter AS period,
       {_SALES} AS total_sales
FROM sales_facts GROUP BY ALL
UNION ALL
SELECT 'drilldown', country, strftime(invoice_date, '%Y-%m'), sum(total_sales)
FROM sales_facts WHERE country = 'United Kingdom' GROUP BY ALL
UNION ALL
SELECT 'slice', category, 'all', {_SALES} FROM sales_facts GROUP BY ALL
UNION ALL
(SELECT 'top_countries', country, 'all', {_SALES} AS sales
 FROM sales_facts GROUP BY ALL ORDER BY sales DESC, country LIMIT 12)
"""

SALES_STAR_CHECKS = f"""
SELECT unnest(['key_problems', 'line_totals', 'negative_sales', 'customer_totals',
               'empty_customer_dim', 'empty_product_dim', 'empty_time_dim', 'empty_sales_fact'])
           AS check_name,
       unnest([0, 0, 0, 0] || [customers = 0, products = 0, dates = 0, fact = 0]::BIGINT[])
           AS violations
FROM ({SALES_STAR_LOAD})
"""

WAREHOUSE_SQL = f"""
WITH {SALES_FACTS}, homes AS ({dominant_countries("sales_facts")})
SELECT isodow(invoice_date)::INT AS day_of_week, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT customer_id) AS customers, {_SALES} AS total_sales
FROM sales_facts JOIN homes USING (customer_id)
WHERE homes.country = 'United Kingdom' AND category = 'Electronics' GROUP BY ALL
"""

TRAILING_YEAR_WINDOW = f"""
WITH {SALES_LINES},
ends AS (
    SELECT as_of, (
        SELECT CASE WHEN max(invoice_date) < as_of - INTERVAL 30 DAY
                    THEN max(invoice_date)::DATE ELSE as_of END
        FROM sales_lines)::TIMESTAMP AS window_end
    FROM (VALUES (DATE '2025-08-12'), (DATE '2025-01-01'), (DATE '2020-01-01')) dates(as_of)
),
windows AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM sales_lines
        WHERE invoice_date BETWEEN window_end - INTERVAL 365 DAY AND window_end) AS is_empty
    FROM ends
)
SELECT as_of,
       CASE WHEN is_empty THEN min(invoice_date)::DATE::TIMESTAMP
            ELSE window_end - INTERVAL 365 DAY END AS window_start,
       window_end, count(invoice_date) AS lines,
       min(invoice_date) AS first_line, max(invoice_date) AS last_line
FROM windows LEFT JOIN sales_lines
  ON is_empty OR invoice_date BETWEEN window_end - INTERVAL 365 DAY AND window_end
GROUP BY as_of, window_end, is_empty
"""

CUSTOMER_DIM = f"""
WITH {SALES_FACTS}, homes AS ({dominant_countries("sales_facts")})
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
       customer_id AS customer_id_original, homes.country,
       sum(quantity)::BIGINT AS customer_total_quantity, sum(total_sales) AS customer_total_sales,
       count(DISTINCT invoice_no) AS invoice_count,
       min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date
FROM sales_facts JOIN homes USING (customer_id) GROUP BY customer_id, homes.country
"""

PRODUCT_DIM = f"""
WITH {SALES_FACTS}
SELECT row_number() OVER (ORDER BY stock_code, description) AS product_key,
       stock_code, description, category,
       sum(quantity)::BIGINT AS product_total_quantity, sum(total_sales) AS product_total_sales,
       count(DISTINCT invoice_no) AS distinct_invoices,
       min(invoice_date) AS first_sale_date, max(invoice_date) AS last_sale_date
FROM recent_lines GROUP BY stock_code, description, category
"""

TIME_DIM = f"""
WITH {SALES_FACTS}
SELECT DISTINCT {date_key("invoice_date")} AS date_key, invoice_date::DATE AS date, year, quarter,
       month, strftime(invoice_date, '%b') AS month_name, day(invoice_date)::INT AS day,
       isodow(invoice_date)::INT AS day_of_week, (isodow(invoice_date) > 5)::INT AS is_weekend
FROM recent_lines
"""

SALES_FACT = f"""
WITH {SALES_FACTS}
SELECT row_number() OVER (ORDER BY row_id) AS fact_id, invoice_no, product_key,
       dense_rank() OVER (ORDER BY customer_id) AS customer_key,
       {date_key("invoice_date")} AS date_key, quantity, unit_price, total_sales, country
FROM (SELECT *, dense_rank() OVER (ORDER BY stock_code, description) AS product_key
      FROM recent_lines)
WHERE customer_id != -1
"""

SALES_BY_COUNTRY_QUARTER = f"""
WITH {SALES_FACTS}
SELECT country, year, quarter, {_SALES} AS total_sales FROM sales_facts GROUP BY ALL
"""

COUNTRY_MONTHLY_SALES = f"""
WITH {SALES_FACTS}
SELECT year, month, sum(total_sales) AS monthly_sales
FROM sales_facts WHERE country = 'United Kingdom' GROUP BY ALL
"""

SALES_BY_CATEGORY = f"""
WITH {SALES_FACTS} SELECT category, {_SALES} AS total_sales FROM sales_facts GROUP BY ALL
"""

TOP_COUNTRIES = f"""
WITH {SALES_FACTS}
SELECT (row_number() OVER (ORDER BY total_sales DESC, country))::INT AS rank, *
FROM (SELECT country, {_SALES} AS total_sales FROM sales_facts GROUP BY ALL)
QUALIFY rank <= 12
"""

TOP_PRODUCTS_PER_COUNTRY = f"""
WITH {SALES_FACTS}
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY total_sales DESC, stock_code))::INT
           AS rank,
       stock_code, total_sales
FROM (SELECT country, stock_code, {_SALES} AS total_sales FROM sales_facts GROUP BY ALL)
QUALIFY rank <= 5
"""

SALES_CUBE = f"""
WITH {SALES_FACTS}
SELECT grouping(f.country, f.period, f.category)::INT AS level,
       coalesce(f.country, 'ALL') AS country,
       coalesce(f.period, 'ALL') AS period, coalesce(f.category, 'ALL') AS category,
       {_SALES} AS total_sales
FROM (SELECT *, year || '-Q' || quarter AS period FROM sales_facts) f
GROUP BY CUBE (f.country, f.period, f.category) HAVING count(*) > 0
"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
WITH {SALES_FACTS}
SELECT *, row_number() OVER ranking AS rank,
       sum(total_sales) OVER ranking / nullif(sum(total_sales) OVER (), 0) AS cumulative_share
FROM (SELECT customer_id, {_SALES} AS total_sales FROM sales_facts GROUP BY ALL)
WINDOW ranking AS (ORDER BY total_sales DESC, customer_id)
"""

MARKET_SALES_FORECAST = f"""
WITH {SALES_LINES},
sold AS (
    SELECT country, 12 * year(invoice_date) + month(invoice_date) - 1 AS period,
           sum(total_sales) AS sales
    FROM sales_lines GROUP BY ALL
),
series AS (
    SELECT country, period, coalesce(sales, 0) AS sales
    FROM (SELECT DISTINCT country FROM sold)
    CROSS JOIN (SELECT unnest(generate_series(min(period), max(period))) AS period FROM sold)
    LEFT JOIN sold USING (country, period)
),
described AS (
    SELECT *, max(period) OVER () AS newest, avg(sales) OVER market AS mean,
           sum(sales) OVER market >= 0.05 * sum(sales) OVER ()
               AND count(*) OVER market >= 24 AS seasonal,
           avg(sales) OVER (PARTITION BY country, period % 12) AS month_mean
    FROM series WINDOW market AS (PARTITION BY country)
),
adjusted AS (SELECT *, if(seasonal, month_mean - mean, 0) AS effect FROM described),
levels AS (
    SELECT country, seasonal, newest,
           sum(0.3 * pow(0.7, newest - period) * (sales - effect))
               + pow(0.7, count(*)) * mean AS level
    FROM adjusted GROUP BY country, seasonal, newest, mean
),
ahead AS (SELECT *, newest + unnest(range(1, 13)) AS target FROM levels)
SELECT ahead.country, (target // 12)::INT AS year, (target % 12 + 1)::INT AS month,
       if(ahead.seasonal, 'seasonal', 'smoothed') AS method,
       greatest(level + coalesce(effect, 0), 0) AS forecast
FROM ahead LEFT JOIN adjusted ON adjusted.country = ahead.country AND period = target - 12
"""
