"""DuckDB reference SQL for the ``baskets`` queries."""

from tillstar.queries.inputs_sql import SALES_LINES

_GROCERY_BASKET_CTES = """
baskets AS (SELECT basket_id FROM grocery_baskets),
held AS (SELECT basket_id, unnest(list_distinct(item_names)) AS item FROM grocery_baskets)"""

_INVOICE_BASKET_CTES = f"""{SALES_LINES},
baskets AS (
    SELECT invoice_no AS basket_id, year(min(invoice_date))::INT AS year,
           quarter(min(invoice_date))::INT AS quarter
    FROM sales_lines GROUP BY invoice_no
),
held AS (SELECT DISTINCT invoice_no AS basket_id, stock_code AS item FROM sales_lines)"""

_BASKET_COUNT = "(SELECT count(*) FROM baskets)"


def _association_rules_sql(basket_ctes: str, min_support: float) -> str:
    """Build CTEs that recursively mine frequent itemsets and derive rules from their subsets."""
    return f"""RECURSIVE {basket_ctes},
grown(basket_id, itemset) AS (
    SELECT basket_id, []::VARCHAR[] FROM baskets
    UNION ALL
    SELECT basket_id, list_append(itemset, item) FROM grown JOIN held USING (basket_id)
    WHERE len(itemset) = 0 OR item > itemset[-1]
    QUALIFY count(*) OVER (PARTITION BY itemset, item) >= {min_support} * {_BASKET_COUNT}
),
itemsets AS (
    SELECT itemset, len(itemset)::INT AS size, count(*) AS baskets, count(*) / {_BASKET_COUNT} AS support
    FROM grown WHERE len(itemset) > 0 GROUP BY itemset
),
rules AS (
    SELECT a.itemset AS antecedents, c.itemset AS consequents, whole.baskets, whole.support,
           whole.baskets / a.baskets AS confidence, whole.baskets / a.baskets / c.support AS lift
    FROM itemsets whole
    JOIN itemsets a ON a.size < whole.size AND list_has_all(whole.itemset, a.itemset)
    JOIN itemsets c
      ON c.itemset = [item FOR item IN whole.itemset IF NOT list_contains(a.itemset, item)]
    WHERE 2 * whole.baskets >= a.baskets
)"""


GROCERY_RULES = _association_rules_sql(_GROCERY_BASKET_CTES, 0.2)
_INVOICE_RULES = _association_rules_sql(_INVOICE_BASKET_CTES, 0.01)
SINGLE_ITEM_RULES = """
SELECT antecedents[1] AS antecedent, consequents[1] AS consequent,
       baskets, support, confidence, lift
FROM rules WHERE len(antecedents) = 1 AND len(consequents) = 1"""

BASKET_RULE_REPORT = f"""
WITH {GROCERY_RULES}
SELECT (row_number() OVER (ORDER BY round(lift, 9) DESC, antecedents, consequents))::INT AS rank, *,
       {_BASKET_COUNT} AS n_transactions, count(*) OVER () AS rules_found
FROM (SELECT array_to_string(antecedents, ',') AS antecedents,
             array_to_string(consequents, ',') AS consequents, support, confidence, lift
      FROM rules)
QUALIFY rank <= 5
"""

BASKET_INCIDENCE = f"""
WITH {_GROCERY_BASKET_CTES}
SELECT basket_id, item, (count(*) OVER (PARTITION BY basket_id))::INT AS basket_size,
       count(*) OVER (PARTITION BY item) / {_BASKET_COUNT} AS support,
       5 * count(*) OVER (PARTITION BY item) >= {_BASKET_COUNT} AS frequent
FROM held
"""

FREQUENT_ITEMSETS = f"WITH {GROCERY_RULES} SELECT * FROM itemsets"

ASSOCIATION_RULES = f"WITH {GROCERY_RULES} SELECT * EXCLUDE (baskets) FROM rules"

PAIR_RULES = (
    f"WITH {GROCERY_RULES} SELECT * EXCLUDE (baskets) FROM ({SINGLE_ITEM_RULES})"
)

BASKET_RECOMMENDATIONS = f"""
WITH {GROCERY_RULES}
SELECT basket_id, consequents[1] AS item, confidence, lift
FROM grocery_baskets JOIN rules
  ON list_has_all(item_names, antecedents) AND NOT list_has_any(item_names, consequents)
WHERE len(consequents) = 1
QUALIFY row_number() OVER (
    PARTITION BY basket_id ORDER BY round(lift, 9) DESC, confidence DESC, consequents) = 1
"""

INVOICE_ASSOCIATION_RULES = (
    f"WITH {_INVOICE_RULES} SELECT * EXCLUDE (baskets) FROM rules"
)

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_INVOICE_BASKET_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS holders FROM held),
partners AS (
    SELECT a.item AS stock_code, b.item AS partner_code, a.holders, b.holders AS partner_holders,
           count(*) AS shared
    FROM counted a JOIN counted b ON a.basket_id = b.basket_id AND a.item != b.item
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT stock_code,
       (row_number() OVER (PARTITION BY stock_code ORDER BY shared DESC, partner_code))::INT
           AS rank,
       partner_code, shared AS baskets, shared / holders AS confidence,
       (shared / holders) / (partner_holders / {_BASKET_COUNT}) AS lift
FROM partners QUALIFY rank <= 5
"""

RULE_STABILITY_BY_QUARTER = f"""
WITH {_INVOICE_RULES},
contents AS (SELECT year, quarter, list(item) AS items FROM baskets JOIN held USING (basket_id)
             GROUP BY basket_id, year, quarter),
counts AS (
    SELECT antecedent, consequent, year, quarter, count(*) AS n,
           count(*) FILTER (list_contains(items, antecedent)) AS a,
           count(*) FILTER (list_contains(items, consequent)) AS c,
           count(*) FILTER (list_has_all(items, [antecedent, consequent])) AS joint
    FROM ({SINGLE_ITEM_RULES}), contents GROUP BY antecedent, consequent, year, quarter
)
SELECT antecedent, consequent, year, quarter, joint / n AS support,
       joint / nullif(a, 0) AS confidence, joint / nullif(a, 0) / (nullif(c, 0) / n) AS lift,
       100 * joint >= n AND 2 * joint >= a AS holds
FROM counts
"""
