"""Infer product categories from descriptions. Keywords are matched as substrings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.columns import ColumnOrName, column
from tillstar.functions.text import contains_any

# Keywords that classify a product as "Electronics" in the sales star schema.
ELECTRONICS_KEYWORDS = ("LED", "LIGHT", "LAMP", "ELECTRIC", "BATTERY")
# Keyword-to-category mapping for the returns star schema, in order of precedence.
GIFT_CATEGORIES = {"mug": "Mugs", "bag": "Bags", "card": "Cards", "candle": "Candles"}
OTHER_CATEGORY = "Other"
UNKNOWN_CATEGORY = "Unknown"


def keyword_category(
    description: ColumnOrName,
    keywords: Sequence[str] = ELECTRONICS_KEYWORDS,
    category: str = "Electronics",
) -> Column:
    """Return ``category`` on a case-insensitive keyword match, or "Other" for no match or null."""
    has_keyword = contains_any(
        F.upper(column(description)), [word.upper() for word in keywords]
    )
    return F.when(has_keyword, category).otherwise(OTHER_CATEGORY)


def first_match_category(
    description: ColumnOrName, categories: Mapping[str, str] = GIFT_CATEGORIES
) -> Column:
    """Return the first matching keyword's category, "Other" for no match, or "Unknown" for null."""
    description_lower = F.lower(column(description))
    case_expr = F.when(description_lower.isNull(), UNKNOWN_CATEGORY)
    for keyword, category in categories.items():
        case_expr = case_expr.when(
            description_lower.contains(keyword.lower()), category
        )
    return case_expr.otherwise(OTHER_CATEGORY)
