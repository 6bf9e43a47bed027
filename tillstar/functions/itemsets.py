"""Itemsets, stored as sorted arrays without nulls or duplicates so they can serve as join keys."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.columns import ColumnOrName, column


def as_itemset(items: ColumnOrName) -> Column:
    """Deduplicate an array, drop nulls and sort by code point. A null array becomes empty."""
    distinct_items = F.array_except(column(items), F.array(F.lit(None)))
    return F.coalesce(F.sort_array(distinct_items), F.array())


def filter_items(itemset: ColumnOrName, allowed_items: Collection[str]) -> Column:
    """Filter an itemset to the items in ``allowed_items``."""
    return F.filter(column(itemset), lambda item: item.isin(list(allowed_items)))


def is_subset(itemset: ColumnOrName, other: ColumnOrName) -> Column:
    """Check whether ``itemset`` is a subset of ``other``."""
    return F.size(F.array_except(column(itemset), column(other))) == 0


def itemset_union(*itemsets: ColumnOrName) -> Column:
    """Return the union of the itemsets."""
    return as_itemset(F.concat(*map(column, itemsets)))


def itemset_text(itemset: ColumnOrName) -> Column:
    """Format an itemset as a comma-separated string in code point order."""
    return F.array_join(F.sort_array(column(itemset)), ",")
