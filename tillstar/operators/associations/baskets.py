"""Market baskets and frequent itemset mining.

Support is always a fraction of all baskets, including empty ones. Thresholds are inclusive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import (
    collect_at_most,
    create_local_df,
    repartition_for_parallelism,
)
from tillstar.core.workspace import materialize
from tillstar.functions.itemsets import as_itemset, is_subset
from tillstar.functions.randomness import DEFAULT_SEED, uniform
from tillstar.operators.associations.cooccurrence import pair_counts
from tillstar.operators.relational.lookups import lookup

DEFAULT_MIN_SUPPORT = 0.2
# At most (mean basket size / support) items can be frequent, regardless of the basket count.
MAX_FREQUENT_ITEMS = 1_000_000
# Number of standard errors that must fit within the error tolerance for sampled support.
_SAFETY_FACTOR = 5


@dataclass(frozen=True)
class Baskets:
    """Basket rows (``basket_id``, distinct ``items``, optional attributes) and their count."""

    rows: DataFrame
    total: int

    @classmethod
    def from_lists(cls, df: DataFrame, id_col: str, items_col: str) -> Baskets:
        """Create one basket per row, dropping null and duplicate items."""
        rows = df.select(
            F.col(id_col).alias("basket_id"), as_itemset(items_col).alias("items")
        )
        return cls(rows, df.count())

    @classmethod
    def from_incidence(
        cls, incidence: DataFrame, allowed_items: Sequence[str], **attributes: Column
    ) -> Baskets:
        """Group (basket_id, item) rows into baskets, adding aggregated attributes.

        Only ``allowed_items`` are collected, which bounds the maximum basket size.
        """
        items_df = create_local_df(
            incidence.sparkSession, zip(allowed_items), {"item": "string"}
        )
        joined = lookup(
            incidence, items_df.withColumn("_kept", F.col("item")), ["item"], "left"
        )
        grouped = joined.groupBy("basket_id").agg(
            F.sort_array(F.collect_set("_kept")).alias("items"),
            *[expr.alias(name) for name, expr in attributes.items()],
        )
        rows = materialize(grouped)
        return cls(rows, rows.count())

    def min_count(self, min_support: float) -> int:
        """Return the minimum basket count that meets ``min_support``, allowing for float error."""
        if not 0 < min_support <= 1:
            raise ValueError(
                f"min_support has to lie above 0 and at most at 1, not {min_support}"
            )
        count = max(math.floor(min_support * self.total), 1)
        return count if count / max(self.total, 1) >= min_support else count + 1

    def support(self) -> Column:
        """Return a ``support`` column: the ``baskets`` column divided by the total basket count."""
        return (F.col("baskets") / self.total).alias("support")


def candidate_items(
    incidence: DataFrame, min_support: float, within: str | None = None
) -> list[str]:
    """Return the items that may meet ``min_support``, overall or in any ``within`` group.

    Counting (basket_id, item) rows without deduplicating gives an upper bound on support and
    avoids a large shuffle.
    """
    grouped = incidence.withColumn("_group", F.col(within) if within else F.lit(0))
    sizes = grouped.groupBy("_group").agg(
        F.count_distinct("basket_id").alias("baskets")
    )
    size_map = sizes.agg(
        F.map_from_entries(F.collect_list(F.struct("_group", "baskets")))
    ).scalar()
    counts = grouped.groupBy("_group", "item").count()
    candidates = counts.where(F.col("count") / size_map[F.col("_group")] >= min_support)
    return sorted(
        {
            row.item
            for row in collect_at_most(candidates, MAX_FREQUENT_ITEMS, "frequent items")
        }
    )


def item_counts(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each item, returning (item, baskets)."""
    exploded = baskets.select(F.explode("items").alias("item"))
    return exploded.groupBy("item").agg(F.count("*").alias("baskets"))


def incidence_table(
    baskets: Baskets, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return (basket_id, item, basket_size, support, frequent) for each item in each basket."""
    items = baskets.rows.selectExpr(
        "basket_id", "explode(items) AS item", "size(items) AS basket_size"
    )
    supports = materialize(item_counts(baskets.rows).select("item", baskets.support()))
    return lookup(items, supports, ["item"]).withColumn(
        "frequent", F.col("support") >= min_support
    )


def incidence_matrix(baskets: Baskets, items: Sequence[str]) -> DataFrame:
    """Return ``basket_id`` and one boolean indicator column per item in ``items``."""
    indicators = [F.array_contains("items", item).alias(item) for item in items]
    return baskets.rows.select("basket_id", *indicators)


def frequent_itemsets(
    baskets: Baskets, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return (itemset, baskets) for itemsets of any size that meet ``min_support``."""
    # FP-Growth uses ceil(support * basket count), so subtract 0.5 to avoid the rounding boundary.
    adjusted_support = (baskets.min_count(min_support) - 0.5) / max(baskets.total, 1)
    fp_growth = FPGrowth(itemsCol="items", minSupport=adjusted_support)
    model = fp_growth.fit(repartition_for_parallelism(baskets.rows.select("items")))
    return model.freqItemsets.selectExpr(
        "sort_array(items) AS itemset", "freq AS baskets"
    )


def frequent_pairs(
    baskets: Baskets, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Find frequent itemsets of size one or two in two scans, without mining larger itemsets."""
    is_frequent = F.col("baskets") >= baskets.min_count(min_support)
    frequent_items = collect_at_most(
        item_counts(baskets.rows).where(is_frequent),
        MAX_FREQUENT_ITEMS,
        "frequent items",
    )
    pairs = pair_counts(baskets.rows, [item for item, _ in frequent_items]).where(
        is_frequent
    )
    rows = [([item], count) for item, count in frequent_items]
    return pairs.unionByName(
        create_local_df(pairs.sparkSession, rows, dict(pairs.dtypes))
    )


def sample_baskets(
    baskets: Baskets,
    min_support: float,
    support_error: float = 0.01,
    threshold_error: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> Baskets:
    """Draw a hash-based sample just large enough for approximate mining (Toivonen, 1996).

    With high probability, each sampled support is within ``support_error`` of its true value, and
    only itemsets within a relative ``threshold_error`` of ``min_support`` are misclassified.
    """
    sample_size = _SAFETY_FACTOR**2 * max(
        0.25 / support_error**2,
        (1 + threshold_error) / (threshold_error**2 * min_support),
    )
    if baskets.total <= sample_size:
        return baskets
    sampled = baskets.rows.where(
        uniform("basket sample", "basket_id", seed=seed) < sample_size / baskets.total
    )
    rows = materialize(sampled.hint("rebalance"))
    return Baskets(rows, rows.count())


def join_matching_patterns(
    baskets: DataFrame, patterns: DataFrame, itemset_col: str
) -> DataFrame:
    """Join each basket to the patterns whose itemset it contains.

    ``patterns`` must be materialized, with non-empty itemsets in ``itemset_col``. The join key is
    the itemset's first item, so each basket is only compared with patterns it could contain.
    """
    items = baskets.withColumn("_first", F.explode("items"))
    keyed = patterns.withColumn("_first", F.get(itemset_col, 0))
    return (
        lookup(items, keyed, ["_first"])
        .where(is_subset(itemset_col, "items"))
        .drop("_first")
    )


def count_itemsets(
    baskets: DataFrame, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return (by..., itemset, baskets) for the given itemsets, omitting those with no matches."""
    patterns = materialize(itemsets.select("itemset").distinct())
    matches = join_matching_patterns(
        baskets.groupBy("items", *by).count(), patterns, "itemset"
    )
    return matches.groupBy(*by, "itemset").agg(F.sum("count").alias("baskets"))
