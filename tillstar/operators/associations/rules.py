"""Association rule generation, ranking and recommendations.

A rule is (antecedents, consequents, baskets, support, confidence, lift). Either side may contain
multiple items, unlike MLlib's rules, which have a single consequent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.core.frames import collect_at_most
from tillstar.core.workspace import materialize
from tillstar.functions.itemsets import itemset_text, itemset_union, filter_items
from tillstar.operators.associations.baskets import (
    DEFAULT_MIN_SUPPORT,
    Baskets,
    join_matching_patterns,
    count_itemsets,
    frequent_itemsets,
    frequent_pairs,
)
from tillstar.operators.relational.lookups import lookup
from tillstar.operators.relational.numbering import top_rows

DEFAULT_MIN_CONFIDENCE = 0.5
TOP_RULES = 5
# Round lift before ranking so that a rule and its reverse tie despite floating-point error.
_LIFT_DECIMALS = 9
_MAX_GROUPS = 40_000
# Maximum items to inline in a query plan. Above this, baskets are not pruned; results are the same.
_MAX_LITERAL_ITEMS = 5_000


def association_rules(
    baskets: Baskets,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Mine all rules that meet ``min_support`` and ``min_confidence``."""
    return rules_from_itemsets(
        frequent_itemsets(baskets, min_support), baskets.total, min_confidence
    )


def pair_rules(
    baskets: Baskets,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Return rules with one item on each side, without mining larger itemsets."""
    return rules_from_itemsets(
        frequent_pairs(baskets, min_support), baskets.total, min_confidence
    )


def rules_from_itemsets(
    itemsets: DataFrame, num_baskets: int, min_confidence: float
) -> DataFrame:
    """Generate rules from every antecedent/consequent split that meets ``min_confidence``.

    The (itemset, baskets) input must include every non-empty subset of each itemset.
    """
    itemsets = materialize(itemsets)
    candidate_rules = (
        itemsets.where("size(itemset) > 1")
        .selectExpr(
            "*", "explode(sequence(1L, shiftleft(1L, size(itemset)) - 2)) AS mask"
        )
        .selectExpr(
            "filter(itemset, (item, place) -> getbit(mask, place) = 1) AS antecedents",
            "filter(itemset, (item, place) -> getbit(mask, place) = 0) AS consequents",
            "baskets",
        )
    )
    strong_rules = (
        candidate_rules.join(
            itemsets.toDF("antecedents", "with_antecedents"), "antecedents"
        )
        .withColumn("confidence", F.expr("baskets / with_antecedents"))
        .where(F.col("confidence") >= min_confidence)
    )
    rule_counts = strong_rules.join(
        itemsets.toDF("consequents", "with_consequents"), "consequents"
    )
    return rule_counts.selectExpr(
        "antecedents",
        "consequents",
        "baskets",
        f"baskets / {num_baskets} AS support",
        "confidence",
        f"confidence / (with_consequents / {num_baskets}) AS lift",
    )


def unwrap_pair_rules(rules: DataFrame) -> DataFrame:
    """Replace the single-item arrays with scalar ``antecedent`` and ``consequent`` columns."""
    return rules.selectExpr(
        "antecedents[0] AS antecedent",
        "consequents[0] AS consequent",
        "* EXCEPT (antecedents, consequents)",
    )


def top_rules(rules: DataFrame, top_n: int = TOP_RULES) -> DataFrame:
    """Return the ``top_n`` rules ranked by lift, with each side as a comma-separated string."""
    sides = ["antecedents", "consequents"]
    formatted = rules.withColumns({side: itemset_text(side) for side in sides})
    return top_rows(formatted, [F.round("lift", _LIFT_DECIMALS).desc(), *sides], top_n)


def recommend(baskets: Baskets, rules: DataFrame) -> DataFrame:
    """Recommend an item not already in each basket, using the best matching rule.

    Returns (basket_id, item, confidence, lift). Rules are ranked by lift, then confidence, with
    ties broken by the smallest item. Baskets are pruned to the items used in rules and then
    deduplicated, so the recommendation is computed once per distinct itemset.
    """
    single_consequent_rules = rules.where("size(consequents) = 1")
    candidates = materialize(
        single_consequent_rules.selectExpr(
            "antecedents", "consequents[0] AS item", "confidence", "lift"
        )
    )
    rule_items = candidates.selectExpr("explode(array_append(antecedents, item))")
    items = [item for (item,) in rule_items.distinct().take(_MAX_LITERAL_ITEMS + 1)]
    pruned = baskets.rows.select("basket_id", "items")
    if len(items) <= _MAX_LITERAL_ITEMS:
        pruned = pruned.withColumn("items", filter_items("items", items))

    matches = join_matching_patterns(
        pruned.select("items").distinct(), candidates, "antecedents"
    )
    sort_key = f"struct(-round(lift, {_LIFT_DECIMALS}), -confidence, item)"
    best_rule = F.expr(f"min_by(struct(item, confidence, lift), {sort_key}) AS rule")
    recommended = (
        matches.where("NOT array_contains(items, item)").groupBy("items").agg(best_rule)
    )
    return lookup(pruned, materialize(recommended), ["items"]).select(
        "basket_id", "rule.*"
    )


def measure_rules_by(
    baskets: Baskets, rules: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Evaluate rules per group, for low-cardinality groupings such as quarter or segment.

    Returns one row per rule and group, with support, confidence and lift (null where undefined)
    and the counts ``baskets``, ``with_antecedents`` and ``group_baskets``.
    """
    sides = ["antecedents", "consequents"]
    rules = materialize(rules.select(*sides))
    rule_itemsets = rules.select(
        *sides,
        F.posexplode(F.array(itemset_union(*sides), *sides)).alias("part", "itemset"),
    )
    counts = (
        count_itemsets(baskets.rows, rule_itemsets, by)
        .join(rule_itemsets, "itemset")
        .groupBy(*sides, *by)
        .agg(
            F.expr("sum(IF(part = 0, baskets, 0)) AS baskets"),
            F.expr("sum(IF(part = 1, baskets, 0)) AS with_antecedents"),
            F.expr("sum(IF(part = 2, baskets, 0)) AS with_consequents"),
        )
    )
    sizes = baskets.rows.groupBy(*by).agg(F.count("*").alias("group_baskets"))
    groups = [
        F.struct(*map(F.lit, row))
        for row in collect_at_most(sizes, _MAX_GROUPS, "groups")
    ]
    groups_array = F.array(*groups).cast(f"array<{sizes.schema.simpleString()}>")
    rule_counts = rules.select("*", F.inline(groups_array)).join(
        counts, [*sides, *by], "left"
    )
    return rule_counts.fillna(0, ["baskets", "with_antecedents"]).selectExpr(
        "* EXCEPT (with_consequents)",
        "baskets / group_baskets AS support",
        "try_divide(baskets, with_antecedents) AS confidence",
        "try_divide(confidence, with_consequents / group_baskets) AS lift",
    )
