"""Market basket analysis of stock codes by invoice. All functions take cleaned sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.associations.baskets import Baskets, candidate_items
from tillstar.operators.associations.partners import top_partners
from tillstar.operators.associations.rules import (
    DEFAULT_MIN_CONFIDENCE,
    measure_rules_by,
    pair_rules,
    unwrap_pair_rules,
)

# A wholesaler has a large product catalogue, so even popular itemsets have low support.
INVOICE_MIN_SUPPORT = 0.01


def invoice_baskets(
    lines: DataFrame, min_support: float = INVOICE_MIN_SUPPORT
) -> Baskets:
    """Build one basket per invoice, keeping only stock codes that may meet ``min_support``.

    ``year`` and ``quarter`` come from the invoice's earliest line.
    """
    incidence = lines.selectExpr(
        "invoice_no AS basket_id", "stock_code AS item", "invoice_date"
    )
    candidates = candidate_items(incidence, min_support)
    first_date = F.min("invoice_date")
    return Baskets.from_incidence(
        incidence, candidates, year=F.year(first_date), quarter=F.quarter(first_date)
    )


def products_bought_together(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top co-purchased stock codes for every stock code, including low-volume ones."""
    partners = top_partners(
        lines.selectExpr("invoice_no AS basket_id", "stock_code AS item"), top_n
    )
    return partners.withColumnsRenamed(
        {"item": "stock_code", "partner": "partner_code"}
    )


def rule_stability(
    lines: DataFrame,
    min_support: float = INVOICE_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Mine pair rules over the full history and evaluate them per quarter.

    ``holds`` indicates whether the rule meets both thresholds in that quarter.
    """
    baskets = invoice_baskets(lines, min_support)
    rules = pair_rules(baskets, min_support, min_confidence)
    quarterly_metrics = unwrap_pair_rules(
        measure_rules_by(baskets, rules, ["year", "quarter"])
    )
    meets_thresholds = (F.col("support") >= min_support) & (
        F.col("confidence") >= min_confidence
    )
    return quarterly_metrics.drop(
        "baskets", "with_antecedents", "group_baskets"
    ).withColumn("holds", F.coalesce(meets_thresholds, F.lit(False)))
