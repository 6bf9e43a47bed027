"""RFM customer segmentation and segment-specific association rules, from cleaned sales lines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.core.frames import union_all
from tillstar.core.session import run_concurrently
from tillstar.core.workspace import materialize
from tillstar.functions.randomness import DEFAULT_SEED
from tillstar.operators.associations.baskets import Baskets, candidate_items
from tillstar.operators.associations.invoice_mining import INVOICE_MIN_SUPPORT
from tillstar.operators.associations.rules import (
    DEFAULT_MIN_CONFIDENCE,
    association_rules,
    measure_rules_by,
)
from tillstar.operators.features.samples import Samples
from tillstar.operators.features.scaling import min_max_scale
from tillstar.operators.models.centers import Clustering
from tillstar.operators.models.kmeans import fit_kmeans
from tillstar.operators.relational.lookups import lookup
from tillstar.operators.warehouse.cleaning import filter_known_customers
from tillstar.operators.warehouse.grouping import sales_totals

SEGMENTS = 3
# In a small segment, one invoice can reach 1% support, making every subset of its items frequent.
DEFAULT_MIN_BASKETS = 5
_RULE_SIDES = ("antecedents", "consequents")
_RFM_MEASURES = {
    "recency": "recency_days",
    "frequency": "invoice_count",
    "sales": "total_sales",
}


@dataclass(frozen=True)
class Segmentation:
    """Customer segment assignments and the fitted clustering model.

    ``customers`` has columns (customer_id, recency_days, invoice_count, total_sales, segment).
    """

    customers: DataFrame
    clustering: Clustering


def segment_customers(
    lines: DataFrame, k: int = SEGMENTS, seed: int = DEFAULT_SEED
) -> Segmentation:
    """Cluster known customers by recency, frequency and sales; segment 0 spends the least.

    The features are heavy-tailed, so they are log-transformed and min-max scaled before clustering.
    """
    totals = materialize(sales_totals(lines, ["customer_id"]))
    [(last_day,)] = totals.selectExpr("unix_date(to_date(max(last_date)))").collect()
    customers = filter_known_customers(totals).select(
        "customer_id",
        (F.lit(last_day) - F.unix_date(F.to_date("last_date"))).alias("recency_days"),
        F.col("invoices").alias("invoice_count"),
        F.col("sales").alias("total_sales"),
    )
    log_rfm = customers.withColumns(
        {name: F.log1p(raw) for name, raw in _RFM_MEASURES.items()}
    )
    samples = min_max_scale(
        Samples(log_rfm, "customer_id", "segment", tuple(_RFM_MEASURES))
    )
    model = fit_kmeans(samples, [k], seed)[k]
    sales_order = np.argsort(
        model.means[:, samples.features.index("sales")], kind="stable"
    )
    clustering = model.renumbered(sales_order)
    assigned = clustering.assign(samples.rows)
    return Segmentation(
        assigned.selectExpr(*customers.columns, "cluster AS segment"), clustering
    )


def distinctive_rules(
    lines: DataFrame,
    segmentation: Segmentation,
    min_support: float = INVOICE_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    min_baskets: int = DEFAULT_MIN_BASKETS,
) -> DataFrame:
    """Find the association rules that distinguish each segment from the others.

    Rules are mined from each segment's invoices and then evaluated on the remaining segments.
    Those with lift above 1 and higher support within the segment are ranked by ``z_score``, the
    two-proportion z-test statistic for that difference. Above about 3, it is unlikely to be chance.

    A rule must meet ``min_support`` and appear in at least ``min_baskets`` invoices. The latter is
    stricter in small segments, so the ``min_support`` column reports the effective threshold.
    """
    baskets = _segment_baskets(lines, segmentation, min_support)

    def mine_rules(segment: int) -> DataFrame:
        rows = baskets.rows.where(F.col("segment") == segment)
        segment_baskets = Baskets(rows, max(rows.count(), min_baskets))
        threshold = max(min_support, min_baskets / segment_baskets.total)
        rules = association_rules(segment_baskets, threshold, min_confidence).where(
            "lift > 1"
        )
        metadata_cols = {"segment": F.lit(segment), "min_support": F.lit(threshold)}
        return rules.select(*_RULE_SIDES).withColumns(metadata_cols)

    segments = range(max(len(segmentation.clustering.sizes), 1))
    rule_dfs = run_concurrently(
        lines.sparkSession, *[partial(mine_rules, seg) for seg in segments]
    )
    mined_rules = materialize(union_all(rule_dfs))
    metrics = measure_rules_by(
        baskets, mined_rules.select(*_RULE_SIDES).distinct(), ["segment"]
    )
    comparison = _compare_with_other_segments(metrics).join(
        mined_rules, [*_RULE_SIDES, "segment"]
    )
    order = [F.round("z_score", 9).desc(), F.desc("confidence"), *_RULE_SIDES]
    return comparison.where("z_score > 0").select(
        "segment",
        F.row_number()
        .over(Window.partitionBy("segment").orderBy(*order))
        .alias("rank"),
        *_RULE_SIDES,
        "baskets",
        "support",
        "confidence",
        "lift",
        "other_support",
        "other_confidence",
        "z_score",
        "min_support",
    )


def _segment_baskets(
    lines: DataFrame, segmentation: Segmentation, min_support: float
) -> Baskets:
    """Build a basket per segment and invoice, keeping codes that may be frequent in any segment."""
    customer_segments = segmentation.customers.select("customer_id", "segment")
    incidence = lookup(lines, customer_segments, ["customer_id"]).selectExpr(
        "concat(segment, ':', invoice_no) AS basket_id", "stock_code AS item", "segment"
    )
    candidates = candidate_items(incidence, min_support, within="segment")
    return Baskets.from_incidence(incidence, candidates, segment=F.min("segment"))


def _compare_with_other_segments(metrics: DataFrame) -> DataFrame:
    other_count_exprs = [
        f"sum({name}) OVER (PARTITION BY antecedents, consequents) - {name} AS other_{name}"
        for name in ("baskets", "with_antecedents", "group_baskets")
    ]
    return metrics.selectExpr("*", *other_count_exprs).selectExpr(
        "*",
        "try_divide(other_baskets, other_group_baskets) AS other_support",
        "try_divide(other_baskets, other_with_antecedents) AS other_confidence",
        "(baskets + other_baskets) / (group_baskets + other_group_baskets) AS pooled",
        """try_divide(support - other_support, sqrt(pooled * (1 - pooled)
               * (1 / group_baskets + try_divide(1, other_group_baskets)))) AS z_score""",
    )
