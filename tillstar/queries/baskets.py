"""Frequent itemset and association rule queries over grocery baskets and invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.workspace import new_scratch_path
from tillstar.operators.associations import invoice_mining, rules, segments
from tillstar.operators.associations import baskets as itemsets
from tillstar.plans.basket_rules import mine_basket_rules
from tillstar.queries import inputs

LOW_SUPPORT = 0.02


def basket_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rules by lift and export them with the run metadata."""
    return mine_basket_rules(
        inputs.grocery_baskets(spark, data_dir), new_scratch_path(spark, "rules")
    )


def basket_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket-item incidence table with each item's support."""
    return itemsets.incidence_table(inputs.grocery_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all itemsets with at least 20% support."""
    baskets = inputs.grocery_baskets(spark, data_dir)
    frequent = itemsets.frequent_itemsets(baskets)
    return frequent.select(
        "itemset", F.size("itemset").alias("size"), "baskets", baskets.support()
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets with a support of about 2% or more from a sample of bounded size."""
    sample = itemsets.sample_baskets(
        inputs.grocery_baskets(spark, data_dir), LOW_SUPPORT
    )
    return itemsets.frequent_itemsets(sample, LOW_SUPPORT).select(
        "itemset", sample.support()
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine grocery association rules with antecedents and consequents of any size."""
    return rules.association_rules(inputs.grocery_baskets(spark, data_dir)).drop(
        "baskets"
    )


def pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine grocery association rules with a single-item antecedent and consequent."""
    rules_df = rules.pair_rules(inputs.grocery_baskets(spark, data_dir))
    return rules.unwrap_pair_rules(rules_df).drop("baskets")


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one item not already in each basket, using the strongest matching rule."""
    baskets = inputs.grocery_baskets(spark, data_dir)
    return rules.recommend(baskets, rules.association_rules(baskets))


def invoice_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between stock codes, treating each invoice as a basket."""
    baskets = invoice_mining.invoice_baskets(inputs.sales_lines(spark, data_dir))
    return rules.association_rules(baskets, invoice_mining.INVOICE_MIN_SUPPORT).drop(
        "baskets"
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stock code, return the five codes that most often co-occur on an invoice."""
    return invoice_mining.products_bought_together(inputs.sales_lines(spark, data_dir))


def rule_stability_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the pair rules mined from all invoices hold in each quarter."""
    return invoice_mining.rule_stability(inputs.sales_lines(spark, data_dir))


def segment_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the rules that distinguish each customer segment's invoices from other segments'."""
    lines = inputs.sales_lines(spark, data_dir)
    return segments.distinctive_rules(lines, segments.segment_customers(lines))
