from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows
from tests.frames import baskets, make_basket_receipts, make_df, make_dataset_table
from tests.task_metrics import measured
from tillstar.core import session
from tillstar.operators.associations import rules, segments
from tillstar.operators.associations.baskets import (
    Baskets,
    count_itemsets,
    frequent_itemsets,
    incidence_matrix,
    sample_baskets,
)
from tillstar.operators.warehouse.cleaning import clean_sales_lines
from tillstar.plans.basket_rules import mine_basket_rules
from tillstar.queries import baskets as basket_queries
from tillstar.sources.exports import read_csv


def test_rules_allow_multi_item_antecedents_and_consequents(spark):
    transactions = baskets(spark, ["abc", "cbaa", "ab", "c"])
    assert frequent_itemsets(transactions, 0.5).count() == 7
    mined_rules = rules.association_rules(transactions, 0.5, 0.5).collect()
    assert len(mined_rules) == 12
    assert (["c"], ["a", "b"], 2, 0.5, 2 / 3, 2 / 3 / 0.75) in mined_rules
    expected_pairs = [
        rule for rule in mined_rules if len(rule.antecedents + rule.consequents) == 2
    ]
    assert_rows(rules.pair_rules(transactions, 0.5, 0.5), expected_pairs)


def test_min_support_is_inclusive(spark):
    transactions = baskets(spark, ["a"] * 7 + ["b"] * 6 + [""] * 87)
    assert_rows(frequent_itemsets(transactions, 0.07), [(["a"], 7)])


def test_pair_rules_do_not_enumerate_subsets_of_large_identical_baskets(spark):
    large_basket = [f"item {i}" for i in range(60)]
    assert (
        rules.pair_rules(baskets(spark, [large_basket] * 5 + [[]] * 10)).count()
        == 60 * 59
    )


def test_counts_candidate_itemsets_and_builds_incidence_matrix(spark):
    transactions = baskets(spark, ["abc", "ab", "c"])
    candidates = make_df(
        spark, [(["a", "b"],), (["a", "b"],), (["c", "z"],)], itemset="array<string>"
    )
    assert_rows(count_itemsets(transactions.rows, candidates), [(["a", "b"], 2)])
    assert_rows(
        incidence_matrix(transactions, "ac"),
        [(0, True, True), (1, True, False), (2, False, True)],
    )


def test_job_completes_and_preserves_columns_when_no_rules_are_found(spark, tmp_path):
    assert mine_basket_rules(baskets(spark, ["a", "b"]), str(tmp_path)).isEmpty()
    [record] = spark.read.json(f"{tmp_path}/run").collect()
    assert (record.n_transactions, record.rules_found, record.rules_kept) == (2, 0, 0)
    assert "lift" in read_csv(spark, f"{tmp_path}/top_rules").columns


def test_sampling_recovers_frequent_itemsets(spark):
    all_baskets = Baskets.from_lists(
        make_basket_receipts(spark, 120_000), "basket_id", "item_names"
    )
    sample = sample_baskets(all_baskets, min_support=0.3)
    assert sample.total < 70_000

    def compute_supports(transactions: Baskets, min_support: float) -> dict:
        frequent = frequent_itemsets(transactions, min_support).collect()
        return {
            tuple(row.itemset): row.baskets / transactions.total for row in frequent
        }

    exact = compute_supports(all_baskets, 0.225)
    estimated = compute_supports(sample, 0.3)
    assert exact["bread", "milk"] == pytest.approx(0.4, abs=0.01)
    assert {
        itemset for itemset, support in exact.items() if support >= 0.375
    } <= estimated.keys()
    assert estimated == pytest.approx(
        {itemset: exact[itemset] for itemset in estimated}, abs=0.01
    )


@pytest.mark.parametrize(
    ("min_baskets", "small_rules"), [(5, []), (3, [(0, 0.75, 2, 2)])]
)
def test_returns_all_rules_and_effective_min_support_per_segment(
    spark, min_baskets, small_rules
):
    invoices = [*[(1, "ABCD")] * 10, *[(2, "XY")] * 3]
    rows = [
        (
            10 * invoice_no + line_no,
            str(invoice_no),
            code,
            "",
            1,
            datetime(2025, 1, 1),
            1.0,
            customer,
            "",
        )
        for invoice_no, (customer, codes) in enumerate([*invoices, *[(1, "Z")] * 10])
        for line_no, code in enumerate(codes)
    ]
    rows.append((999, "single", "Z", "", 1, datetime(2025, 1, 1), 1.0, 2, ""))
    lines = clean_sales_lines(make_dataset_table(spark, "invoice_lines", rows))
    segment_rules = segments.distinctive_rules(
        lines, segments.segment_customers(lines, k=2), min_baskets=min_baskets
    )
    counts = (
        segment_rules.groupBy("segment", "min_support")
        .count()
        .join(segment_rules.groupBy("segment").max("rank"), "segment")
    )
    assert_rows(counts, [(1, min_baskets / 20, 50, 50), *small_rules])


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"], indirect=True)
class TestAgainstBruteForce:
    def test_frequent_itemsets_at_low_support(self, spark, dataset):
        transactions = pq.read_table(f"{dataset}/grocery_baskets.parquet")[
            "item_names"
        ].to_pylist()
        basket_ids_by_item = defaultdict(set)
        for basket_id, items in enumerate(transactions):
            for item in set(items or []) - {None}:
                basket_ids_by_item[item].add(basket_id)

        def extend_itemset(itemset: list, basket_ids: set, candidates: list):
            for i, item in enumerate(candidates):
                if 50 * len(
                    matching_ids := basket_ids & basket_ids_by_item[item]
                ) >= len(transactions):
                    yield [*itemset, item], len(matching_ids) / len(transactions)
                    yield from extend_itemset(
                        [*itemset, item], matching_ids, candidates[i + 1 :]
                    )

        expected = extend_itemset(
            [], set(range(len(transactions))), sorted(basket_ids_by_item)
        )
        assert_rows(basket_queries.approx_frequent_itemsets(spark, dataset), expected)
