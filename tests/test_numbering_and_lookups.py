from __future__ import annotations

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from tests.frames import make_df, values
from tillstar.operators.relational import lookups, numbering


@pytest.fixture(autouse=True)
def keep_small_partitions_apart(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_row_numbers_are_consecutive_across_partitions(spark):
    words = [f"w{number}" for number in random.Random(1).sample(range(10**6), 500)]
    df = make_df(spark, [(word,) for word in words], word="string")
    numbered_df = numbering.number_rows(df, [F.desc("word")], "key", start_after=2**40)
    assert numbered_df.rdd.getNumPartitions() > 1
    ranking = enumerate(sorted(words, reverse=True), start=2**40 + 1)
    assert_rows(numbered_df, [(word, key) for key, word in ranking])


@pytest.mark.parametrize(("count", "threshold"), [(300, "10MB"), (12_000, "-1")])
def test_sparse_ids_are_numbered_without_gaps(spark, configure, count, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    ids = {
        *random.Random(2).sample(range(-(2**61), 2**61), count),
        *range(-130, 130),
        2**63 - 1,
        -(2**63),
    }
    numbered_df = numbering.number_by_id(
        make_df(spark, [(n,) for n in ids], id="bigint"), "id", "key"
    )
    assert_rows(numbered_df, [(n, key) for key, n in enumerate(sorted(ids), start=1)])


@pytest.mark.parametrize("ids", [[1, 2, 1], [1, None]])
def test_number_by_id_rejects_duplicate_and_null_ids(spark, ids):
    with pytest.raises(Exception, match="has to be unique"):
        numbering.number_by_id(make_df(spark, list(zip(ids)), id="bigint"), "id", "key")


def test_running_totals_of_decimals_are_exact(spark):
    amounts = [Decimal(cents) / 100 for cents in range(-150, 250)]
    df = make_df(spark, list(enumerate(amounts)), place="int", amount="decimal(35,2)")
    totals_df = numbering.running_totals(df, ["place"], total="amount")
    assert values(totals_df.orderBy("place"), "total") == list(accumulate(amounts))


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "shuffled"])
def test_broadcast_and_shuffle_lookups_handle_null_and_unmatched_keys(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    fact_df = make_df(spark, [(1, "a"), (2, None), (3, "z")], line="int", code="string")
    dim_df = make_df(spark, [("a", 10), (None, 11)], code="string", key="int")
    assert_rows(lookups.lookup(fact_df, dim_df, ["code"]), [(1, "a", 10)])
    assert_rows(
        lookups.lookup(fact_df, dim_df, ["code"], null_safe=True),
        [(1, "a", 10), (2, None, 11)],
    )
    lookup_with_default = lookups.Lookup(dim_df, ["code"], "left", defaults={"key": 0})
    joined_df = lookups.lookup_all(fact_df, lookup_with_default)
    assert_rows(joined_df, [(1, "a", 10), (2, None, 0), (3, "z", 0)])


def test_broadcast_requires_measured_size_within_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    assert lookups.fits_broadcast(make_df(spark, [("short",)], name="string"))
    assert not lookups.fits_broadcast(make_df(spark, [("long" * 1000,)], name="string"))
    assert not lookups.fits_broadcast(spark.range(1000))


def test_shuffle_lookup_distributes_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = spark.range(400_000).selectExpr(
        "id", "IF(id % 10 = 0, id, 7) AS customer"
    )
    joined_df = lookups.lookup(
        fact_df,
        spark.range(400_000).selectExpr("id AS customer", "-id AS key"),
        ["customer"],
    )
    rows_per_partition = values(
        joined_df.where("key = -customer").groupBy(F.spark_partition_id()).count(),
        "count",
    )
    assert sum(rows_per_partition) == 400_000
    assert max(rows_per_partition) < 200_000


def test_dimension_deduplication_keeps_highest_key(spark):
    dim_df = make_df(
        spark, [("a", 1), ("a", 5), ("a", 5), (None, 9)], code="string", key="int"
    )
    assert_rows(lookups.deduplicate_by_highest_key(dim_df, "code", "key"), [("a", 5)])
