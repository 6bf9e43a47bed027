"""Data skew tests: one invoice, product, customer and day each cover about a third of the rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tests.comparison import assert_matches_sql
from tests.datasets import write_dataset
from tillstar.operators.relational import lookups
from tillstar.queries import (
    audits,
    audits_sql,
    baskets,
    baskets_sql,
    ingest,
    ingest_sql,
    returns,
    returns_sql,
    sales,
    sales_sql,
)

NUM_LINES = 18_000


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    rng = random.Random(14)

    def sample_skewed(hot_value: object, other_value: object) -> object:
        return hot_value if rng.random() < 1 / 3 else other_value

    def make_line(row_id: int) -> tuple:
        invoice_no = sample_skewed("CASH", str(row_id // 12))
        stock_code = sample_skewed("BAG", str(rng.randrange(900)))
        invoice_date = datetime(2025, 6, 1) - timedelta(
            days=sample_skewed(30, rng.randrange(500))
        )
        quantity = rng.randrange(-1, 30)
        unit_price = rng.randrange(1, 4000) / 100
        customer_id = sample_skewed(7, rng.randrange(600))
        return (
            row_id,
            invoice_no,
            stock_code,
            f"{stock_code} LAMP",
            quantity,
            invoice_date,
            unit_price,
            customer_id,
            "Peru",
        )

    lines = [make_line(row_id) for row_id in range(NUM_LINES)]
    return write_dataset(tmp_path_factory.mktemp("skewed"), {"invoice_lines": lines})


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (sales.sales_fact, sales_sql.SALES_FACT),
        (
            sales.customer_revenue_concentration,
            sales_sql.CUSTOMER_REVENUE_CONCENTRATION,
        ),
        (returns.return_rate_by_category, returns_sql.RETURN_RATE_BY_CATEGORY),
        (audits.product_price_outliers, audits_sql.PRODUCT_PRICE_OUTLIERS),
        (baskets.products_bought_together, baskets_sql.PRODUCTS_BOUGHT_TOGETHER),
        (returns.match_returns_to_sales, returns_sql.MATCH_RETURNS_TO_SALES),
        (ingest.export_invoice_parts_json, ingest_sql.EXPORT_INVOICE_PARTS_JSON),
    ],
    ids=["fact", "ranking", "categories", "quartiles", "partners", "returns", "parts"],
)
def test_results_match_sql_when_hot_keys_are_split(
    spark, configure, monkeypatch, skewed, query, sql
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(lookups, "_ROWS_PER_SALT", 1_000)
    assert_matches_sql(query(spark, skewed), sql, skewed)
