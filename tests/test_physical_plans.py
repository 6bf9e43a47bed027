"""Query plan tests for scan pruning, shuffle avoidance and size-based join selection."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.comparison import assert_rows
from tillstar.queries import ingest, returns, sales

pytestmark = pytest.mark.parametrize("dataset", ["awkward"], indirect=True)


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_pushes_down_date_and_validity_filters_and_prunes_columns(spark, dataset, plan):
    plan_text = plan(sales.sales_by_country_quarter(spark, dataset))
    [filters], [columns] = re.findall("PushedFilters:.*", plan_text), re.findall(
        "ReadSchema:.*", plan_text
    )
    assert (
        "GreaterThanOrEqual(invoice_date" in filters
        and "GreaterThan(unit_price" in filters
    )
    assert "description" not in columns and "row_id" not in columns


@pytest.mark.parametrize(
    "query",
    [
        ingest.clean_sales_lines,
        ingest.clean_lines_with_returns,
        ingest.clean_text_cells,
        ingest.strict_type_check,
    ],
)
def test_cleaning_avoids_shuffles_and_python_udfs(spark, dataset, plan, query):
    assert not re.search("Exchange|Python|Arrow", plan(query(spark, dataset)))


def test_filters_do_not_reparse_cells(spark, dataset, plan):
    conditions = re.findall(
        "Condition :.*", plan(ingest.clean_text_cells(spark, dataset))
    )
    assert conditions and not any("regexp" in condition for condition in conditions)


@pytest.mark.parametrize("query", [sales.sales_fact, returns.returns_fact])
def test_fact_with_small_dimensions_avoids_shuffles_and_sorts(
    spark, dataset, plan, query
):
    assert not re.search(r"\bExchange|Sort|Window", plan(query(spark, dataset)))


@pytest.mark.parametrize("query", [sales.sales_fact, returns.returns_fact])
def test_salted_joins_on_large_dimensions_match_broadcast_joins(
    spark, dataset, plan, configure, query
):
    broadcast_rows = query(spark, dataset).drop("load_timestamp").collect()
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    salted_df = query(spark, dataset).drop("load_timestamp")
    assert "SortMergeJoin" in plan(salted_df) and "_salts" in plan(salted_df)
    assert_rows(salted_df, broadcast_rows)


def test_top_n_applies_partial_group_limit_before_shuffle(spark, dataset, plan):
    assert "row_number(), 5, Partial" in plan(
        sales.top_products_per_country(spark, dataset)
    )


def test_market_report_aggregates_fact_before_customer_join(spark, dataset):
    optimized_plan = (
        sales.warehouse_sql(spark, dataset)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert re.search(
        r"Join Inner, \(customer_key.*\n.*Aggregate \[customer_key", optimized_plan
    )
