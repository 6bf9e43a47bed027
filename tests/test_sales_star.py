from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows
from tests.datasets import EDGE_CASE_LINES, write_table
from tests.frames import make_df, make_dataset_table, values
from tillstar.errors import MissingInputError, QualityCheckError, IncompleteLoadError
from tillstar.operators.warehouse.cleaning import clean_sales_lines
from tillstar.operators.warehouse.quality import audit_keys, check_sales_star
from tillstar.operators.warehouse.trailing_window import trailing_windows
from tillstar.plans.sales_load import load_sales_star, refresh_sales_star
from tillstar.plans.sales_reports import SalesReports
from tillstar.queries import sales_sql
from tillstar.schemas.stars import (
    CUSTOMER_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    SALES_STAR,
    TIME_DIM,
)
from tillstar.sources.warehouse import Warehouse

AS_OF = date(2025, 8, 12)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("sales")
    extract_path = write_table(
        base_dir / "lines.parquet", "invoice_lines", EDGE_CASE_LINES
    )
    counts = load_sales_star(spark, extract_path, str(base_dir / "star"), AS_OF)
    assert_rows(counts, [(12, 9, 7, 3, 6, 6, 6)])
    return Warehouse(spark, str(base_dir / "star"), SALES_STAR)


def test_cleaning_is_idempotent(spark):
    cleaned_df = clean_sales_lines(
        make_dataset_table(spark, "invoice_lines", EDGE_CASE_LINES)
    )
    assert_rows(clean_sales_lines(cleaned_df), cleaned_df)


@pytest.mark.parametrize(
    ("moments", "start", "end", "keeps_all"),
    [
        ([datetime(2025, 7, 13)], date(2024, 8, 12), AS_OF, False),
        (
            [datetime(2025, 7, 12, 23), datetime(2024, 7, 12)],
            date(2024, 7, 12),
            date(2025, 7, 12),
            False,
        ),
        (
            [datetime(2025, 7, 12, 23), datetime(2020, 1, 1, 5)],
            date(2020, 1, 1),
            date(2025, 7, 12),
            True,
        ),
        ([datetime(2025, 8, 12, 0, 0, 1)], AS_OF, AS_OF, True),
    ],
    ids=["thirty days old", "stale", "stale and empty", "all in the future"],
)
def test_trailing_window(spark, moments, start, end, keeps_all):
    lines_df = make_df(
        spark, [(timestamp,) for timestamp in moments], invoice_date="timestamp_ntz"
    )
    [window] = trailing_windows(lines_df, [AS_OF])
    assert (window.start, window.end, window.keeps_all) == (start, end, keeps_all)


def test_anonymous_lines_are_included_in_product_totals_but_not_fact(star):
    assert sum(values(star.read(PRODUCT_DIM), "product_total_sales")) == 34.0
    assert sum(values(star.read(SALES_FACT), "total_sales")) == 29.0


def test_country_tie_resolves_alphabetically(star):
    assert values(
        star.read(CUSTOMER_DIM).where("customer_id_original = 20"), "country"
    ) == ["Germany"]


def test_stored_star_has_valid_keys_and_monthly_partitions(star):
    assert audit_keys({table.name: star.read(table) for table in SALES_STAR}).isEmpty()
    partitions = sorted(
        path.name for path in Path(star.path(SALES_FACT)).glob("month_key=*")
    )
    assert partitions == [
        f"month_key={month}" for month in (201012, 201101, 201104, 201107)
    ]


def test_quality_checks_count_injected_violations(star):
    tables = star.read_star()
    assert set(values(check_sales_star(tables), "violations")) == {0}
    invalid_df = (
        tables["sales_fact"].where("fact_id = 1").withColumn("total_sales", F.lit(-1.0))
    )
    tables["sales_fact"] = tables["sales_fact"].union(invalid_df)
    tables["time_dim"] = tables["time_dim"].limit(0)
    assert dict(check_sales_star(tables).where("violations > 0").collect()) == {
        "key_problems": 6,
        "line_totals": 1,
        "negative_sales": 1,
        "customer_totals": 1,
        "empty_time_dim": 1,
    }


def test_load_with_empty_dimension_fails_and_preserves_existing_star(spark, star):
    anonymous_df = make_dataset_table(spark, "invoice_lines", [EDGE_CASE_LINES[5]])
    original_counts = star.row_counts()
    with pytest.raises(QualityCheckError, match="customer_dim"):
        refresh_sales_star(anonymous_df, star.location, AS_OF)
    assert (
        Warehouse.open(spark, [star.location], SALES_STAR).row_counts()
        == original_counts
    )


def test_reports_use_first_existing_location_and_are_sorted(spark, star):
    reports = SalesReports.open(spark, [f"{star.location}-absent", star.location])
    assert reports.rollup().collect() == [
        ("France", 2011, 1, 16.0),
        ("Germany", 2011, 2, 6.0),
        ("Spain", 2011, 2, 4.0),
        ("Spain", 2010, 4, 3.0),
        ("France", 2011, 3, 0.0),
    ]
    assert reports.drilldown("Spain").collect() == [(2010, 12, 3.0), (2011, 4, 4.0)]
    assert reports.slice().collect() == [("Electronics", 16.0), ("Other", 13.0)]
    assert reports.top_countries(2).collect() == [
        (1, "France", 16.0),
        (2, "Spain", 7.0),
    ]


def test_empty_drilldown_fails_quality_check(spark, star):
    with pytest.raises(QualityCheckError, match="drilldown"):
        SalesReports.open(spark, [star.location]).checked_overview("spain")


def test_sql_binds_parameters_with_pascal_and_snake_case_identifiers(star):
    positional_df = star.sql(
        "SELECT sum(TotalSales) FROM SalesFact JOIN TimeDim USING (DateKey) WHERE IsWeekend = ?",
        [1],
    )
    assert_rows(positional_df, [(16.0,)])
    named_sql = "SELECT count(*) FROM sales_fact WHERE country = :country"
    assert_rows(star.sql(named_sql, {"country": "Spain"}), [(2,)])
    # Simulate a SQL injection attempt.
    assert_rows(star.sql(named_sql, {"country": "x' OR '1' = '1"}), [(0,)])


def test_reports_reject_missing_warehouse_or_table_but_allow_empty_tables(
    spark, tmp_path
):
    with pytest.raises(MissingInputError, match="No warehouse"):
        SalesReports.open(spark, [str(tmp_path / "absent")])
    with pytest.raises(MissingInputError, match="sales_fact"):
        SalesReports.open(spark, [str(tmp_path)])
    Warehouse(spark, str(tmp_path), SALES_STAR).recreate()
    assert SalesReports.open(spark, [str(tmp_path)]).rollup().isEmpty()


def test_slice_without_product_dimension_counts_each_fact_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), [CUSTOMER_DIM, TIME_DIM])
    warehouse.recreate()
    rows = [("A1", "RED LAMP", 10.0), ("A1", "BLUE MUG", 4.0), ("C3", None, 6.0)]
    fact_df = make_df(
        spark, rows, stock_code="string", description="string", total_sales="double"
    )
    fact_df.write.parquet(warehouse.path(SALES_FACT))
    assert_rows(
        SalesReports.open(spark, [str(tmp_path)]).slice(),
        [("Electronics", 10.0), ("Other", 10.0)],
    )


@pytest.mark.parametrize("dataset", ["awkward"], indirect=True)
def test_load_overwrites_partial_output_of_failed_load(
    spark, configure, star, dataset, tmp_path
):
    tables = star.read_star()
    tables["time_dim"] = tables["time_dim"].withColumn(
        "day", F.raise_error("stopped midway")
    )
    with pytest.raises(Exception, match="stopped midway"):
        Warehouse(spark, str(tmp_path), SALES_STAR).refresh(tables)
    with pytest.raises(IncompleteLoadError):
        SalesReports.open(spark, [str(tmp_path)])
    (tmp_path / "sales_fact" / "_temporary").mkdir()
    (tmp_path / "sales_fact" / "part-00000.parquet").write_text(
        "made-up half-written file"
    )

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    load_sales_star(spark, f"{dataset}/invoice_lines.parquet", str(tmp_path), AS_OF)
    warehouse = Warehouse.open(spark, [str(tmp_path)], SALES_STAR)
    for table in SALES_STAR:
        sql = getattr(sales_sql, table.name.upper())
        assert_matches_sql(warehouse.read(table).drop("month_key"), sql, dataset)
