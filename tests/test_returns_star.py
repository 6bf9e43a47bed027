from __future__ import annotations

from datetime import datetime

import pytest

from tests.comparison import assert_rows
from tests.datasets import EDGE_CASE_LINES, to_sheet_rows
from tests.frames import make_dataset_table, values
from tests.task_metrics import measured
from tests.xlsx_files import build_workbook
from tillstar.core import session
from tillstar.errors import InvalidCellsError, MissingColumnsError
from tillstar.operators.warehouse import olap
from tillstar.operators.warehouse.quality import audit_keys
from tillstar.plans import maintenance
from tillstar.plans.incremental_load import IncrementalLoad
from tillstar.plans.returns_load import (
    ReturnsReports,
    load_returns_star_from_workbooks,
    refresh_returns_star,
)
from tillstar.schemas.stars import FACT_SALES, RETURNS_STAR
from tillstar.sources.batch_tables import BatchTable
from tillstar.sources.exports import read_csv
from tillstar.sources.warehouse import Warehouse

EXPECTED_ROW_COUNTS = {
    "dim_date": 367,
    "dim_geography": 3,
    "dim_product": 6,
    "dim_customer": 4,
    "fact_sales": 11,
}


@pytest.fixture(scope="module")
def lines(spark):
    return make_dataset_table(spark, "invoice_lines", EDGE_CASE_LINES)


@pytest.fixture(scope="module")
def star(spark, lines, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("returns"))
    assert_rows(
        refresh_returns_star(lines, location, datetime(2025, 3, 9, 2, 30)),
        EXPECTED_ROW_COUNTS.items(),
    )
    return Warehouse(spark, location, RETURNS_STAR)


def test_line_resolves_to_latest_product_for_stock_code(star):
    result_df = star.sql(
        "SELECT product_key, category, load_timestamp FROM FactSales JOIN DimProduct"
        " USING (product_key) WHERE fact_sales_key = 1"
    )
    assert_rows(result_df, [(3, "Mugs", datetime(2025, 3, 9, 2, 30))])


def test_country_tie_resolves_to_first_seen(star):
    result_df = star.sql(
        "SELECT country FROM dim_customer JOIN dim_geography USING (geography_key)"
        " WHERE customer_id = 20"
    )
    assert_rows(result_df, [("Spain",)])


def test_reports_are_sorted(star):
    reports = ReturnsReports(star)
    assert reports.return_rates().first() == ("Bags", 1, 3, 0.3333)
    assert reports.gross_sales().take(2) == [
        (2010, 4, "Candles", 9.0),
        (2011, 1, "Bags", 6.0),
    ]
    preview_rows = olap.preview(reports.net_sales(), 2).collect()
    assert preview_rows == [("France", 2011, 1, 16.0, 1), ("France", 2011, 2, -2.0, 2)]


def test_stored_star_passes_quality_checks(spark, star):
    assert (
        values(read_csv(spark, f"{star.location}/reports/quality"), "violations")
        == ["0"] * 3
    )
    assert audit_keys(
        {table.name: star.read(table) for table in RETURNS_STAR}
    ).isEmpty()


def test_workbook_load_validates_input_and_matches_dataframe_load(
    spark, star, tmp_path
):
    sheet_rows = to_sheet_rows(EDGE_CASE_LINES)
    workbook_path = tmp_path / "lines.xlsx"
    location = tmp_path / "star"
    workbook_path.write_bytes(
        build_workbook([*sheet_rows, ["1011", "A1", "LAMP", "4 pcs"]])
    )
    with pytest.raises(InvalidCellsError, match="4 pcs"):
        load_returns_star_from_workbooks(spark, str(workbook_path), str(location))
    workbook_path.write_bytes(build_workbook([row[:5] for row in sheet_rows]))
    with pytest.raises(MissingColumnsError, match="UnitPrice"):
        load_returns_star_from_workbooks(spark, str(workbook_path), str(location))
    assert not location.exists()

    workbook_path.write_bytes(build_workbook(sheet_rows))
    assert_rows(
        load_returns_star_from_workbooks(spark, str(workbook_path), str(location)),
        EXPECTED_ROW_COUNTS.items(),
    )
    fact_df = Warehouse(spark, str(location), RETURNS_STAR).read(FACT_SALES)
    assert_rows(
        fact_df.drop("load_timestamp"), star.read(FACT_SALES).drop("load_timestamp")
    )


def test_product_merge_is_idempotent(spark, lines, tmp_path):
    initial_df = make_dataset_table(
        spark,
        "stored_products",
        [(7, "A1", "RED LAMP"), (7, "A1", "RED LAMP"), (2, "C3", None)],
    )
    first_run_df = maintenance.merge_product_dimension(lines, initial_df, str(tmp_path))
    assert sorted(values(first_run_df.where("action = 'inserted'"), "product_key")) == [
        8,
        9,
        10,
        11,
        12,
    ]
    rerun_df = maintenance.merge_product_dimension(lines, initial_df, str(tmp_path))
    assert_rows(rerun_df, [(*row[:3], "kept") for row in first_run_df.collect()])


def test_customer_upsert_preserves_existing_keys_and_is_idempotent(
    spark, lines, tmp_path
):
    initial_df = make_dataset_table(
        spark, "stored_customers", [(0, None, 1), (3, 10, 2), (5, 10, None), (6, 99, 2)]
    )
    geographies_df = make_dataset_table(
        spark, "stored_geographies", [(1, "France"), (4, "France")]
    )
    first_run_df = maintenance.upsert_customer_dimension(
        lines, initial_df, geographies_df, str(tmp_path)
    )
    assert_rows(
        first_run_df,
        [
            (None, 0, 1, "retained"),
            (10, 3, 2, "retained"),
            (10, 5, 4, "updated"),
            (99, 6, 2, "kept"),
            (20, 7, None, "inserted"),
            (30, 8, None, "inserted"),
        ],
    )
    rerun_df = maintenance.upsert_customer_dimension(
        lines, initial_df, geographies_df, str(tmp_path)
    )
    assert_rows(rerun_df.drop("action"), first_run_df.drop("action"))
    assert set(values(rerun_df, "action")) == {"kept", "retained"}


def test_appends_accumulate_facts_and_report_unresolved_lines(spark, lines, tmp_path):
    dimensions = (
        make_dataset_table(
            spark, "stored_products", [(1, "A1", None), (2, "E5", None)]
        ),
        make_dataset_table(spark, "stored_customers", [(4, 10, None)]),
        make_dataset_table(spark, "stored_geographies", [(1, "France"), (2, "Spain")]),
    )
    maintenance.append_resolved_lines(
        lines.where("row_id <= 4"), *dimensions, str(tmp_path)
    )
    result = maintenance.append_resolved_lines(
        lines.where("row_id > 4"), *dimensions, str(tmp_path)
    )
    assert (result.appended, result.unresolved) == (3, 4)
    assert_rows(
        result.facts.select("row_id", "customer_key"),
        [(1, 4), (3, 0), (10, 0), (11, 0), (12, 0)],
    )
    rerun_result = maintenance.append_resolved_lines(lines, *dimensions, str(tmp_path))
    assert rerun_result.facts.count() == 5
    assert_rows(spark.read.json(f"{tmp_path}/last_append"), [(0, 6)])


def test_incremental_load_handles_failures_retries_and_overlaps(
    spark, lines, tmp_path, monkeypatch
):
    loader = IncrementalLoad(spark, str(tmp_path / "batched"))
    assert loader.load(lines, 2, 3)
    assert not loader.load(lines, 2, 3)
    first_batch_totals = loader.monthly_totals().collect()

    original_write = BatchTable.write

    def fail_on_ledger_write(self, df, batch_id):
        if self.path.endswith("ledger"):
            raise InterruptedError
        original_write(self, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", fail_on_ledger_write)
        loader.load(lines, 4, 8)
    assert_rows(loader.monthly_totals(), first_batch_totals)

    resumed_loader = IncrementalLoad(spark, str(tmp_path / "batched"))
    resumed_loader.load_in_batches(lines, 2)
    single_batch_loader = IncrementalLoad(spark, str(tmp_path / "whole"))
    single_batch_loader.load(lines, 1, 12)
    assert_rows(resumed_loader.facts(), single_batch_loader.facts())
    assert_rows(resumed_loader.monthly_totals(), single_batch_loader.monthly_totals())


def test_high_cardinality_key_audit_bounds_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 5_000, raising=False)
    fact_df = spark.range(100_001).selectExpr(
        "id % 100000 AS fact_key", "id DIV 2 AS product_key"
    )
    products_df = spark.range(50_000).toDF("product_key")
    original_conf = spark.conf.getAll
    with measured(spark) as metrics:
        violations = audit_keys({"facts": fact_df, "products": products_df}).collect()
    assert sorted(violations) == [
        ("facts", "fact_key", "duplicate", 0, 2),
        ("facts", "product_key", "orphan", 50_000, 1),
    ]
    assert 0 < metrics.rows_per_task < 15_000
    assert spark.conf.getAll == original_conf
