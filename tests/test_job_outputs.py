"""Check the jobs' auxiliary outputs against manually computed values."""

from __future__ import annotations

import logging
from datetime import date, datetime
from math import nan

import pytest

from tests.comparison import assert_matches_sql, assert_rows
from tests.datasets import EDGE_CASE_LINES, to_sheet_rows, write_dataset
from tests.frames import make_df, samples, make_dataset_table
from tests.xlsx_files import build_workbook
from tillstar.errors import QualityCheckError
from tillstar.plans import classification
from tillstar.plans.forecasts import write_market_forecasts
from tillstar.plans.intake import RawTable, ingest_tables
from tillstar.plans.preprocessing import prepare_features
from tillstar.plans.returns_load import refresh_returns_star
from tillstar.plans.sales_load import load_sales_star_from_workbooks, refresh_sales_star
from tillstar.plans.sales_reports import SalesReports
from tillstar.plans.segmentation import write_customer_segments
from tillstar.queries import returns, sales, sales_sql

AS_OF = date(2025, 8, 12)


@pytest.fixture
def csv(spark, tmp_path):
    return lambda name: spark.read.csv(
        str(tmp_path / name), header=True, inferSchema=True
    )


@pytest.fixture
def parquet(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_preprocessing(spark, tmp_path, csv, parquet):
    table = samples(
        spark, [[10, 7], [11, 7], [12, 7], [13, 7], [20, 7], [nan, 7]], "aaabbb"
    )
    prepare_features(table, str(tmp_path), data_source="garden")
    x, y = table.features
    stddev = 15.7**0.5

    unscaled = [
        (x, 5, 13.2, stddev, 10.0, 11.0, 12.0, 13.0, 20.0),
        (y, 5, 7.0, 0.0, *[7.0] * 5),
    ]
    assert_rows(csv("unscaled_summary"), unscaled)
    scaled = [(x, 5, 0.32, stddev / 10, 0.0, 0.1, 0.2, 0.3, 1.0), (y, 5, *[0.0] * 7)]
    assert_rows(csv("summary"), scaled)
    assert_rows(
        csv("box_statistics"), [(x, 0.1, 0.2, 0.3, 0.0, 0.3, 1), (y, *[0.0] * 5, 0)]
    )
    assert_rows(csv("scaled_ranges"), [(x, 0.0, 1.0), (y, 0.0, 0.0)])
    assert_rows(parquet("scaling"), [(x, 10.0, 20.0), (y, 7.0, 7.0)])
    assert_rows(csv("missing_values").where("missing > 0"), [(x, 1, 6, 5)])
    assert_rows(csv("correlations").dropna(), [(x, x, 5, 1.0)])

    class_bins = [("a", 0), ("a", 2), ("a", 4), ("b", 6), ("b", 19)]
    histograms = [
        *[(x, *class_bin, 1) for class_bin in class_bins],
        (y, "a", 0, 3),
        (y, "b", 0, 2),
    ]
    assert_rows(csv("histograms"), histograms)
    assert_rows(
        csv("pair_density"), [(x, y, *class_bin, 0, 1) for class_bin in class_bins]
    )
    assert_rows(
        parquet("one_hot"), [(n, float(n < 3), float(n >= 3)) for n in range(5)]
    )
    assert_rows(
        csv("split_classes").select("class", "total_rows"), [("a", 3), ("b", 2)]
    )
    assert spark.read.json(f"{tmp_path}/run").first().data_source == "garden"


def test_classifiers(spark, tmp_path, csv, parquet):
    table = samples(spark, [0, 1] * 20, "ab" * 20)
    classification.compare_classifiers(table, str(tmp_path))
    classification.evaluate_tree(table, str(tmp_path))
    nodes_df = parquet("tree").selectExpr(
        "node_id", "threshold", "IF(depth > 0, prediction, NULL)"
    )
    assert_rows(nodes_df, [(1, 0.5, None), (2, None, "a"), (3, None, "b")])
    assert_rows(parquet("classes"), [(0, "a"), (1, "b")])
    expected_scores = [
        (model, 32, 8, *[1.0] * 4) for model in ("DecisionTree", "KNN(k=5)")
    ]
    assert_rows(csv("comparison"), expected_scores)
    assert_rows(csv("scores"), [(8, 2, *[1.0] * 4)])


def test_customer_segments(spark, tmp_path, csv):
    customer_lines = [line for line in EDGE_CASE_LINES if line[7] in (20, 30)]
    write_customer_segments(
        make_dataset_table(spark, "invoice_lines", customer_lines), str(tmp_path), k=2
    )
    assert_rows(
        csv("segments"), [(0, 1, 1.0, 0.0, 0.0, 0.0), (1, 1, 0.0, 1.0, 1.0, 0.0)]
    )


def test_returns_star_reports(spark, tmp_path, csv):
    refresh_returns_star(
        make_dataset_table(spark, "invoice_lines", EDGE_CASE_LINES[:5]), str(tmp_path)
    )
    gross_sales = [
        (1, "Mugs", 10.0),
        (1, "Bags", 6.0),
        (2, "Mugs", 4.0),
        (2, "Other", 6.0),
    ]
    assert_rows(csv("reports/gross_sales"), [(2011, *row) for row in gross_sales])
    return_rates = [("Bags", 1, 3, 0.3333), ("Mugs", 0, 3, 0.0), ("Other", 0, 4, 0.0)]
    assert_rows(csv("reports/return_rates"), return_rates)
    net_sales = [
        ("France", 1, 16.0),
        ("France", 2, -2.0),
        ("Germany", 2, 6.0),
        ("Spain", 2, 4.0),
    ]
    assert_rows(csv("reports/net_sales").drop("year", "position"), net_sales)
    checks = [
        (name, 0, 5) for name in ("amount_consistency", "null_fks", "return_flag")
    ]
    assert_rows(csv("reports/quality"), checks)


def test_writes_rejected_workbooks_and_sanity_check_results(spark, tmp_path, csv):
    (tmp_path / "in").mkdir()
    for index, sheet in enumerate(
        [to_sheet_rows(EDGE_CASE_LINES), [["InvoiceNo"], ["1"]]]
    ):
        (tmp_path / "in" / f"{index}.xlsx").write_bytes(build_workbook(sheet))
    (tmp_path / "in" / "2.xlsx").write_bytes(b"")
    load_sales_star_from_workbooks(spark, f"{tmp_path}/in", f"{tmp_path}/star", AS_OF)
    rejected_df = spark.read.json(f"{tmp_path}/star/rejected_workbooks").select(
        "file_name", "status"
    )
    assert_rows(rejected_df, [("1.xlsx", "missing_columns"), ("2.xlsx", "unreadable")])
    assert csv("star/load_checks").where("passed").count() == 3

    SalesReports.open(spark, [f"{tmp_path}/star"]).checked_overview(
        "Peru", strict=False
    )
    assert_rows(
        csv("star/report_checks").where("NOT passed"),
        [("the drilldown has rows", False)],
    )
    guest_lines_df = make_dataset_table(spark, "invoice_lines", EDGE_CASE_LINES[5:6])
    with pytest.raises(QualityCheckError):
        refresh_sales_star(guest_lines_df, f"{tmp_path}/star", AS_OF)
    assert_rows(
        csv("star/load_checks").where("NOT passed"), [("customer_dim has rows", False)]
    )


def test_query_logs_preview_output_path(spark, tmp_path, csv, caplog):
    lines = [
        (n, "1", "A", "", 1, datetime(2025, 1, 1), 2.0, 1, f"land {n:02}")
        for n in range(25)
    ]
    with caplog.at_level(logging.INFO, "tillstar"):
        returns.net_sales_by_geography(
            spark, write_dataset(tmp_path, {"invoice_lines": lines})
        )
    [preview_path] = [
        message.split(" to ")[1] for message in caplog.messages if "preview" in message
    ]
    assert_rows(
        csv(preview_path), [(f"land {n:02}", 2025, 1, 2.0, n + 1) for n in range(20)]
    )


def test_forecasts_are_seasonal_only_for_large_markets(spark, tmp_path, parquet):
    def make_line(month: int, quantity: int, country: str) -> tuple:
        invoice_date = datetime(2023 + month // 12, month % 12 + 1, 15)
        return (
            month + quantity,
            "1",
            "A",
            "",
            quantity,
            invoice_date,
            1.0,
            None,
            country,
        )

    lines = [
        make_line(month, 900 if month % 12 == 10 else 100, "Peru")
        for month in range(24)
    ]
    lines.append(make_line(23, 48, "Fiji"))
    write_market_forecasts(
        make_dataset_table(spark, "invoice_lines", lines), str(tmp_path)
    )
    expected_peru = [
        ("Peru", 2025, n, "seasonal", 900.0 if n == 11 else 100.0) for n in range(1, 13)
    ]
    expected_fiji = [
        ("Fiji", 2025, n, "smoothed", 0.3 * 48 + 2 * 0.7**24) for n in range(1, 13)
    ]
    assert_rows(parquet("forecasts"), expected_peru + expected_fiji)


@pytest.mark.parametrize("dataset", ["sf0.01"], indirect=True)
def test_forecasts_over_two_years_of_invoices(spark, dataset):
    forecasts_df = sales.market_sales_forecast(spark, dataset)
    assert_matches_sql(forecasts_df, sales_sql.MARKET_SALES_FORECAST, dataset)


def test_ingestion_numbers_duplicate_and_null_rows_in_file_order(
    spark, tmp_path, csv, parquet
):
    rows = [(3.0, "a"), (None, None), (3.0, "a"), (nan, " b"), (6.0, "a")]
    source_path = f"{tmp_path}/in"
    plants_df = make_df(spark, rows, size="double", kind="string").coalesce(1)
    plants_df.write.option("maxRecordsPerFile", 2).parquet(source_path)
    ingest_tables(
        [RawTable("plants", parquet("in"), source_path, "kind")], f"{tmp_path}/out"
    )
    assert_rows(
        parquet("out/plants"), [(*row, n) for n, row in enumerate(rows, start=1)]
    )
    assert_rows(
        csv("out/plants_summary"), [("size", 3, 4.0, 3**0.5, 3.0, 3.0, 3.0, 4.5, 6.0)]
    )
    assert_rows(spark.read.json(f"{tmp_path}/out/run"), [(source_path, 5, "plants")])
