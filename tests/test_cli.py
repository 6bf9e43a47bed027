from __future__ import annotations

from pathlib import Path

import pytest

from tests.comparison import assert_rows
from tests.datasets import EDGE_CASE_LINES, to_sheet_rows, write_table
from tests.frames import make_basket_receipts, make_separable_samples, values
from tests.xlsx_files import build_workbook
from tillstar.cli import main
from tillstar.queries.catalog import all_queries
from tillstar.schemas.inputs import INVOICE_LINES
from tillstar.sources.exports import read_csv
from tillstar.streaming.invoices import DailyCountrySales


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command, expanding ``@name`` to ``tmp_path/name``, and return the printed rows."""

    def run_command(command: str, *extra_args: str) -> list[list[str]]:
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        assert main([*args, *extra_args]) == 0
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in table_lines[1:]
        ]

    return run_command


def test_workbook_load_reports_and_sql_end_to_end(run, tmp_path):
    (tmp_path / "lines.xlsx").write_bytes(
        build_workbook(to_sheet_rows(EDGE_CASE_LINES))
    )
    counts = run(
        "load-sales --input @lines.xlsx --format xlsx --warehouse @star --as-of 2025-08-12"
    )
    assert counts == ["12 9 7 3 6 6 6".split()]
    report = run("sales-report --warehouse @absent @star --country Spain")
    assert ["drilldown", "Spain", "2011-04", "4.0"] in report
    query = "SELECT sum(TotalSales) FROM SalesFact WHERE Country = :market"
    assert run("sql --warehouse @star --bind market Spain", query) == [["7.0"]]
    assert run("audit --warehouse @star") == []
    assert {violations for _, violations in run("check --warehouse @star")} == {"0"}


@pytest.mark.parametrize(
    ("options", "facts"),
    [
        ((), "1"),
        (("--date-pattern", "d.M.y"), "2"),
        (("--date-layouts", "day_first"), "3"),
    ],
)
def test_workbook_date_format_defaults_to_iso(run, tmp_path, options, facts):
    dates = ["2025-08-01", "2.8.2025", "31/7/2025", "03/08/2025 09:30"]
    rows = [
        ["1", "A1", "LAMP", 1, invoice_date, 2.0, 7, "Peru"] for invoice_date in dates
    ]
    (tmp_path / "lines.xlsx").write_bytes(build_workbook([*to_sheet_rows([]), *rows]))
    command = "load-sales --input @lines.xlsx --format xlsx --warehouse @star --as-of 2025-08-12"
    assert run(command, *options)[0][-1] == facts


def test_trains_models_and_mines_rules_from_tables_without_ids(spark, run, tmp_path):
    make_separable_samples(spark).rows.drop("sample_id").write.parquet(
        f"{tmp_path}/samples"
    )
    models = run("compare-classifiers --input @samples --output @models --neighbors 3")
    assert [row[:3] for row in models] == [
        ["DecisionTree", "120", "30"],
        ["KNN(k=3)", "120", "30"],
    ]
    assert all(float(row[3]) > 0.9 for row in models)
    make_basket_receipts(spark, 500).drop("basket_id").write.parquet(
        f"{tmp_path}/baskets"
    )
    run("intake --input @baskets --output @intake")
    top_rule = run("mine-rules --input @intake/rows --id row_no --output @rules")[0]
    assert top_rule[:3] == ["1", "beer", "diapers"]


@pytest.mark.parametrize(
    "training",
    [
        "train-tree --model @model --depth 2",
        "train-forest --output @ --trees 5",
        "select-classifier --output @ --depths --neighbors 3 --folds 2",
    ],
    ids=["tree", "forest", "neighbours"],
)
def test_stored_model_predicts_on_unlabelled_table(spark, run, tmp_path, training):
    make_separable_samples(spark, per_class=30).rows.write.parquet(
        f"{tmp_path}/labelled"
    )
    holdout_df = make_separable_samples(spark, per_class=30, seed=1).rows
    holdout_df.drop("class_name").write.parquet(f"{tmp_path}/fresh")
    assert run(f"{training} --input @labelled")
    run("predict --input @fresh --model @model --output @predictions")
    predictions_df = spark.read.parquet(f"{tmp_path}/predictions").join(
        holdout_df, "sample_id"
    )
    assert predictions_df.where("predicted = class_name").count() > 0.9 * 90


def test_watch_and_query_commands(spark, run, tmp_path):
    write_table(
        tmp_path / "data" / "invoice_lines.parquet", "invoice_lines", EDGE_CASE_LINES
    )
    run("watch daily-sales --input @data --output @daily")
    assert DailyCountrySales(spark, f"{tmp_path}/daily").days().count() == 10
    assert run("query top_countries --data-dir @data --rows 1 --save @top") == [
        ["1", "France", "16.0"]
    ]
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3


def test_exports_lines_to_csv_and_invoices_to_json(spark, run, tmp_path):
    write_table(tmp_path / "lines.parquet", "invoice_lines", EDGE_CASE_LINES)
    run("export csv --input @lines.parquet --output @csv")
    assert_rows(read_csv(spark, f"{tmp_path}/csv", INVOICE_LINES), EDGE_CASE_LINES)
    run("export json --input @lines.parquet --output @json --max-lines 1")
    assert values(spark.read.json(f"{tmp_path}/json"), "line_count") == [1] * 11


def test_forecast_and_match_returns_commands(run, tmp_path):
    write_table(tmp_path / "lines.parquet", "invoice_lines", EDGE_CASE_LINES)
    forecasts = run(
        "forecast --input @lines.parquet --output @ahead --horizon 1 --smoothing 1"
    )
    assert ["Spain", "2012", "1", "smoothed", "21.0"] in forecasts and len(
        forecasts
    ) == 3
    matched_returns = run("match-returns --input @lines.parquet --output @traced")
    assert matched_returns == [["5", "10", "B2", "1", "2", "120", "matched"]]


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    path_args = ["--input", f"{tmp_path}/absent", "--warehouse", str(tmp_path)]
    assert main(["load-returns", *path_args]) == 1
    assert "Input not found" in capsys.readouterr().err


def test_invalid_argument_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    make_basket_receipts(spark, 5).write.parquet(f"{tmp_path}/baskets")
    path_args = ["--input", f"{tmp_path}/baskets", "--output", f"{tmp_path}/rules"]
    assert main(["mine-rules", *path_args, "--min-support", "3"]) == 1
    assert "min_support" in capsys.readouterr().err


def test_documentation_lists_every_named_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []
