"""Workbook parsing and ingestion tests. All workbooks, including corrupt ones, are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timedelta
from zipfile import BadZipFile

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows, run_sql
from tests.datasets import EDGE_CASE_LINES, write_dataset
from tests.frames import values
from tests.xlsx_files import build_workbook_from_xml, read_sheet_values, build_workbook
from tillstar.errors import MissingInputError, UnreadableWorkbookError
from tillstar.queries import ingest, sales, streams
from tillstar.queries.ingest_sql import CLEAN_TEXT_CELLS
from tillstar.queries.sales_sql import SALES_STAR_LOAD
from tillstar.schemas.inputs import SHEET_HEADERS
from tillstar.sources.workbooks import read_workbook_folder
from tillstar.sources.xlsx import read_first_sheet

HEADER_ROW = '<row><c t="str"><v>Value</v></c><c t="str"><v>Date</v></c></row>'


def read(content: bytes) -> list[tuple]:
    return read_first_sheet(content, ["Value", "Date"], date_header="Date").rows


@pytest.mark.parametrize("shared", [True, False])
def test_headers_are_trimmed_case_sensitive_and_use_leftmost_match(shared):
    rows = [
        ["value", "\u00a0Date\n", "Value ", "Value", "Notes"],
        ["ignored", "soon", " padded ", "ignored"],
        [],
        ["ignored", None, None, "ignored", "ignored"],
        [None, None, ""],
    ]
    assert read(build_workbook(rows, shared)) == [
        (2, [" padded ", "soon"]),
        (5, ["", None]),
    ]


@pytest.mark.parametrize(
    ("stored", "text"),
    [
        ("12", "12"),
        ("1200.0", "1200"),
        ("2.3700000000000001", "2.37"),
        ("1.5E-7", "0.00000015"),
        ("1E+21", "1" + "0" * 21),
        ("-0.0", "0"),
        ("9007199254740993", "9007199254740993"),
    ],
)
def test_formats_numbers_as_shortest_plain_decimal(stored, text):
    assert read(
        build_workbook_from_xml(f"{HEADER_ROW}<row><c><v>{stored}</v></c></row>")
    ) == [(2, [text, None])]


def test_converts_serial_dates_to_timestamps_rounded_to_seconds():
    rows = [["Date"], [45109.75], [45109.9999999], [1], [1e9]]
    expected = [
        "2023-07-02 18:00:00",
        "2023-07-03 00:00:00",
        "1899-12-31 00:00:00",
        "1000000000",
    ]
    assert [cells[1] for _, cells in read(build_workbook(rows))] == expected


def test_supports_1904_date_system():
    sheet_xml = f'{HEADER_ROW}<row><c r="B2"><v>1</v></c></row>'
    content = build_workbook_from_xml(sheet_xml, settings='<workbookPr date1904="1"/>')
    assert read(content) == [(2, [None, "1904-01-02 00:00:00"])]


def test_chunked_read_does_not_drop_or_duplicate_rows():
    texts = [
        f"茶 {number}" * (30_000 if number == 700 else 1) for number in range(6000)
    ]
    actual = read(build_workbook([["Value"], *[[text] for text in texts]]))
    assert actual == [
        (row_number, [text, None]) for row_number, text in enumerate(texts, start=2)
    ]


def test_reads_rich_text_formula_and_error_cells():
    rich_text_xml = "<r><t>tea </t></r><r><t>pot_x000D_</t></r><rPh><t>guide</t></rPh>"
    cells = [
        't="s"><v>0</v>',
        't="b"><v>1</v>',
        't="e"><v>#REF!</v>',
        "><f>1+1</f><v>2</v>",
        's="1">',
    ]
    sheet_xml = HEADER_ROW + "".join(f"<row><c {cell}</c></row>" for cell in cells)
    actual = [
        row_cells[0]
        for _, row_cells in read(build_workbook_from_xml(sheet_xml, [rich_text_xml]))
    ]
    assert actual == ["tea pot\r", "TRUE", "#REF!", "2"]


def test_reads_folder_in_upload_order_and_reports_unreadable_files(spark, tmp_path):
    for name in ("10 june.xlsx", "9 a+b 100%.XLSX", "archive.xlsx"):
        (tmp_path / name).write_bytes(
            build_workbook([["InvoiceNo"], [f"{name} 1"], [f"{name} 2"]])
        )
    (tmp_path / "empty file.xlsx").write_bytes(b"")
    (tmp_path / "broken.xlsx").write_bytes(
        build_workbook_from_xml(HEADER_ROW + "<row><c>")
    )
    (tmp_path / "flipped bit.xlsx").write_bytes(
        build_workbook([["InvoiceNo"]]).replace(b">7<", b">6<")
    )
    (tmp_path / "notes.txt").write_text("no workbook")
    workbooks = read_workbook_folder(spark, str(tmp_path))

    assert values(workbooks.ordered_cells().orderBy("row_id"), "invoice_no") == [
        f"{name} {line}"
        for name in ("9 a+b 100%.XLSX", "10 june.xlsx", "archive.xlsx")
        for line in (1, 2)
    ]
    unreadable_files = values(
        workbooks.rejected().where("error IS NOT NULL"), "file_name"
    )
    assert sorted(unreadable_files) == [
        "broken.xlsx",
        "empty file.xlsx",
        "flipped bit.xlsx",
    ]
    with pytest.raises(UnreadableWorkbookError):
        workbooks.require_readable()


def test_py4j_call_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = Counter()
    original_send_command = client.send_command

    def spy_send_command(command, *args, **kwargs):
        call_counts[num_files] += command.startswith("c\n")
        return original_send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    for num_files in (4, 400):
        for file_index in range(num_files):
            (tmp_path / f"{file_index}.xlsx").write_bytes(
                b"no workbook" * (file_index % 2)
            )
        rejected_df = read_workbook_folder(spark, str(tmp_path)).rejected()
        assert rejected_df.where("error = 'empty file'").count() == num_files // 2
    assert 0 < call_counts[400] <= call_counts[4]


def test_parses_each_date_with_first_valid_format(spark, tmp_path):
    cases = [
        ("2024-03-10T02:30", "iso", datetime(2024, 3, 10, 2, 30)),
        ("\u00a003/04/2025 ", "month_first", datetime(2025, 3, 4)),
        ("3/10/2024 02:30:59", "month_first", datetime(2024, 3, 10, 2, 30, 59)),
        ("13/4/2025 23:59", "day_first", datetime(2025, 4, 13, 23, 59)),
        ("2025-02", "month_only", datetime(2025, 2, 1)),
    ]
    unparseable_dates = [
        "29/02/2025",
        "3/4/25",
        "3/4/2025 9:30",
        "3/4/2025 24:00",
        "1/1/0000",
        "2025-13",
    ]
    cases += [
        (text, "unreadable", None)
        for text in (*unparseable_dates, "2025-2", "٣/٤/2025", None)
    ]
    workbook_bytes = build_workbook(
        [list(SHEET_HEADERS), *[["1", "A1", "", 1, case[0], 2] for case in cases]]
    )
    dataset_dir = write_dataset(
        tmp_path, {"invoice_workbooks": [(7, "dates.xlsx", workbook_bytes)]}
    )
    expected = [
        (7, row_number, *case, case[2] is not None)
        for row_number, case in enumerate(cases, start=2)
    ]
    assert_rows(ingest.workbook_mixed_dates(spark, dataset_dir), expected)
    day_first_df = ingest.workbook_mixed_dates(spark, dataset_dir, ["day_first"]).where(
        "sheet_row = 3"
    )
    assert values(day_first_df, "invoice_date") == [datetime(2025, 4, 3)]


def test_missing_folder_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_workbook_folder(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("dataset", ["awkward"], indirect=True)
class TestUploadedWorkbooks:
    def test_cells_round_trip(self, spark, dataset):
        def format_cell(value):
            return None if value is None else str(value).removesuffix(".0")

        cell_rows = [
            (line[0] + 1, *map(format_cell, line[1:])) for line in EDGE_CASE_LINES
        ]
        expected = [
            (workbook_id, *row) for workbook_id in (-4, 2**62) for row in cell_rows
        ]
        two_column_row = (12, 2, None, "A1", None, None, None, None, None, "Peru")
        assert_rows(ingest.read_workbooks(spark, dataset), [*expected, two_column_row])

    def test_intake_check_reports_status_per_workbook(self, spark, dataset):
        missing_columns = ["InvoiceDate", "InvoiceNo", "Quantity", "UnitPrice"]
        assert_rows(
            ingest.workbook_intake_check(spark, dataset),
            [
                (-4, "again.xlsx", "ok", [], 12),
                (2**62, "again.xlsx", "ok", [], 12),
                (9, "cut off.xlsx", "unreadable", None, None),
                (10, "nothing.xlsx", "unreadable", None, None),
                (11, "header only.xlsx", "empty", [], 0),
                (12, "a/b.xlsx", "missing_columns", missing_columns, 1),
            ],
        )

    def test_star_load_does_not_deduplicate_repeated_uploads(self, spark, dataset):
        assert_rows(
            sales.workbooks_to_sales_star(spark, dataset), [(25, 18, 14, 3, 6, 6, 12)]
        )

    def test_stream_logs_every_file(self, spark, dataset):
        loaded_files = [(workbook_id, True, 12, 9, 61.0) for workbook_id in (-4, 2**62)]
        empty_or_invalid_files = [
            (9, False, 0, 0, 0.0),
            (10, False, 0, 0, 0.0),
            (11, True, 0, 0, 0.0),
            (12, True, 1, 0, 0.0),
        ]
        assert_rows(
            streams.stream_workbook_ingest(spark, dataset),
            loaded_files + empty_or_invalid_files,
        )


def brute_force_cells(dataset: str) -> Iterator[tuple]:
    def format_cell(header: str, value: str | float | None) -> str | None:
        if not isinstance(value, float):
            return value
        if header == "InvoiceDate":
            return str(
                datetime(1899, 12, 30) + timedelta(seconds=round(value * 86_400))
            )
        return np.format_float_positional(value, trim="-")

    for upload in pq.read_table(f"{dataset}/invoice_workbooks.parquet").to_pylist():
        try:
            rows = read_sheet_values(upload["file_bytes"])
        except BadZipFile:
            continue
        column_by_header = {
            str(header).strip(): column
            for column, header in reversed(rows.pop(1, {}).items())
        }
        for row_number, cells in rows.items():
            texts = [
                format_cell(header, cells.get(column_by_header.get(header)))
                for header in SHEET_HEADERS
            ]
            if set(texts) != {None}:
                yield upload["workbook_id"], row_number, *texts


@pytest.mark.parametrize("dataset", ["sf0.01"], indirect=True)
def test_workbook_read_and_load_match_brute_force_reference(spark, dataset, tmp_path):
    cell_rows = list(brute_force_cells(dataset))
    assert_rows(ingest.read_workbooks(spark, dataset), cell_rows)

    numbered_rows = [(row_id, *row[2:]) for row_id, row in enumerate(cell_rows)]
    _, lines = run_sql(
        CLEAN_TEXT_CELLS, write_dataset(tmp_path, {"invoice_cells": numbered_rows})
    )
    typed_dataset = write_dataset(
        tmp_path, {"invoice_lines": [line[:-1] for line in lines]}
    )
    _, [(_, *counts)] = run_sql(SALES_STAR_LOAD, typed_dataset)
    assert_rows(
        sales.workbooks_to_sales_star(spark, dataset), [(len(cell_rows), *counts)]
    )
