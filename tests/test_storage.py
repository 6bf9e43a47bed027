from __future__ import annotations

import random
from datetime import datetime
from math import inf, nan
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows
from tests.frames import make_df, make_dataset_table, values
from tests.task_metrics import measured
from tillstar.core.frames import collect_at_most
from tillstar.core.workspace import new_scratch_path, get_checkpoint_dir
from tillstar.errors import (
    InvalidCellsError,
    MissingColumnsError,
    MissingInputError,
    TillstarError,
    TooManyValuesError,
)
from tillstar.functions.dates import TextDates
from tillstar.operators.warehouse import grouping
from tillstar.operators.warehouse.grouping import invoice_parts
from tillstar.sources import batch_tables, exports
from tillstar.sources.batch_tables import (
    BatchTable,
    CounterTable,
    UpsertTable,
    VersionedTable,
)
from tillstar.sources.invoices import CSV, ExtractFormat, read_invoice_lines

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


def inject_failure(df):
    return df.withColumn(
        "value", F.raise_error("stopped midway").cast("bigint")
    ).repartition(1)


@pytest.mark.parametrize(
    ("write", "read"),
    [(exports.write_csv, exports.read_csv), (exports.write_json, exports.read_json)],
)
def test_exports_overwrite_previous_output_and_round_trip(spark, tmp_path, write, read):
    rng = random.Random(3)
    # Synthetic strings built from characters that CSV dialects treat specially.
    texts = [None, "\\N", "null", "x" * 70_000]
    texts += [
        "".join(rng.choices('",\\\r\n \t#\0a\ufeff茶\U0001f381', k=n % 6))
        for n in range(600)
    ]
    numbers = [None, nan, inf, -inf, -0.0, 0.1 + 0.2, 5e-324]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime.max,
    ]
    rows = [
        (text, rng.choice(numbers), rng.choice(timestamps), rng.choice(texts))
        for text in texts
    ]
    schema = {
        "first": "string",
        "number": "double",
        "moment": "timestamp_ntz",
        "last": "string",
    }
    write(make_df(spark, rows[:3], **schema), str(tmp_path))
    write(make_df(spark, rows, **schema), str(tmp_path))
    actual = read(spark, str(tmp_path), schema).collect()
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, rows))


def test_invoices_are_split_into_full_parts_in_source_order(spark):
    invoice_by_row_id = {3 * n: "long" if n % 20 else "short" for n in range(-50, 50)}
    lines_df = make_dataset_table(
        spark,
        "invoice_lines",
        [(*line, *[None] * 7) for line in invoice_by_row_id.items()],
    )
    parts = sorted(invoice_parts(lines_df, max_lines=10).collect())
    sizes = [(part.part_no, part.part_count, part.line_count) for part in parts]
    assert sizes == [*[(n, 10, 10) for n in range(1, 10)], (10, 10, 5), (1, 1, 5)]
    exported_lines = [
        (part.invoice_no, line.row_id) for part in parts for line in part.lines
    ]
    assert exported_lines == sorted(
        (invoice_no, row_id) for row_id, invoice_no in invoice_by_row_id.items()
    )


def test_only_oversized_invoices_are_shuffled_more_than_once(spark, monkeypatch):
    monkeypatch.setattr(grouping, "_MAX_GATHERED_LINES", 100, raising=False)
    row_ids_by_invoice = {str(n): range(100 * n, 100 * n + 100) for n in range(100)}
    row_ids_by_invoice |= {"long": range(-101, 0), None: range(-300, -101)}
    rows = [
        (row_id, invoice_no, *[None] * 7)
        for invoice_no, row_ids in row_ids_by_invoice.items()
        for row_id in row_ids
    ]
    captured_dfs = []
    original_number_rows = grouping.number_rows

    def spy_number_rows(df, *args):
        captured_dfs.append(df)
        return original_number_rows(df, *args)

    monkeypatch.setattr(grouping, "number_rows", spy_number_rows)
    with measured(spark) as metrics:
        parts = invoice_parts(
            make_dataset_table(spark, "invoice_lines", rows[::-1]), max_lines=60
        ).collect()
    assert sorted(
        (*part[:3], [line.row_id for line in part.lines]) for part in parts
    ) == sorted(
        (invoice_no, part_index + 1, 2, list(row_ids[60 * part_index :][:60]))
        for invoice_no, row_ids in row_ids_by_invoice.items()
        for part_index in range(2 if invoice_no else 0)
    )
    assert [df.count() for df in captured_dfs] == [101]
    assert metrics.shuffled_rows < 1.1 * len(rows)


@pytest.mark.parametrize("target", ["", "notes.txt"], ids=["folder", "file"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        exports.write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_export_does_not_overwrite_other_tables_or_files_added_to_export_dir(
    spark, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    exports.write_csv(spark.range(1), f"{tmp_path}/export")
    (tmp_path / "export" / "notes.txt").write_text("keep")
    for dir_name in ("input", "export"):
        with pytest.raises(FileExistsError):
            exports.write_csv(spark.range(1), f"{tmp_path}/{dir_name}")
    assert spark.read.parquet(f"{tmp_path}/input").count() == 3


def test_csv_with_sheet_headers_gets_typed_columns_and_row_ids(spark, tmp_path):
    extract_path = tmp_path / "lines.csv"
    extract_path.write_bytes(
        b" InvoiceNo ,StockCode,Quantity,InvoiceDate,UnitPrice\r\n"
        b"9,B,2.6,2024-03-10 02:30,1.5\r\n"
        b"1,A,3,soon,2\r\n"
    )
    assert_rows(
        read_invoice_lines(spark, str(extract_path), CSV),
        [
            (1, "9", "B", None, 2, datetime(2024, 3, 10, 2, 30), 1.5, None, None),
            (2, "1", "A", None, 3, None, 2.0, None, None),
        ],
    )
    with pytest.raises(InvalidCellsError, match="row 1, quantity: '2.6'"):
        read_invoice_lines(spark, str(extract_path), CSV, strict=True)


def test_custom_date_pattern_is_parsed_without_time_zone(spark, tmp_path):
    extract_path = tmp_path / "lines.csv"
    lines = [
        f"1,A,1,2,{timestamp}"
        for timestamp in ("3/10/2024 2:30", "2024-03-11", "2/30/2024 9:00")
    ]
    extract_path.write_text(
        "\n".join(["InvoiceNo,StockCode,Quantity,UnitPrice,InvoiceDate", *lines])
    )
    us_format = ExtractFormat("csv", TextDates(pattern="M/d/y H:m"))
    actual = values(
        read_invoice_lines(spark, str(extract_path), us_format), "invoice_date"
    )
    assert actual == [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11), None]
    with pytest.raises(InvalidCellsError, match="2/30/2024"):
        read_invoice_lines(spark, str(extract_path), us_format, strict=True)


def test_errors_identify_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent"):
        read_invoice_lines(spark, str(tmp_path / "absent"))
    exports.write_parquet(make_df(spark, [("1",)], InvoiceNo="string"), str(tmp_path))
    with pytest.raises(MissingColumnsError, match="unit_price"):
        read_invoice_lines(spark, str(tmp_path))


def test_retried_or_uncommitted_batch_adds_no_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    df = make_df(spark, [(1, "a")], value="int", key="string")
    table.write(df, 0)
    table.write(df, 0)
    df.write.parquet(f"{tmp_path}/block=0/batch=1")
    assert_rows(table.read(), [("a", 1)])


def test_completed_batch_blocks_are_read_from_compacted_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "_BLOCK_BATCHES", 3)
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.write(make_df(spark, [("a", batch_id)], **KEY_VALUE_SCHEMA), batch_id)
    assert len(table.read().inputFiles()) == 3
    for max_batch_id in (None, 5, 3, 1, -1):
        expected_batch_ids = range(7 if max_batch_id is None else max_batch_id + 1)
        assert_rows(
            table.read(max_batch_id),
            [("a", batch_id) for batch_id in expected_batch_ids],
        )


def test_failed_publish_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.publish(make_df(spark, [("a", 1)], **KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="stopped midway"):
        table.publish(inject_failure(table.read()))
    assert_rows(table.read(), [("a", 1)])
    table.publish(make_df(spark, [("b", 2)], **KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [("b", 2)])


@pytest.mark.parametrize(
    ("kind", "earlier", "latest"), [(UpsertTable, 3, 5), (CounterTable, 6, 15)]
)
def test_keyed_tables_stay_consistent_across_retries_and_snapshots(
    spark, tmp_path, monkeypatch, kind, earlier, latest
):
    monkeypatch.setattr(batch_tables, "_BLOCK_BATCHES", 3)
    table = kind(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=2)
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.write(
            make_df(
                spark,
                [("often", batch_id + 1), (f"once {batch_id}", None)],
                **KEY_VALUE_SCHEMA,
            ),
            batch_id,
        )
    assert_rows(
        table.read(), [("often", latest), *[(f"once {n}", None) for n in range(5)]]
    )
    assert_rows(table.read(through=2).where("key = 'often'"), [("often", earlier)])


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooManyValuesError):
        collect_at_most(spark.range(4), 3, "rows")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TillstarError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
