"""Streaming recovery tests: each job fails between a batch's write and commit, then restarts."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations, product

import pytest

from tests.comparison import assert_matches_sql, assert_rows
from tests.datasets import (
    EDGE_CASE_LINES,
    to_sheet_rows,
    make_edge_case_tables,
    write_table,
)
from tests.xlsx_files import build_workbook
from tillstar.queries import ingest_sql, inputs, streams_sql
from tillstar.schemas.inputs import DATASET_TABLES
from tillstar.sources.datasets import read_dataset_table
from tillstar.streaming import runner
from tillstar.streaming.invoices import (
    CustomerTotals,
    DailyCountrySales,
    LineCleaner,
    WorkbookIngest,
)
from tillstar.streaming.mining import NearestCenterScorer, PairRuleTracker
from tillstar.streaming.quality import FactMonitor

pytestmark = pytest.mark.parametrize("dataset", ["awkward"], indirect=True)


@pytest.fixture
def interrupt(monkeypatch):
    """Return a helper that runs a job and injects a failure after its second batch is written."""
    original_start = runner.start

    def start_with_failure(stream_df, write_batch, *args):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped midway")

        return original_start(stream_df, write_and_fail, *args)

    def run_until_failure(start_job) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped midway"
        ):
            patch.setattr(runner, "start", start_with_failure)
            start_job().awaitTermination()

    return run_until_failure


@pytest.fixture
def feed(spark, tmp_path, interrupt):
    """Return a helper that streams a table as three files, failing and restarting the job.

    The last file arrives after the failure and has an old modification time.
    """

    def run_with_restart(table_name: str, start_job) -> None:
        rows = make_edge_case_tables()[table_name]
        input_dir = tmp_path / "inbox"
        for file_index in range(2):
            write_table(
                input_dir / f"{file_index}.parquet", table_name, rows[file_index::3]
            )
        stream_df = runner.watch_folder(
            spark, str(input_dir), DATASET_TABLES[table_name], files_per_batch=1
        )
        interrupt(lambda: start_job(stream_df))
        write_table(input_dir / "2.parquet", table_name, rows[2::3])
        os.utime(input_dir / "2.parquet", (86_400, 86_400))
        start_job(stream_df).awaitTermination()

    return run_with_restart


def test_line_cleaner(spark, dataset, tmp_path, feed):
    job = LineCleaner(spark, str(tmp_path))
    feed("invoice_lines", job.start)
    assert_matches_sql(job.clean_lines(), ingest_sql.CLEAN_SALES_LINES, dataset)
    expected_rejected_df = inputs.raw_lines(spark, dataset).join(
        job.clean_lines(), "row_id", "left_anti"
    )
    assert_rows(job.rejected_lines().drop("reason"), expected_rejected_df)


def test_daily_country_sales(spark, dataset, tmp_path, feed):
    job = DailyCountrySales(spark, str(tmp_path))
    feed("invoice_lines", job.start)
    assert_matches_sql(job.days(), streams_sql.STREAM_DAILY_COUNTRY_SALES, dataset)


def test_customer_totals(spark, dataset, tmp_path, feed):
    job = CustomerTotals(spark, str(tmp_path))
    feed("invoice_lines", job.start)
    assert_matches_sql(job.customers(), streams_sql.STREAM_CUSTOMER_TOTALS, dataset)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_fact_monitor(spark, dataset, tmp_path, feed):
    job = FactMonitor(spark, str(tmp_path))
    products_df = read_dataset_table(spark, dataset, "stored_products")
    feed("stored_facts", lambda fact_df: job.start(fact_df, products_df))
    assert_matches_sql(job.faults(), streams_sql.STREAM_FACT_QUALITY, dataset)


def test_pair_rule_tracker(spark, dataset, tmp_path, feed):
    job = PairRuleTracker(spark, str(tmp_path))
    feed("grocery_baskets", lambda baskets_df: job.start(baskets_df, "item_names"))
    assert_matches_sql(job.rules(), streams_sql.STREAM_PAIR_RULES, dataset)


def test_stored_pair_counts_are_complete_after_each_batch(spark, dataset, tmp_path):
    job = PairRuleTracker(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    expected = Counter()
    items = [f"item {i:03}" for i in range(300)]
    for batch_id, baskets in enumerate(
        [[items, items[:2], []], [items[100::2], items[-2:]]]
    ):
        write_table(
            input_dir / f"{batch_id}.parquet",
            "grocery_baskets",
            list(enumerate(baskets)),
        )
        stream_df = runner.watch_folder(
            spark, str(input_dir), DATASET_TABLES["grocery_baskets"]
        )
        job.start(stream_df, "item_names").awaitTermination()
        for basket, itemset_size in product(baskets, range(3)):
            expected.update(combinations(basket, itemset_size))
        assert {
            tuple(itemset): count for itemset, count in job.counts().collect()
        } == expected


def test_nearest_center_scorer(spark, dataset, tmp_path, feed):
    job = NearestCenterScorer(spark, str(tmp_path))
    flowers = inputs.load_flowers(spark, dataset)
    job.fit(flowers)
    feed("flower_samples", lambda samples_df: job.start(flowers.with_rows(samples_df)))
    assignments_df = job.assignments().withColumnRenamed("id", "sample_id")
    assert_matches_sql(assignments_df, streams_sql.STREAM_NEAREST_CENTER, dataset)


def test_workbook_ingest(spark, dataset, tmp_path, interrupt, configure):
    configure("spark.sql.streaming.fileSource.log.compactInterval", 3)
    input_dir = tmp_path / "inbox"
    workbook_bytes = build_workbook(to_sheet_rows(EDGE_CASE_LINES))
    input_dir.mkdir()
    for name, content in {
        "1.xlsx": workbook_bytes,
        "2.xlsx": b"",
        "3.xlsx": workbook_bytes,
    }.items():
        (input_dir / name).write_bytes(content)
    job = WorkbookIngest(spark, str(input_dir), str(tmp_path))
    interrupt(lambda: job.start(files_per_batch=2))
    job.start().awaitTermination()
    (input_dir / "4.xlsx").write_bytes(b"")
    job.start().awaitTermination()

    file_log_df = job.files().select("workbook_id", "status", "clean_lines")
    assert_rows(
        file_log_df,
        [(1, "ok", 9), (2, "unreadable", 0), (3, "ok", 9), (4, "unreadable", 0)],
    )
    assert job.lines().count() == 18


@pytest.mark.parametrize("files", [1, 7])
def test_replay_delivers_all_rows_in_multiple_batches(spark, dataset, tmp_path, files):
    lines_df = inputs.raw_lines(spark, dataset)
    batch_sizes = []
    lines_df.repartition(files).write.parquet(f"{tmp_path}/history")
    stream_df = runner.replay(
        spark, f"{tmp_path}/history", DATASET_TABLES["invoice_lines"]
    )
    query = runner.start(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        str(tmp_path),
    )
    query.awaitTermination()
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == lines_df.count()
