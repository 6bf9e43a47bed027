"""The command line: one command per job. Each prints the first rows of its result."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.session import get_session
from tillstar.errors import TillstarError
from tillstar.functions.dates import DATE_LAYOUTS, TextDates
from tillstar.functions.randomness import DEFAULT_SEED
from tillstar.operators.associations.baskets import DEFAULT_MIN_SUPPORT, Baskets
from tillstar.operators.associations.rules import DEFAULT_MIN_CONFIDENCE
from tillstar.operators.associations.segments import SEGMENTS
from tillstar.operators.features.samples import Samples
from tillstar.operators.features.splitting import DEFAULT_TEST_SIZE
from tillstar.operators.models.forest import DEFAULT_TREES
from tillstar.operators.models.neighbors import DEFAULT_NEIGHBORS
from tillstar.operators.models.tree import DEFAULT_DEPTH
from tillstar.operators.relational.numbering import number_in_file_order
from tillstar.operators.warehouse.cleaning import clean_lines_with_returns
from tillstar.operators.warehouse.forecasting import ForecastSettings
from tillstar.operators.warehouse.grouping import invoice_parts, invoice_records
from tillstar.operators.warehouse.quality import (
    audit_keys,
    check_facts,
    check_sales_star,
)
from tillstar.operators.warehouse.return_matching import match_returns
from tillstar.plans import (
    classification,
    clustering,
    model_selection,
    returns_load,
    sales_load,
)
from tillstar.plans.basket_rules import mine_basket_rules
from tillstar.plans.forecasts import write_market_forecasts
from tillstar.plans.incremental_load import IncrementalLoad
from tillstar.plans.intake import RawTable, ingest_tables
from tillstar.plans.preprocessing import prepare_features
from tillstar.plans.sales_reports import HOME_COUNTRY, SalesReports
from tillstar.plans.segmentation import write_customer_segments
from tillstar.queries.catalog import all_queries
from tillstar.schemas.inputs import INVOICE_LINES
from tillstar.schemas.stars import FACT_SALES, RETURNS_STAR, SALES_STAR
from tillstar.sources.exports import read_parquet, write_csv, write_json, write_parquet
from tillstar.sources.invoices import FILE_TYPES, ExtractFormat, read_invoice_lines
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import invoices
from tillstar.streaming.runner import watch_folder

_STAR_SCHEMAS = {"sales": SALES_STAR, "returns": RETURNS_STAR}
_LINE_STREAMS = {
    "clean-lines": invoices.LineCleaner,
    "daily-sales": invoices.DailyCountrySales,
    "customer-totals": invoices.CustomerTotals,
}
_SHOW_TRUNCATE_WIDTH = 60
_ID_HELP = (
    "the column of unique integer ids; if it is absent, rows are numbered in file order"
)
_NAME_VALUE_KWARGS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}

_Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status; bad data or arguments give a message and 1."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session(dict(options.conf))
    try:
        result = options.run(spark, options)
        if result is not None:
            shown = write_parquet(result, options.save) if options.save else result
            shown.show(options.rows, truncate=_SHOW_TRUNCATE_WIDTH)
    except (TillstarError, ValueError, AnalysisException) as error:
        print(f"tillstar: {error}", file=sys.stderr)
        return 1
    return 0


def _load_sales(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the sales star with the trailing year of the input."""
    job = (spark, options.input, options.warehouse, options.as_of)
    if options.format == "xlsx":
        return sales_load.load_sales_star_from_workbooks(
            *job, _get_date_formats(options)
        )
    return sales_load.load_sales_star(
        *job, ExtractFormat(options.format, _get_date_formats(options))
    )


def _load_returns(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the returns star with the whole input and export its reports."""
    job = (spark, options.input, options.warehouse)
    if options.format == "xlsx":
        return returns_load.load_returns_star_from_workbooks(
            *job, _get_date_formats(options)
        )
    return returns_load.load_returns_star(
        *job, ExtractFormat(options.format, _get_date_formats(options))
    )


def _load_batches(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the lines whose row ids are not loaded yet to a fact table and its monthly totals."""
    load = IncrementalLoad(spark, options.output)
    load.load_in_batches(read_parquet(spark, options.input), options.batches)
    return load.monthly_totals()


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export invoice lines unchanged as CSV, or tidied as one nested JSON record per invoice."""
    lines = read_invoice_lines(spark, options.input)
    if options.format == "csv":
        write_csv(lines, options.output)
    elif options.max_lines is None:
        write_json(invoice_records(clean_lines_with_returns(lines)), options.output)
    else:
        parts = invoice_parts(clean_lines_with_returns(lines), options.max_lines)
        write_json(parts, options.output)


def _forecast(spark: SparkSession, options: Namespace) -> DataFrame:
    """Forecast every country's monthly sales from invoice lines."""
    lines = read_invoice_lines(spark, options.input)
    settings = ForecastSettings(options.horizon, options.smoothing, options.large_share)
    return write_market_forecasts(lines, options.output, settings)


def _match_returns(spark: SparkSession, options: Namespace) -> DataFrame:
    """Trace every returned invoice line to the sale that it most likely reverses."""
    lines = clean_lines_with_returns(read_invoice_lines(spark, options.input))
    return write_parquet(match_returns(lines), options.output)


def _sales_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report on the first of the given sales stars that exists."""
    return SalesReports.open(spark, options.warehouse).checked_overview(options.country)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL on a stored star."""
    warehouse = Warehouse.open(spark, [options.warehouse], _STAR_SCHEMAS[options.star])
    return warehouse.sql(options.text, dict(options.bind))


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the repeated and unresolved keys of a stored star."""
    return audit_keys(
        Warehouse.open(
            spark, [options.warehouse], _STAR_SCHEMAS[options.star]
        ).read_star()
    )


def _check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the violations of each consistency check of a stored star."""
    star = Warehouse.open(
        spark, [options.warehouse], _STAR_SCHEMAS[options.star]
    ).read_star()
    return (
        check_sales_star(star)
        if options.star == "sales"
        else check_facts(star[FACT_SALES.name])
    )


def _intake(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store a feature or basket table that has no ids with a row_no, and summarise its features."""
    table = RawTable(
        "rows", read_parquet(spark, options.input), options.input, options.label
    )
    return ingest_tables([table], options.output)[table.name]


def _prepare_features(spark: SparkSession, options: Namespace) -> DataFrame:
    """Scale, encode, profile and split a labelled feature table."""
    samples = _read_samples(spark, options)
    return prepare_features(
        samples, options.output, options.test_size, options.seed, options.input
    )


def _cluster(spark: SparkSession, options: Namespace) -> DataFrame:
    """Cluster a labelled feature table with k-means and score each k."""
    samples = _read_samples(spark, options)
    return clustering.cluster_samples(
        samples, options.output, options.k, options.seed, data_source=options.input
    )


def _compare_classifiers(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score a decision tree and a nearest-neighbour vote on the same split."""
    samples = _read_samples(spark, options)
    return classification.compare_classifiers(
        samples, options.output, options.depth, options.neighbors
    )


def _train_tree(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit a scaling and a decision tree on all labelled samples and store them as a model."""
    samples = _read_samples(spark, options)
    tree = classification.train_and_store_tree(samples, options.model, options.depth)
    return tree.to_table(spark)


def _train_forest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit and store a random forest, and score it on the test rows."""
    job = (_read_samples(spark, options), options.output)
    return classification.evaluate_forest(
        *job, options.trees, options.depth, options.seed
    )


def _select_classifier(spark: SparkSession, options: Namespace) -> DataFrame:
    """Cross-validate trees and neighbour votes, and store the best as a model."""
    job = (
        _read_samples(spark, options),
        options.output,
        options.depths,
        options.neighbors,
    )
    return model_selection.select_classifier(
        *job, options.folds, options.seed, options.input
    )


def _predict(spark: SparkSession, options: Namespace) -> DataFrame:
    """Label the samples that have no label yet with a stored model."""
    rows = _read_with_row_ids(spark, options)
    if options.label not in rows.columns:
        rows = rows.withColumn(options.label, F.lit(None).cast("string"))
    samples = Samples.of(rows, options.id, options.label, options.features).unlabelled()
    return classification.predict_with_stored_model(
        samples, options.model, options.output
    )


def _mine_rules(spark: SparkSession, options: Namespace) -> DataFrame:
    """Mine association rules from a table of baskets."""
    baskets = Baskets.from_lists(
        _read_with_row_ids(spark, options), options.id, options.items
    )
    return mine_basket_rules(
        baskets, options.output, options.min_support, options.min_confidence
    )


def _segment_customers(spark: SparkSession, options: Namespace) -> DataFrame:
    """Segment the customers of invoice lines by recency, frequency and sales."""
    lines = read_invoice_lines(spark, options.input)
    return write_customer_segments(lines, options.output, options.k)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Process the workbooks or Parquet files of invoice lines that arrive in a folder."""
    if options.job == "workbooks":
        job = invoices.WorkbookIngest(spark, options.input, options.output)
        query = job.start(options.interval, options.files_per_batch)
    else:
        lines = watch_folder(
            spark, options.input, INVOICE_LINES, options.files_per_batch
        )
        query = _LINE_STREAMS[options.job](spark, options.output).start(
            lines, options.interval
        )
    query.awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query on a dataset folder."""
    return all_queries()[options.name](spark, options.data_dir)


def _read_samples(spark: SparkSession, options: Namespace) -> Samples:
    return Samples.of(
        _read_with_row_ids(spark, options), options.id, options.label, options.features
    )


def _read_with_row_ids(spark: SparkSession, options: Namespace) -> DataFrame:
    rows = read_parquet(spark, options.input)
    return (
        rows if options.id in rows.columns else number_in_file_order(rows, options.id)
    )


def _get_date_formats(options: Namespace) -> TextDates:
    return TextDates(tuple(options.date_layouts), options.date_pattern)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillstar", description="Retail warehousing and mining on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: _Command, *paths: str) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        added.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        added.add_argument(
            "--save", metavar="PATH", help="also write the whole result as Parquet"
        )
        added.add_argument("--conf", help="a Spark setting", **_NAME_VALUE_KWARGS)
        return added

    _add_warehouse_commands(command)
    _add_mining_commands(command)
    query = command(_query, "data-dir")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    return parser


def _add_warehouse_commands(command: Callable[..., ArgumentParser]) -> None:
    sales = command(_load_sales, "input", "warehouse")
    sales.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), metavar="DATE"
    )
    for load in (sales, command(_load_returns, "input", "warehouse")):
        load.add_argument("--format", choices=[*FILE_TYPES, "xlsx"], default="parquet")
        load.add_argument(
            "--date-pattern", help='for dates held as text, such as "M/d/y H:m"'
        )
        load.add_argument("--date-layouts", nargs="+", choices=DATE_LAYOUTS, default=[])
    command(_load_batches, "input", "output").add_argument(
        "--batches", type=int, default=1
    )

    export = command(_export, "input", "output")
    export.add_argument("format", choices=["csv", "json"])
    export.add_argument(
        "--max-lines", type=int, help="split longer invoices into several records"
    )

    forecast = command(_forecast, "input", "output")
    for name, default in asdict(ForecastSettings()).items():
        forecast.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), default=default
        )
    command(_match_returns, "input", "output")

    report = command(_sales_report)
    report.add_argument("--warehouse", required=True, nargs="+", metavar="PATH")
    report.add_argument(
        "--country", default=HOME_COUNTRY, help="the country to drill down into"
    )

    sql = command(_sql, "warehouse")
    sql.add_argument("text", help="a query, in which :NAME stands for a bound value")
    sql.add_argument("--bind", help="a value for the query", **_NAME_VALUE_KWARGS)
    for reader in (sql, command(_audit, "warehouse"), command(_check, "warehouse")):
        reader.add_argument("--star", choices=_STAR_SCHEMAS, default="sales")

    watch = command(_watch, "input", "output")
    watch.add_argument("job", choices=["workbooks", *_LINE_STREAMS])
    watch.add_argument(
        "--interval", help='such as "5 minutes"; without it, stop once caught up'
    )
    watch.add_argument("--files-per-batch", type=int)


def _add_mining_commands(command: Callable[..., ArgumentParser]) -> None:
    prepare = command(_prepare_features, "input", "output")
    prepare.add_argument("--test-size", type=float, default=DEFAULT_TEST_SIZE)
    cluster = command(_cluster, "input", "output")
    cluster.add_argument("--k", type=int, nargs="+", default=clustering.SWEEP_KS)
    compare = command(_compare_classifiers, "input", "output")
    compare.add_argument("--neighbors", type=int, default=DEFAULT_NEIGHBORS)
    train = command(_train_tree, "input", "model")
    forest = command(_train_forest, "input", "output")
    forest.add_argument("--trees", type=int, default=DEFAULT_TREES)
    select = command(_select_classifier, "input", "output")
    numbers = {"type": int, "nargs": "*"}
    select.add_argument("--depths", default=model_selection.DEFAULT_DEPTHS, **numbers)
    select.add_argument(
        "--neighbors", default=model_selection.DEFAULT_NEIGHBOR_COUNTS, **numbers
    )
    select.add_argument("--folds", type=int, default=model_selection.DEFAULT_FOLDS)
    predict = command(_predict, "input", "model", "output")
    for job in (compare, train, forest):
        job.add_argument("--depth", type=int, default=DEFAULT_DEPTH)
    for job in (prepare, cluster, forest, select):
        job.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for job in (prepare, cluster, compare, train, forest, select, predict):
        job.add_argument("--id", default="sample_id", help=_ID_HELP)
        job.add_argument("--label", default="class_name")
        job.add_argument("--features", nargs="+", help="default: all other columns")

    rules = command(_mine_rules, "input", "output")
    rules.add_argument("--id", default="basket_id", help=_ID_HELP)
    rules.add_argument("--items", default="item_names", help="the column of item lists")
    rules.add_argument("--min-support", type=float, default=DEFAULT_MIN_SUPPORT)
    rules.add_argument("--min-confidence", type=float, default=DEFAULT_MIN_CONFIDENCE)
    command(_segment_customers, "input", "output").add_argument(
        "--k", type=int, default=SEGMENTS
    )
    intake = command(_intake, "input", "output")
    intake.add_argument("--label", help="the label column of a feature table")
