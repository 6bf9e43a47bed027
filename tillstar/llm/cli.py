"""The command line of the corpus operators. Each command reads Parquet and writes Parquet."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillstar.core.session import get_session
from tillstar.errors import TillstarError
from tillstar.llm.archives.normalise import list_archives, normalise_archives
from tillstar.llm.dedup.fingerprints import fingerprint
from tillstar.llm.dedup.near_duplicates import NearDuplicateSearch, drop_near_duplicates
from tillstar.llm.dedup.substrings import RepeatSearch, remove_duplicate_spans
from tillstar.llm.filters.decontamination import to_completion_items, drop_contaminated
from tillstar.llm.filters.licenses import scan_licenses
from tillstar.llm.filters.quality import score_quality
from tillstar.llm.filters.toxicity import TOXICITY_THRESHOLD, drop_toxic
from tillstar.llm.tokens.counts import count_tokens
from tillstar.llm.tokens.pieces import decode_documents, encode_documents
from tillstar.sources.exports import read_parquet

_Command = Callable[[SparkSession, Namespace], DataFrame]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status; bad data or arguments give a message and 1."""
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or get_session(dict(options.conf))
    try:
        options.run(spark, options).write.parquet(options.output)
    except (TillstarError, ValueError, AnalysisException) as error:
        print(f"tillstar.llm: {error}", file=sys.stderr)
        return 1
    return 0


def _drop_toxic(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep the documents that do not score as toxic."""
    labels = read_parquet(spark, options.labels) if options.labels else None
    return drop_toxic(read_parquet(spark, options.input), labels, options.min_score)


def _drop_near_duplicates(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep one document of each class of exact and near copies."""
    search = NearDuplicateSearch(similarity=options.similarity)
    return drop_near_duplicates(read_parquet(spark, options.input), search)


def _remove_repeats(spark: SparkSession, options: Namespace) -> DataFrame:
    """Cut the passages that already occurred earlier in the corpus."""
    return remove_duplicate_spans(
        read_parquet(spark, options.input), RepeatSearch(options.min_words)
    )


def _decontaminate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep the documents that hold no item of a benchmark."""
    items = to_completion_items(read_parquet(spark, options.benchmark))
    return drop_contaminated(read_parquet(spark, options.input), items)


def _score_quality(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score every document, given labels of 0 or 1 for some."""
    return score_quality(
        read_parquet(spark, options.input), read_parquet(spark, options.labels)
    )


def _scan_licenses(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find the licence of every file of a table with paths and texts."""
    templates = read_parquet(spark, options.templates) if options.templates else None
    return scan_licenses(read_parquet(spark, options.input), templates)


def _fingerprint(spark: SparkSession, options: Namespace) -> DataFrame:
    """Give every document's set of content-defined chunks."""
    documents = read_parquet(spark, options.input)
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def _encode(spark: SparkSession, options: Namespace) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    return encode_documents(read_parquet(spark, options.input), options.tokenizer)


def _decode(spark: SparkSession, options: Namespace) -> DataFrame:
    """Turn SentencePiece ids into texts."""
    return decode_documents(read_parquet(spark, options.input), options.tokenizer)


def _count_tokens(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count every document's tokens, encoding only the texts that the cache does not know."""
    return count_tokens(
        read_parquet(spark, options.input), options.tokenizer, options.cache
    )


def _normalise_warc(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rewrite a folder of archives into splittable ones with indexes, and report on each."""
    return normalise_archives(list_archives(spark, options.input), options.archives)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillstar.llm", description="Preparing text corpora on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: _Command, *paths: str) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for path in ("input", "output", *paths):
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        added.add_argument(
            "--conf", nargs=2, action="append", default=[], help="a Spark setting"
        )
        return added

    toxic = command(_drop_toxic)
    toxic.add_argument("--labels", metavar="PATH", help="a table of doc_id and label")
    toxic.add_argument("--min-score", type=float, default=TOXICITY_THRESHOLD)
    near = command(_drop_near_duplicates)
    near.add_argument(
        "--similarity", type=float, default=NearDuplicateSearch.similarity
    )
    command(_remove_repeats).add_argument(
        "--min-words", type=int, default=RepeatSearch.min_words
    )
    command(_decontaminate, "benchmark")
    command(_score_quality, "labels")
    command(_scan_licenses).add_argument("--templates", metavar="PATH")
    command(_fingerprint)
    command(_encode, "tokenizer")
    command(_decode, "tokenizer")
    command(_count_tokens, "tokenizer", "cache")
    command(_normalise_warc, "archives")
    return parser
