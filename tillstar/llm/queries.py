"""Predefined corpus queries over a dataset directory; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import repartition_for_parallelism
from tillstar.core.workspace import new_scratch_path
from tillstar.llm.archives.normalise import normalise_archives, read_index
from tillstar.llm.archives.pages import read_records, write_pages
from tillstar.llm.archives.records import MalformedArchiveError
from tillstar.llm.dedup.near_duplicates import cluster_near_duplicates
from tillstar.llm.dedup.substrings import remove_duplicate_spans_with_stats
from tillstar.llm.filters.decontamination import build_contamination_report
from tillstar.llm.filters.quality import score_quality
from tillstar.llm.filters.toxicity import TOXICITY_THRESHOLD, classify_toxicity
from tillstar.llm.tables import (
    COUNTING_TOKENIZER,
    PIECE_MODEL,
    QUALITY_SPLIT,
    TOXICITY_SPLIT,
    LabelSplit,
    read_benchmark,
    read_documents,
    read_table,
)
from tillstar.llm.tokens.counts import count_tokens
from tillstar.llm.tokens.files import tokenizer_path
from tillstar.llm.tokens.pieces import encode_documents

CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.3


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans; return each document's word counts and a digest of its remaining words."""
    normalised_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_duplicate_spans_with_stats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_documents(spark, data_dir)
    return encode_documents(
        documents, tokenizer_path(PIECE_MODEL), decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark items."""
    return build_contamination_report(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 4 of 5 label folds."""
    labels = QUALITY_SPLIT.training_labels(spark, data_dir)
    scores = score_quality(read_documents(spark, data_dir), labels)
    return _select_predictions(scores, QUALITY_SPLIT, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on 2 of 3 label folds."""
    labels = TOXICITY_SPLIT.training_labels(spark, data_dir)
    _, scores = classify_toxicity(read_documents(spark, data_dir), labels)
    return _select_predictions(scores, TOXICITY_SPLIT, TOXICITY_THRESHOLD)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a cold cache; flag those over the context length."""
    tokenizer_file = tokenizer_path(COUNTING_TOKENIZER)
    cache_path = new_scratch_path(spark, "token-cache")
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_file, cache_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, normalise them, and read back record metadata by offset."""
    scratch_dir = new_scratch_path(spark, "warc")
    archives = write_pages(
        repartition_for_parallelism(read_table(spark, data_dir, "pages")),
        f"{scratch_dir}/whole",
    )
    first_failure = (
        normalise_archives(archives, f"{scratch_dir}/split")
        .where("error IS NOT NULL")
        .first()
    )
    if first_failure:
        raise MalformedArchiveError(f"{first_failure.source}: {first_failure.error}")
    records = read_records(read_index(spark, f"{scratch_dir}/split"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _select_predictions(
    scores: DataFrame, split: LabelSplit, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", split.held_out().alias("held_out"), "score", predicted
    )
