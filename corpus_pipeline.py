"""Pipeline that converts raw documents to token IDs for training.

Runs toxicity filtering, near-duplicate removal, substring deduplication and benchmark
decontamination, then tokenizes the result. Each stage is materialized as Parquet, so no stage is
recomputed and losing an executor only reruns its in-flight tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import repartition_for_parallelism
from tillstar.llm.dedup.near_duplicates import drop_near_duplicates
from tillstar.llm.dedup.substrings import remove_duplicate_spans
from tillstar.llm.filters.decontamination import drop_contaminated
from tillstar.llm.filters.toxicity import drop_toxic
from tillstar.llm.support.scratch import stored
from tillstar.llm.tables import PIECE_MODEL, TOXICITY_SPLIT, read_benchmark, read_table
from tillstar.llm.tokens.files import tokenizer_path
from tillstar.llm.tokens.pieces import encode_documents


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null and empty texts have no toxic terms and are kept."""
    return drop_toxic(
        repartition_for_parallelism(docs), TOXICITY_SPLIT.training_labels(spark, sf_dir)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(repartition_for_parallelism(docs))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans and update ``n_chars``. Rows are kept even if no text remains."""
    deduped_df = remove_duplicate_spans(repartition_for_parallelism(docs))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_for_parallelism(docs), read_benchmark(spark, sf_dir)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, ids, n_tokens) for each document. Null and empty texts have no token IDs."""
    encoded_df = encode_documents(
        repartition_for_parallelism(docs), tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. ``sf_dir`` must also contain ``labels`` and ``benchmark``.

    Every stage except the last preserves all columns, and duplicate rows of a document are kept
    or dropped together. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
