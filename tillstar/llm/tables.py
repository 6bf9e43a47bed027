"""Readers for the corpus tables in a dataset directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import repartition_for_parallelism
from tillstar.llm.filters.decontamination import to_completion_items
from tillstar.sources.datasets import dataset_path

# Tokenizer files that the predefined jobs expect in the tokenizer directory.
PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class LabelSplit:
    """A hash-based train/test split for one column of the ``labels`` table."""

    label: str
    folds: int
    test_fold: int

    def held_out(self) -> Column:
        """Return a boolean column that is true when ``doc_id`` is in the test fold."""
        return F.crc32(F.col("doc_id").cast("string")) % self.folds == self.test_fold

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return (doc_id, label) for the training folds."""
        labels = read_table(spark, data_dir, "labels").where(~self.held_out())
        return labels.select("doc_id", F.col(self.label).alias("label"))


QUALITY_SPLIT = LabelSplit("quality", folds=5, test_fold=0)
TOXICITY_SPLIT = LabelSplit("toxic", folds=3, test_fold=1)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(dataset_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with at least one partition per core."""
    return repartition_for_parallelism(read_table(spark, data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table as question/answer pairs, converting any plain-text items."""
    return to_completion_items(read_table(spark, data_dir, "benchmark"))
