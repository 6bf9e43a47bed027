"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import make_df

# Intermediate and output column names used by the operators.
CLASHING_COLUMNS = (
    "spans",
    "cut",
    "cut_id",
    "rejected_id",
    "start",
    "digest",
    "bucket",
    "class_id",
    "label",
    "score",
    "terms",
    "votes",
    "content",
    "n_tokens",
    "ids",
    "statistics",
    "item_id",
    "license",
    "notice",
    "directory",
    "payload",
    "refers_to",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "  two  spaces  ",
    "?!",
    "Größe İstanbul naïve ǅ",
    "数据处理。没有空格",
    "\U0001f600‍\U0001f9ea \x00 no break space ",
    "x" * 5000,
)
_SYLLABLES = "ba ke mi no pu ra se ti vo zu an el im or un".split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate deterministic pseudo-word sentences. Different seeds produce unrelated text."""
    rng, parts = random.Random(str(seed)), []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 3, 4])))
        parts.append(word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0])
    return "".join(parts).strip()


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"changed{position}x{suffix}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame, plus columns to test name collisions."""
    return with_clashing_columns(
        make_df(spark, rows, doc_id="bigint", text="string").repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("other").alias(name) for name in CLASHING_COLUMNS])
