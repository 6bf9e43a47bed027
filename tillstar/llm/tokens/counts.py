"""Token counting with a cache keyed by content hash and tokenizer.

Corpora are recounted often, but few texts change between runs. The cache is a Parquet table of
(tokenizer, content, n_tokens), partitioned by tokenizer digest. Each run joins its content hashes
against the cache, tokenizes one text per cache miss, and appends the new counts. Concurrent or
interrupted runs can at worst write duplicate entries, which are harmless.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.support.documents import (
    ChunkFunction,
    select_document_texts,
    map_chunks_with_setup,
)
from tillstar.llm.support.scratch import shuffle_cleanup, scratch_tables, stored
from tillstar.llm.support.words import split_at_byte_pairs
from tillstar.llm.tokens.files import read_tokenizer
from tillstar.llm.tokens.memo import WordCache
from tillstar.operators.relational.lookups import fits_broadcast, lookup
from tillstar.sources.files import exists

_CONTENT_DIGEST = "unhex(sha2(text, 256))"
_TEXT_BATCH_SIZE = 10_000
_BYTES = np.arange(256)
_SPACE_AFTER_VISIBLE = np.outer((_BYTES > 0x20) & (_BYTES < 0x7F), _BYTES == 0x20)


@dataclass(frozen=True)
class TokenCountCache:
    """Parquet-backed cache of token counts for one tokenizer."""

    spark: SparkSession
    folder: str
    tokenizer_digest: str

    @property
    def path(self) -> str:
        return f"{self.folder}/tokenizer={self.tokenizer_digest}"

    def read(self) -> DataFrame:
        """Return all currently cached (content, n_tokens) rows."""
        schema = "content binary, n_tokens bigint"
        paths = [self.path] if exists(self.spark, self.path) else []
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, counts: DataFrame) -> None:
        with shuffle_cleanup(self.spark):
            counts.write.mode("append").parquet(self.path)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, using the cache.

    The tokenizer is either a tokenizers ``.json`` file or a sentencepiece ``.model`` file. Special
    tokens, truncation and padding are disabled. Only count-preserving normalisation is applied:
    null becomes the empty string, which has no tokens, and malformed UTF-8 is repaired. Duplicate
    rows get identical results, and extra columns are ignored.
    """
    spark = documents.sparkSession
    definition = read_tokenizer(spark, tokenizer_path)
    is_json = tokenizer_path.endswith(".json")
    cache = TokenCountCache(spark, cache_dir, tokenizer_digest(definition, is_json))
    texts = select_document_texts(documents)
    with scratch_tables(spark, "token-digests") as store:
        size_expr = "bigint(octet_length(text)) AS n_bytes"
        keys = store(
            texts.selectExpr("doc_id", size_expr, f"{_CONTENT_DIGEST} AS content")
        )
        distinct_keys = keys.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
        misses = distinct_keys.join(cache.read(), "content", "left_anti")
        misses = store(misses.select("doc_id"))
        if not misses.isEmpty():
            misses = misses.hint(
                "broadcast" if fits_broadcast(misses) else "shuffle_hash"
            )
            cache.append(
                _compute_token_counts(
                    texts.join(misses, "doc_id", "left_semi"), definition, is_json
                )
            )
        cached_counts = cache.read().join(distinct_keys, "content", "left_semi")
        counts = store(
            cached_counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
        )
        return stored(lookup(keys, counts, ["content"]).drop("content"), "token-counts")


def tokenizer_digest(definition: bytes, is_json: bool) -> str:
    """Hash the tokenizer file together with the name and version of its library."""
    library = tokenizers if is_json else sentencepiece
    library_version = f"{library.__name__} {library.__version__}\n"
    return hashlib.sha256(library_version.encode() + definition).hexdigest()


def _compute_token_counts(
    texts: DataFrame, definition: bytes, is_json: bool
) -> DataFrame:
    broadcast = texts.sparkSession.sparkContext.broadcast(definition)

    def setup() -> ChunkFunction:
        count_fn = (_json_counter if is_json else _piece_counter)(broadcast.value)
        return lambda chunk: (chunk["content"], count_fn(chunk["text"]))

    hashed_texts = texts.selectExpr(f"{_CONTENT_DIGEST} AS content", "text")
    return map_chunks_with_setup(hashed_texts, setup, "content binary, n_tokens bigint")


def _piece_counter(definition: bytes) -> Callable[[pa.Array], Sequence[int]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
    return lambda texts: [len(processor.encode(text)) for text in texts.to_pylist()]


def _json_counter(definition: bytes) -> Callable[[pa.Array], Sequence[int]]:
    # Disable tokenizer threading by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_in_batches(texts: Sequence[str]) -> list[int]:
        batches = (
            texts[i : i + _TEXT_BATCH_SIZE]
            for i in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        encoded = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [len(encoding) for batch in encoded for encoding in batch]

    if not _supports_per_word_counting(json.loads(definition)):
        return lambda texts: count_in_batches(texts.to_pylist())
    cache = WordCache(count_in_batches)

    def count_by_word(texts: pa.Array) -> np.ndarray:
        words = split_at_byte_pairs(texts, _SPACE_AFTER_VISIBLE)
        return words.sums(
            np.array(cache.results(words.vocabulary), np.int64)[words.codes]
        )

    return count_by_word


def _supports_per_word_counting(config: dict) -> bool:
    """Return whether the tokenizer always splits between a visible character and a space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            " " in token["content"] or token["rstrip"] for token in added_tokens
        )
    )
