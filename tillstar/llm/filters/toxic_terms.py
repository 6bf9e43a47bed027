"""Find the terms that distinguish documents flagged as toxic from the rest of the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillstar.core.frames import union_all
from tillstar.errors import TooManyValuesError
from tillstar.llm.dedup.order_minhash import hash_shingles
from tillstar.llm.filters.voters import (
    STEM_MARKER,
    LexiconVoter,
    Voter,
    compute_vote_masks,
    extract_term_sets,
)
from tillstar.llm.support.documents import iter_chunks, map_chunks
from tillstar.llm.support.scratch import Store
from tillstar.llm.support.words import TokenizedTexts, split_words

# Evidence is the log-likelihood ratio against the term being independent of the label.
_SOME_EVIDENCE = 6.0
_STRONG_EVIDENCE = 10.0
_LEXICON_PRECISION = 0.9
_COPY_SHINGLE_WORDS = 4
# Number of bits in the duplicate-candidate bitmap; this bounds its broadcast size.
_COPY_SLOTS = 1 << 26
_BUFFERED_COUNTS = 1_000_000
# Sentinel term for the row of corpus totals; the empty term never occurs in a text.
_ALL_DOCUMENTS = ""


def find_discriminative_terms(
    texts: DataFrame,
    min_precision: float,
    limit: int,
    store: Store,
    voters: Sequence[Voter] = (),
) -> list[Row]:
    """Return (term, evidence) for every term predictive of ``label`` 1, by descending evidence.

    At least a ``min_precision`` fraction of the texts containing a term must have that label.
    Raises ``TooManyValuesError`` if more than ``limit`` terms qualify. Without a ``label`` column,
    a text is labelled 1 if any of the ``voters`` fires on it.
    """
    # Deduplicate first: duplicates of one toxic text would make all of its rare words look toxic.
    unique_texts, duplicate_candidates = _split_duplicate_candidates(texts, store)
    with_signatures = map_chunks(
        duplicate_candidates,
        partial(_compute_labels_and_signatures, voters),
        "signature bigint, label int, text string",
    )
    deduplicated = with_signatures.groupBy("signature", "label").agg(
        F.min("text").alias("text")
    )
    partial_counts = union_all(
        df.mapInArrow(
            partial(_count_terms, voters), "term string, texts bigint, marked bigint"
        )
        for df in (unique_texts, deduplicated)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("texts", "marked")]
    counts = store(partial_counts.groupBy("term").agg(*sum_exprs).where("marked > 0"))
    totals = counts.where(F.col("term") == _ALL_DOCUMENTS).first()
    if totals is None:
        return []
    base_rate = totals.marked / (totals.texts + 1)
    precision = F.col("marked") / F.col("texts")
    evidence = F.col("texts") * (
        _kl_divergence_term(precision, base_rate)
        + _kl_divergence_term(1 - precision, 1 - base_rate)
    )
    candidate_terms = counts.where(precision >= max(min_precision, base_rate))
    scored_terms = candidate_terms.select("term", evidence.alias("evidence"))
    term_rows = scored_terms.where(F.col("evidence") >= _SOME_EVIDENCE).take(limit + 1)
    if len(term_rows) > limit:
        raise TooManyValuesError(
            f"More than {limit} terms are typical of the suspected texts"
        )
    return sorted(term_rows, key=lambda row: (-row.evidence, row.term))


def learn_lexicon_voters(
    labelled_texts: DataFrame, limit: int, store: Store
) -> list[LexiconVoter]:
    """Build lexicon voters from words and stems found almost exclusively in texts with ``label`` 1.

    They cover languages and jargon that the built-in voters lack.
    """
    term_rows = find_discriminative_terms(
        labelled_texts, _LEXICON_PRECISION, limit, store
    )
    stems = [row for row in term_rows if row.term.endswith(STEM_MARKER)]
    words = [row for row in term_rows if not row.term.endswith(STEM_MARKER)]
    voters = [
        LexiconVoter("learned_words", _filter_high_evidence_terms(words)),
        LexiconVoter("learned_stems", _filter_high_evidence_terms(stems)),
        LexiconVoter("several_learned_words", [row.term for row in words], min_hits=2),
    ]
    return [voter for voter in voters if voter.terms]


def _filter_high_evidence_terms(rows: list[Row]) -> list[str]:
    return [row.term for row in rows if row.evidence >= _STRONG_EVIDENCE]


def _split_duplicate_candidates(
    texts: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Split texts into those known to be unique, which need no shuffle, and duplicate candidates.

    Each text hashes to a slot in a bitmap, which is set if another text has the same signature. A
    false positive from a hash collision only causes that text to be shuffled unnecessarily.
    """

    def compute_signatures(chunk: pa.RecordBatch) -> tuple:
        return _minhash_signatures(chunk["text"]), chunk["slot"]

    with_slots = texts.withColumn(
        "slot", F.pmod(F.xxhash64("text"), F.lit(_COPY_SLOTS))
    )
    signatures = store(
        map_chunks(with_slots, compute_signatures, "signature bigint, slot bigint")
    )
    duplicate_signatures = signatures.groupBy("signature").count().where("count > 1")
    block = F.expr("shiftright(slot, 6)")
    bit = F.expr("shiftleft(1L, int(slot & 63))")
    by_block = signatures.join(duplicate_signatures, "signature", "semi").groupBy(
        block.alias("block")
    )
    bitmap = store(by_block.agg(F.bit_or(bit).alias("mask")))
    joined = with_slots.join(F.broadcast(bitmap), block == F.col("block"), "left")
    is_unique = F.coalesce("mask", F.lit(0)).bitwiseAND(bit) == 0
    return joined.where(is_unique).select(texts.columns), joined.where(
        ~is_unique
    ).select(texts.columns)


def _compute_labels_and_signatures(
    voters: Sequence[Voter], chunk: pa.RecordBatch
) -> tuple:
    """Compute labels and signatures together, as each Python step in a task needs its own worker."""
    return (
        _minhash_signatures(chunk["text"]),
        _compute_labels(voters, chunk),
        chunk["text"],
    )


def _minhash_signatures(texts: pa.Array) -> np.ndarray:
    """Return each text's minimum shingle hash, which most of its near-duplicates share."""
    words = split_words(texts)
    shingles, offsets = hash_shingles(words.hashes(), words.bounds, _COPY_SHINGLE_WORDS)
    return np.minimum.reduceat(shingles.view(np.int64), offsets[:-1])


def _compute_labels(
    voters: Sequence[Voter], chunk: pa.RecordBatch, terms: TokenizedTexts | None = None
) -> np.ndarray:
    if "label" in chunk.schema.names:
        return chunk["label"].to_numpy()
    vote_masks = compute_vote_masks(
        voters, chunk["text"], terms or extract_term_sets(chunk["text"])
    )
    return (vote_masks > 0).astype(np.int32)


def _kl_divergence_term(observed: Column, expected: float) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _count_terms(
    voters: Sequence[Voter], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each term's overall and positive document frequency, pre-aggregated across chunks."""
    buffered = []
    for chunk in iter_chunks(batches):
        terms = extract_term_sets(chunk["text"])
        is_positive = _compute_labels(voters, chunk, terms) == 1
        vocab_size = len(terms.vocabulary)
        positive_codes = terms.codes[np.repeat(is_positive, terms.counts)]
        counts = {
            "term": pa.concat_arrays([terms.vocabulary, pa.array([_ALL_DOCUMENTS])]),
            "texts": np.append(
                np.bincount(terms.codes, minlength=vocab_size), len(chunk)
            ),
            "marked": np.append(
                np.bincount(positive_codes, minlength=vocab_size), is_positive.sum()
            ),
        }
        buffered.append(pa.table(counts))
        if sum(map(len, buffered)) > _BUFFERED_COUNTS:
            yield from _sum_term_counts(buffered)
            buffered = []
    if buffered:
        yield from _sum_term_counts(buffered)


def _sum_term_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(tables).group_by("term", use_threads=False)
    summed = grouped.aggregate([("texts", "sum"), ("marked", "sum")])
    return summed.rename_columns(
        {"texts_sum": "texts", "marked_sum": "marked"}
    ).to_batches()
