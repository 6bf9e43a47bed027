"""Corpus encoding and decoding that matches the output of the SentencePiece library.

Texts are split into words at boundaries that no piece can span, and each worker caches the encoding
of each distinct word. Both are narrow transformations: there is no shuffle, and only the model is
broadcast.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.core.frames import require_columns
from tillstar.llm.support.documents import (
    CHUNK_BYTES,
    ChunkFunction,
    select_document_texts,
    map_chunks_with_setup,
)
from tillstar.llm.support.ragged import to_list_array, from_lists, slices_by_weight
from tillstar.llm.support.words import (
    to_string_array,
    split_at_byte_pairs,
    unpack,
    utf8_bytes,
)
from tillstar.llm.tokens.backtracking import BacktrackingEncoder
from tillstar.llm.tokens.files import read_tokenizer
from tillstar.llm.tokens.memo import WordCache
from tillstar.llm.tokens.piece_model import SPACE_MARKER, PieceModel

_UNDECODABLE = re.compile("[\udc80-\udcff]")


def encode_documents(
    documents: DataFrame, model_path: str, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, without BOS or EOS tokens.

    If ``decode`` is set, the ids are also decoded into a ``decoded`` column in the same pass. Null
    and empty texts yield no ids, duplicate rows get identical results, and extra columns are
    ignored.
    """
    get_codec = _broadcast_codec(documents.sparkSession, model_path)

    def setup() -> ChunkFunction:
        codec = get_codec()

        def encode_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
            ids = codec.encode(chunk["text"])
            return (
                [chunk["doc_id"], ids, codec.decode(ids)]
                if decode
                else [chunk["doc_id"], ids]
            )

        return encode_chunk

    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decode else "")
    return map_chunks_with_setup(select_document_texts(documents), setup, schema)


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null arrays and null ids produce no text. An out-of-vocabulary id fails the job.
    """
    require_columns(encoded_df, ["doc_id", "ids"])
    get_codec = _broadcast_codec(encoded_df.sparkSession, model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = get_codec()
        for ids in batches:
            row_slices = slices_by_weight(np.diff(from_lists(ids)[1]), CHUNK_BYTES)
            yield pa.concat_arrays(
                [codec.decode(ids[row_slice]) for row_slice in row_slices]
            )

    ids = F.array_compact(F.col("ids").cast("array<int>"))
    return encoded_df.select("doc_id", F.arrow_udf(decode, "string")(ids).alias("text"))


def _broadcast_codec(spark: SparkSession, model_path: str) -> Callable[[], PieceCodec]:
    """Broadcast a model and return a function that tasks call to get its codec.

    Workers retain broadcast values between tasks, so the codec and its caches are reused.
    """
    model = PieceModel.parse(read_tokenizer(spark, model_path))
    broadcast = spark.sparkContext.broadcast({"model": vars(model)})

    def get_codec() -> PieceCodec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = PieceCodec(
                PieceModel(**broadcast.value["model"])
            )
        return broadcast.value["codec"]

    return get_codec


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._seams = model.seams()
        self._memo = WordCache(self._encode_words)
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._byte_ids = frozenset(model.byte_ids)
        self._is_control = np.array([not surface for surface in model.surfaces])
        # Flag pieces whose leading space is the dummy prefix when they start a text.
        self._opens_text = np.zeros(len(model.surfaces), dtype=bool)
        prefixed_ids = [
            piece_id for piece, piece_id in model.ids.items() if piece.startswith(" ")
        ]
        self._opens_text[prefixed_ids] = model.adds_space

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        if self._model.adds_space:
            prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed_texts)
        words = split_at_byte_pairs(texts, self._seams)
        packed_ids = pa.array(self._memo.results(words.vocabulary), pa.large_binary())
        ids, offsets = unpack(packed_ids.take(words.codes), np.dtype(np.intc))
        return to_list_array(ids, offsets[words.bounds])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = from_lists(id_lists)
        data, byte_offsets = utf8_bytes(self._surfaces.take(ids))
        texts = to_string_array(data, byte_offsets[offsets])
        if self._is_control[ids].any() or not _is_utf8(texts):
            rows = np.split(ids, offsets[1:-1])
            return pa.array(
                [self._decode_irregular(row.tolist()) for row in rows], pa.string()
            )
        non_empty = np.diff(offsets) > 0
        has_dummy_prefix = np.zeros(len(texts), dtype=bool)
        has_dummy_prefix[non_empty] = self._opens_text[ids[offsets[:-1][non_empty]]]
        return pc.if_else(
            has_dummy_prefix, pc.utf8_replace_slice(texts, 0, 1, ""), texts
        )

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self._model)

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        return [array("i", ids).tobytes() for ids in self._encoder.encode(words)]

    def _decode_irregular(self, ids: list[int]) -> str:
        """Decode ids with control tokens or invalid UTF-8, which the encoder never produces."""
        runs = groupby(ids, self._byte_ids.__contains__)
        surfaces = (
            b"".join(self._model.surfaces[piece_id] for piece_id in run)
            for _, run in runs
        )
        text = "".join(surface.decode(errors="surrogateescape") for surface in surfaces)
        non_control_ids = [
            piece_id for piece_id in ids if not self._is_control[piece_id]
        ]
        prefix_length = (
            1 if non_control_ids and self._opens_text[non_control_ids[0]] else 0
        )
        return _UNDECODABLE.sub("�", text[prefix_length:])


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True
