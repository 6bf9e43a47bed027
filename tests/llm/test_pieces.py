from __future__ import annotations

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillstar.llm import queries
from tillstar.llm.tables import PIECE_MODEL
from tillstar.llm.tokens import memo
from tillstar.llm.tokens.files import tokenizer_path
from tillstar.llm.tokens.piece_model import PieceModel, UnsupportedModelError
from tillstar.llm.tokens.pieces import PieceCodec, decode_documents, encode_documents


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(PieceModel.parse(Path(model_path).read_bytes()))


def test_backtracking_matches_sentencepiece_on_adversarial_texts(
    codec, library, monkeypatch
):
    monkeypatch.setattr(memo, "_MAX_WORDS", 1000)
    rng = random.Random(6)
    pieces = library.id_to_piece(list(range(library.vocab_size())))
    batches = [
        pieces,
        ["".join(rng.choices(pieces, k=6)) for _ in range(5000)],
        ["".join(rng.choices(" ▁\r\n=-.ae", k=30)) for _ in range(2000)],
        [
            f"{prefix}{char * length}b"
            for prefix in ("", "a")
            for char in " =-.*a"
            for length in range(80)
        ],
    ]
    for texts in batches:
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == library.encode(texts)
        assert codec.decode(ids).to_pylist() == library.decode(ids.to_pylist())


@pytest.mark.parametrize(
    "lowest_id", [0, 3, 259], ids=["control ids", "stray bytes", "pieces"]
)
def test_decode_matches_sentencepiece_on_random_ids(codec, library, lowest_id):
    rng = random.Random(7)
    candidate_ids = [
        *range(lowest_id, 400),
        *[lowest_id + 1, library.piece_to_id("▁")] * 30,
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(3000)]
    decoded = codec.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


def test_round_trips_edge_case_long_and_duplicate_rows(spark, model_path, library):
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(400_000, "long")]), (3, "one")]
    encoded = encode_documents(
        documents(spark, [*rows, (None, "no id")]), model_path
    ).checkpoint()
    assert sorted(map(tuple, encoded.collect())) == sorted(
        (n, library.encode(text or "")) for n, text in rows
    )
    assert_rows(
        decode_documents(encoded, model_path), [(n, text or "") for n, text in rows]
    )


def test_handles_null_token_ids_and_empty_input(spark, model_path):
    encoded = make_df(
        spark, [(1, None), (2, [272, None])], doc_id="bigint", ids="array<bigint>"
    )
    assert_rows(decode_documents(encoded, model_path), [(1, ""), (2, "the")])
    assert (
        encode_documents(documents(spark, []), model_path, decode=True).collect() == []
    )


def test_rejects_unsupported_model_type(model_path):
    proto = sentencepiece_model_pb2.ModelProto.FromString(Path(model_path).read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    with pytest.raises(UnsupportedModelError, match="merge type"):
        PieceModel.parse(proto.SerializeToString())


@pytest.mark.parametrize("dataset", ["sf0.01"], indirect=True)
def test_query_matches_sentencepiece(spark, dataset, library):
    expected = []
    for row in pq.read_table(f"{dataset}/documents.parquet").to_pylist():
        ids = library.encode(row["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(queries.sentencepiece_round_trip(spark, dataset), expected)
