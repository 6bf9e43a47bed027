"""Vocabulary and settings parsed from a SentencePiece BPE model file."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from sentencepiece import sentencepiece_model_pb2

from tillstar.errors import TillstarError

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
_CONTINUATION_BYTES = slice(0x80, 0xC0)


class UnsupportedModelError(TillstarError):
    """Raised when a model feature would make the encoder's output differ from SentencePiece's."""


@dataclass(frozen=True)
class PieceModel:
    """Model data needed for encoding and decoding, with space markers replaced by plain spaces.

    ``ids`` and ``scores`` cover the pieces that can match text. ``byte_ids`` maps each byte value
    to its fallback id for out-of-vocabulary characters. ``surfaces`` maps each id to its decoded
    bytes.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    adds_space: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a serialized model, raising ``UnsupportedModelError`` for unsupported features."""
        proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        ids = {}
        scores = {}
        byte_ids = [0] * 256
        surfaces = []
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == entry.NORMAL:
                piece = entry.piece.replace(SPACE_MARKER, " ")
                ids[piece], scores[piece] = piece_id, entry.score
                surfaces.append(piece.encode())
            elif entry.type == entry.BYTE:
                byte_value = int(entry.piece.strip("<>"), 16)
                byte_ids[byte_value] = piece_id
                surfaces.append(bytes([byte_value]))
            elif entry.type == entry.UNKNOWN:
                surfaces.append(proto.trainer_spec.unk_surface.encode())
            elif entry.type == entry.CONTROL:
                surfaces.append(b"")
            else:
                raise UnsupportedModelError(
                    "The model has user-defined or unused pieces"
                )
        _require_supported(proto, ids)
        return cls(
            ids, scores, byte_ids, surfaces, proto.normalizer_spec.add_dummy_prefix
        )

    def seams(self) -> np.ndarray:
        """Return a 256x256 mask of byte pairs at character boundaries that no piece spans."""
        split_mask = np.ones((256, 256), dtype=bool)
        split_mask[:, _CONTINUATION_BYTES] = False
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            split_mask[pair] = False
        return split_mask


def _require_supported(proto, pieces: dict[str, int]) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    violations = {
        "is not of the merge type": trainer.model_type != trainer.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "marks the ends of words": trainer.treat_whitespace_as_suffix,
        "rewrites characters": bool(
            normalizer.precompiled_charsmap
            or proto.denormalizer_spec.precompiled_charsmap
        ),
        "rewrites spaces": normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces,
        "has characters only inside longer pieces": bool(
            set("".join(pieces)) - pieces.keys()
        ),
    }
    if any(violations.values()):
        raise UnsupportedModelError(
            f"The model {', '.join(filter(violations.get, violations))}"
        )
