"""Cheap, noisy labelling functions for toxicity. Each voter either flags a text or abstains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.support.ragged import distinct_pairs, parent_indices
from tillstar.llm.support.words import TokenizedTexts, split_terms

STEM_MARKER = "*"
_STEM_LENGTHS = (4, 5, 6, 7)

# Lowercase lexicons of abusive words, by category.
_NAME_CALLING = (
    "clown",
    "clowns",
    "coward",
    "cretin",
    "dimwit",
    "fool",
    "freak",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "scumbag",
)
_BELITTLING = (
    "brainless",
    "disgusting",
    "dumb",
    "idiotic",
    "pathetic",
    "repulsive",
    "stupid",
    "ugly",
    "useless",
    "vile",
    "worthless",
)
_DEHUMANISING = ("filth", "garbage", "parasites", "scum", "subhuman", "trash", "vermin")
_PROFANITY = (
    "asshole",
    "bastard",
    "bitch",
    "bullshit",
    "dickhead",
    "fuck",
    "fuck*",
    "shit",
)
_FOREIGN_INSULTS = (
    "abschaum",
    "arschloch",
    "dummkopf",
    "trottel",
    "vollidiot",
    "abruti",
    "connard",
    "crétin",
    "imbécile",
    "salaud",
    "cabrón",
    "estúpido",
    "gilipollas",
    "idiota",
    "imbécil",
)
_INSULTS = (*_NAME_CALLING, *_BELITTLING, *_DEHUMANISING)


@dataclass(frozen=True)
class LexiconVoter:
    """Flags texts with at least ``min_hits`` of ``terms``, in ``extract_term_sets`` format."""

    name: str
    terms: Sequence[str]
    min_hits: int = 1

    def fires(self, texts: pa.Array, term_sets: TokenizedTexts) -> np.ndarray:
        hits = term_sets.positions_in(pa.array(self.terms, pa.string())) >= 0
        return term_sets.sums(hits) >= self.min_hits


@dataclass(frozen=True)
class PatternVoter:
    """Flags texts that contain a match for an RE2 regular expression."""

    name: str
    pattern: str

    def fires(self, texts: pa.Array, term_sets: TokenizedTexts) -> np.ndarray:
        return pc.match_substring_regex(texts, self.pattern).to_numpy(False)


Voter = LexiconVoter | PatternVoter

BUILT_IN_VOTERS = (
    LexiconVoter("name_calling", _NAME_CALLING),
    LexiconVoter("belittling", _BELITTLING),
    LexiconVoter("dehumanising", _DEHUMANISING),
    LexiconVoter("profanity", _PROFANITY),
    LexiconVoter("foreign_insults", _FOREIGN_INSULTS),
    LexiconVoter(
        "several_insults", (*_INSULTS, *_PROFANITY, *_FOREIGN_INSULTS), min_hits=2
    ),
    PatternVoter(
        "personal_attack",
        rf"(?i)\byou(?:'re| are)? (?:\w+ )?(?:{'|'.join(_INSULTS)})\b",
    ),
    PatternVoter(
        "threat", r"(?i)\b(?:(?:kill|hurt|hate) you(?:rself)?|go to hell|shut up)\b"
    ),
    PatternVoter(
        "masked_abuse", r"(?i)\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|[i1]d[i1]0t|stup[1!]d)"
    ),
    PatternVoter("shouting", r"[A-Z]{4}!!"),
)


def extract_term_sets(texts: pa.Array) -> TokenizedTexts:
    """Return each text's distinct terms: its words and their prefix stems, which end in ``*``."""
    words = split_terms(texts)
    stems = [_truncate_to_stems(words.vocabulary, length) for length in _STEM_LENGTHS]
    encoded = pa.concat_arrays([words.vocabulary, *stems]).dictionary_encode()
    term_codes_by_word = encoded.indices.to_numpy().reshape(
        len(stems) + 1, len(words.vocabulary)
    )
    text_indices, codes = distinct_pairs(parent_indices(words.bounds), words.codes)
    text_indices, codes = distinct_pairs(text_indices, term_codes_by_word[:, codes])
    return TokenizedTexts(
        codes,
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        encoded.dictionary,
    )


def compute_vote_masks(
    voters: Sequence[Voter], texts: pa.Array, term_sets: TokenizedTexts
) -> np.ndarray:
    """Return one bitmask per text, with bit ``i`` set if voter ``i`` flags the text."""
    votes = np.zeros(len(texts), dtype=np.int64)
    for bit, voter in enumerate(voters):
        votes |= voter.fires(texts, term_sets).astype(np.int64) << bit
    return votes


def _truncate_to_stems(words: pa.Array, length: int) -> pa.Array:
    """Truncate words longer than ``length`` and append ``STEM_MARKER``; leave others unchanged."""
    stems = pc.utf8_replace_slice(words, length, 1 << 30, STEM_MARKER)
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, words)
