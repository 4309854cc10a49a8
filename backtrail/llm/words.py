"""Vectorized helpers that convert texts to arrays of words and code points."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from backtrail.llm.batches import sizes_to_offsets, list_offsets

SPACE = np.uint32(32)

# Assigned characters from this code point onward are mostly ideographs.
_IDEOGRAPHS_START = 0x20000
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(n))[0] in "LM" for n in range(_IDEOGRAPHS_START + 1)]
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text `i` is `distinct[codes[bounds[i] : bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode()
    offsets = sizes_to_offsets(is_nonempty)[list_offsets(word_lists)]
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
    )


def letter_code_points(text: str) -> np.ndarray:
    """Return the code points of the lowercased letter runs, with one space around each run."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    in_word = _IS_WORD_CHAR.take(code_points, mode="clip")
    keep_mask = np.concatenate([[True], in_word[1:] | in_word[:-1]])
    return np.maximum(code_points * in_word, SPACE)[keep_mask]


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd 64-bit multipliers for hashing."""
    return np.random.PCG64(seed).random_raw(count) | np.uint64(1)
