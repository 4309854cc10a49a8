"""Word-by-word BPE tokenization, so that merges run only once per distinct word.

A word here is a run of pre-tokens between two safe boundaries. A boundary is safe where whitespace
follows a visible character or punctuation follows a Latin letter: no pre-token spans it or depends
on the text beyond it. The token ids of a text are the concatenated ids of its words.
"""

import os
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all
from tokenizers import Tokenizer

from backtrail.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    list_offsets,
    get_bytes_and_offsets,
)

_PUNCTUATION = '.,;:!?")#$%&*'
_LATIN = "".join(filter(str.isalpha, map(chr, range(256))))
# The first two alternatives are fast paths for the common cases of the third.
_WORD = (
    rf" [{_LATIN}]++(?=[ \n{_PUNCTUATION}])|[.,](?=[ \n])"
    rf"|(?U)\s*+(?:[{_LATIN}]++(?:(?=[{_PUNCTUATION}])|\S*+)|\S++)|\s++"
)
_WORD_BOUNDARY = re.compile(rf"\S\s|[{_LATIN}][{_PUNCTUATION}]")

# Two bytes form a boundary if the end flags of the first overlap the start flags of the second.
_AT_SPACE, _AT_PUNCTUATION = 1, 2
_WORD_END_FLAGS = bytes(
    _AT_SPACE * (byte > 32) + _AT_PUNCTUATION * (chr(byte) in string.ascii_letters)
    for byte in range(256)
)
_WORD_START_FLAGS = bytes(
    _AT_SPACE * (chr(byte) in string.whitespace)
    + _AT_PUNCTUATION * (chr(byte) in _PUNCTUATION)
    for byte in range(256)
)
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_PROBE_WORDS = (
    "It's",
    " fine",
    ",",
    "  isn't",
    " it",
    "?",
    "\n\nYes",
    ":",
    " 42",
    " \t",
)
_CACHED_BYTES, _WORDS_PER_CALL = 32 << 20, 32
# Scanning this many cached words is still cheaper than re-encoding one.
_SEARCHED_PER_WORD = 32


def load_tokenizer(filename: str, directory: str | None = None) -> Tokenizer:
    """Load a `tokenizers` JSON file from `directory`, which defaults to $TOKENIZER_DIR.

    Disables truncation and padding. Raises ValueError if the tokenizer cannot encode word by word.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    tokenizer = Tokenizer.from_file(os.path.join(directory, filename))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    spans_words = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or _WORD_BOUNDARY.search(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if spans_words or encode("".join(_PROBE_WORDS)) != [
        n for word in _PROBE_WORDS for n in encode(word)
    ]:
        raise ValueError(f"the tokens of {filename} can reach across words")
    return tokenizer


def pretokenize_column(text: Column) -> Column:
    """Split a text column into words in Spark. Concatenating the words restores the text."""
    return regexp_extract_all(text, lit(_WORD), 0)


def pretokenize_batch(texts: pa.Array) -> pa.ListArray:
    """Split texts into words within a task. The words are zero-copy views of the input buffer."""
    data, text_offsets = get_bytes_and_offsets(texts)
    end_flags, start_flags = (
        np.frombuffer(data.tobytes().translate(t), np.uint8)
        for t in (_WORD_END_FLAGS, _WORD_START_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = end_flags[:-1] & start_flags[1:]
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    is_boundary[
        multibyte_ends[np.isin(data[multibyte_ends - 2], _WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return to_list_array(words, np.searchsorted(boundaries, text_offsets))


class WordEncoder:
    """Task-local encoder with a size-bounded cache of encoded words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._divider = _find_separator_token(tokenizer)
        self._words = pa.array([], pa.large_string())
        self._packed = pa.array([], pa.large_binary())

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        encoded = words.cast(pa.large_string()).dictionary_encode()
        data, offsets = get_bytes_and_offsets(
            self._packed_ids(encoded.dictionary).take(encoded.indices)
        )
        return to_list_array(data.view(np.int32), offsets // 4)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = pretokenize_batch(texts)
        ids = self.encode_words(words.flatten())
        return to_list_array(ids.values, ids.offsets.to_numpy()[list_offsets(words)])

    def _packed_ids(self, unique_words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, encoding any cache misses."""
        cached_words = self._words[: _SEARCHED_PER_WORD * len(unique_words)]
        matches = pc.index_in(cached_words, unique_words)
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        if len(new_words := unique_words.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._packed = pa.concat_arrays([self._packed, self._encode_new(new_words)])
        packed = self._packed.take(cache_idx)
        if self._words.nbytes + self._packed.nbytes > _CACHED_BYTES:
            self._words, self._packed = unique_words, packed
        return packed

    def _encode_new(self, new_words: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        words = new_words.to_numpy(zero_copy_only=False).tolist()
        batch_size = _WORDS_PER_CALL
        batches = (
            words[start : start + batch_size]
            for start in range(0, len(words), batch_size)
        )
        ids = np.concatenate([self._divided_ids(batch) for batch in batches])
        sizes = np.diff(np.flatnonzero(ids < 0), prepend=-1) - 1
        buffers = [
            None,
            pa.py_buffer(4 * sizes_to_offsets(sizes)),
            pa.py_buffer(ids[ids >= 0]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _divided_ids(self, words: list[str]) -> np.ndarray:
        """Encode words into a flat array of token ids, with a -1 sentinel after each word.

        Text on either side of a special token is encoded independently, so the words are joined
        into one string with a separator after each. Falls back to encoding them individually if
        there is no separator token, or if it also appears in a word or its ids.
        """
        encode = self._tokenizer.encode_batch_fast
        if self._divider is not None:
            separator, separator_id = self._divider
            text = separator.join(words) + separator
            ids = np.array(encode([text], add_special_tokens=False)[0].ids, np.int32)
            if (
                np.count_nonzero(ids == separator_id)
                == text.count(separator)
                == len(words)
            ):
                ids[ids == separator_id] = -1
                return ids
        terminated = (
            [*encoding.ids, -1] for encoding in encode(words, add_special_tokens=False)
        )
        return np.fromiter(chain.from_iterable(terminated), np.int32)


def _find_separator_token(tokenizer: Tokenizer) -> tuple[str, int] | None:
    """Return the shortest unnormalized added token that cannot overlap itself, and its id."""
    candidates = (
        (token.content, token_id)
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
        if not token.normalized and token.content[:1] not in token.content[1:]
    )
    return min(candidates, key=lambda candidate: len(candidate[0]), default=None)
