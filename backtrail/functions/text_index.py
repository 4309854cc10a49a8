"""Multi-pattern substring search that scans each column value once.

The literal search terms are compiled into one trie-shaped regex, so only one branch is followed at
each position, regardless of the number of terms. The regex captures the longest term starting at
that position, and a hash table maps it to its own index and those of terms that are its prefixes.
"""

import json
import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    crc32,
    flatten,
    from_json,
    get,
    lit,
    regexp_extract_all,
    transform,
)

# Longer terms are matched on a prefix of this length, which limits the regex nesting depth.
_KEY_CHARS = 200
# Regex alternatives are tried sequentially, so larger alternations are split by character range.
_TRIE_FAN_OUT = 4
# Up to this many terms, searching for each one separately is faster than a regex.
_LINEAR_SCAN_THRESHOLD = 24


def find_substring_indices(value: Column, terms: Sequence[str]) -> Column:
    """Return the zero-based indices of the non-empty terms found in `value`, in arbitrary order.

    Indices may repeat, and a very long term may match on its prefix alone.
    """
    entries = [
        {"number": index, "text": term} for index, term in enumerate(terms) if term
    ]
    if len(entries) <= _LINEAR_SCAN_THRESHOLD:
        entries_col = from_json(
            lit(json.dumps(entries)), "array<struct<number int, text string>>"
        )
        matches = let(
            value,
            lambda v: F.filter(entries_col, lambda entry: v.contains(entry["text"])),
        )
        return matches["number"]

    indices_by_key = defaultdict(list)
    for entry in entries:
        indices_by_key[entry["text"][:_KEY_CHARS]].append(entry["number"])
    buckets = [{} for _ in indices_by_key]
    for key in indices_by_key:
        prefix_indices = [
            i for pos in range(len(key)) for i in indices_by_key.get(key[: pos + 1], ())
        ]
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = prefix_indices
    hash_table = from_json(lit(json.dumps(buckets)), "array<map<string, array<int>>>")

    def lookup_indices(key: Column) -> Column:
        return get(hash_table, (crc32(key.cast("binary")) % len(buckets)).cast("int"))[
            key
        ]

    first_chars = {
        _escape_regex(key[0]) if key[0].isascii() else r"\P{ASCII}"
        for key in indices_by_key
    }
    pattern = f"(?=[{''.join(sorted(first_chars))}])(?=({build_trie_pattern(sorted(indices_by_key))}))"
    longest_matches = regexp_extract_all(value, lit(pattern), 1)
    return flatten(transform(array_distinct(longest_matches), lookup_indices))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, using a single-element array so `value` is evaluated only once."""
    return transform(array(value), lambda x: body(x))[0]


def build_trie_pattern(keys: Sequence[str]) -> str:
    """Build a regex that matches the longest key. `keys` must be sorted and distinct."""
    prefix = commonprefix(keys)
    suffixes = [key[len(prefix) :] for key in keys]
    by_first_char = groupby(filter(None, suffixes), key=lambda suffix: suffix[0])
    branches = [
        (char, build_trie_pattern(list(group))) for char, group in by_first_char
    ]
    if not branches:
        return _escape_regex(prefix)
    return f"{_escape_regex(prefix)}(?:{_build_alternation(branches)}){'' if suffixes[0] else '?'}"


def _build_alternation(branches: Sequence[tuple[str, str]]) -> str:
    if len(branches) <= _TRIE_FAN_OUT:
        return "|".join(pattern for _, pattern in branches)
    size = math.ceil(len(branches) / _TRIE_FAN_OUT)
    groups = (branches[start : start + size] for start in range(0, len(branches), size))
    ranges = (
        (
            _escape_regex(group[0][0]),
            _escape_regex(group[-1][0]),
            _build_alternation(group),
        )
        for group in groups
    )
    return "|".join(f"(?=[{low}-{high}])(?:{pattern})" for low, high, pattern in ranges)


def _escape_regex(text: str) -> str:
    return "".join(
        c if c.isalnum() or not c.isascii() else f"\\x{ord(c):02x}" for c in text
    )
