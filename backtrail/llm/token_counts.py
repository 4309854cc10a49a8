"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document stores a segment tree alongside its text. A leaf is a short run of pre-tokens between
two safe boundaries (see `tokenizer`), and each node holds its subtree's character and token counts.
An edit locates the affected leaves by character offset, re-encodes only those, and propagates the
new counts to the root.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct
from tokenizers import Tokenizer

from backtrail.llm.batches import (
    Results,
    sizes_to_offsets,
    list_offsets,
    segment_ids,
    segment_sums,
    text_or_empty,
    with_batch_results,
)
from backtrail.llm.tokenizer import WordEncoder, pretokenize_batch

LEAF_WORDS = 16

_TOKEN_COUNT_SCHEMA = "tree struct<chars array<int>, tokens array<int>>, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `n_tokens`, excluding special tokens, and the `tree` column used by `apply_edits`."""
    encoder = WordEncoder(tokenizer)

    def build_trees(texts: pa.Array) -> Results:
        return _trees_to_results(
            [SegmentTree.over(*leaves) for leaves in _leaves(texts, encoder)]
        )

    return with_batch_results(docs, build_trees, _TOKEN_COUNT_SCHEMA)


def with_edits(docs: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Add an `edits` array from a table of `doc_id`, `edit_no`, `start`, `end`, `replacement`.

    Edits are deduplicated and sorted by those columns. Edits with no matching document are
    ignored. All edits for a document must fit in a single row, as its text does.
    """
    edit = struct("edit_no", "start", "end", "replacement")
    grouped_df = edits_df.groupBy("doc_id").agg(
        sort_array(collect_set(edit)).alias("edits")
    )
    return docs.drop("edits").join(grouped_df, "doc_id", "left")


def apply_edits(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply the `edits` array to `text`, `tree` and `n_tokens`, then drop it.

    Each edit replaces the code points in [`start`, `end`) with `replacement`. Offsets refer to the
    text after all earlier edits and are clamped to its bounds. An end that is null or before the
    start means an insertion, a null replacement means a deletion, and an edit with a null start is
    ignored. A row whose tree is null or does not match its text length is recounted from scratch.
    Also adds `encoded_chars`, the number of characters that had to be encoded.
    """
    encoder = WordEncoder(tokenizer)

    def edit_batch(rows: pa.StructArray) -> Results:
        documents = [_Document.of(**row) for row in rows.to_pylist()]
        pending = documents
        # Encode the n-th edit of every document in a single batch.
        for edit_idx in count():
            if not (pending := [doc for doc in pending if edit_idx < len(doc.edits)]):
                break
            leaf_spans, regions = zip(
                *(doc.splice(*doc.edits[edit_idx]) for doc in pending)
            )
            for doc, span, leaves in zip(
                pending, leaf_spans, _leaves(pa.array(regions), encoder)
            ):
                doc.tree.replace(*span, *leaves)
        return {
            **_trees_to_results([doc.tree for doc in documents]),
            "text": [doc.text for doc in documents],
            "encoded_chars": [doc.encoded_chars for doc in documents],
        }

    inputs = struct(text_or_empty().alias("text"), col("tree"), col("edits"))
    schema = f"{_TOKEN_COUNT_SCHEMA}, text string, encoded_chars long"
    return with_batch_results(docs, edit_batch, schema, of=inputs).drop("edits")


@dataclass
class SegmentTree:
    """Array-backed segment tree of character and token counts.

    Node 1 is the root, node `n` has children `2n` and `2n + 1`, and leaves may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: Sequence[int], tokens: Sequence[int]) -> "SegmentTree":
        """Build a tree from per-leaf character and token counts."""
        return cls(_build_segment_tree(chars), _build_segment_tree(tokens))

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing the character at `offset`, and that leaf's start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(
        self, first: int, last: int, chars: Sequence[int], tokens: Sequence[int]
    ) -> None:
        """Replace leaves `first` through `last` with new segments.

        Each leaf holds up to two new segments. If they do not fit, the tree is rebuilt.
        """
        n_replaced = last - first + 1
        n_leaves = len(self.chars) // 2
        if len(chars) > 2 * n_replaced:
            old_nodes = list(zip(self.chars, self.tokens))
            spliced = [
                *old_nodes[n_leaves:first],
                *zip(chars, tokens),
                *old_nodes[last + 1 :],
            ]
            self.chars, self.tokens = map(
                _build_segment_tree, zip(*(leaf for leaf in spliced if leaf[0]))
            )
            return
        for i in range(n_replaced):
            segments = slice(
                i * len(chars) // n_replaced, (i + 1) * len(chars) // n_replaced
            )
            self._set(first + i, sum(chars[segments]), sum(tokens[segments]))

    def _set(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


@dataclass
class _Document:
    text: str
    tree: SegmentTree
    edits: list[tuple[int, int, str]]
    encoded_chars: int = 0

    @classmethod
    def of(
        cls, text: str, tree: dict | None, edits: Iterable[dict | None] | None
    ) -> "_Document":
        valid_edits = [
            (edit["start"], edit["end"] or 0, edit["replacement"] or "")
            for edit in edits or ()
            if edit and edit["start"] is not None
        ]
        if (
            tree
            and tree["chars"]
            and tree["tokens"]
            and tree["chars"][1:2] == [len(text)]
        ):
            return cls(text, SegmentTree(**tree), valid_edits)
        return cls("", SegmentTree.over([], []), [(0, 0, text), *valid_edits])

    def splice(
        self, start: int, end: int, replacement: str
    ) -> tuple[tuple[int, int], str]:
        """Edit the text and return the inclusive range of affected leaves with their new text.

        Whether a boundary is safe depends on the characters on both sides of it, so the region
        includes the character before the edit and the one after it.
        """
        text, length = self.text, len(self.text)
        start = min(max(start, 0), length)
        end = min(max(end, start), length)
        first, first_pos = self.tree.locate(max(start - 1, 0))
        last, last_pos = self.tree.locate(max(min(end, length - 1), 0))
        region = (
            text[first_pos:start]
            + replacement
            + text[end : last_pos + self.tree.chars[last]]
        )
        self.text = text[:start] + replacement + text[end:]
        self.encoded_chars += len(region)
        return (first, last), region


def _leaves(
    texts: pa.Array, encoder: WordEncoder
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield each text's character and token counts per chunk of up to `LEAF_WORDS` words."""
    word_lists = pretokenize_batch(texts)
    words = word_lists.flatten()
    word_offsets = list_offsets(word_lists)
    leaf_offsets = sizes_to_offsets(-(-np.diff(word_offsets) // LEAF_WORDS))
    text_idx = segment_ids(leaf_offsets)
    starts = (
        word_offsets[text_idx]
        + (np.arange(len(text_idx)) - leaf_offsets[text_idx]) * LEAF_WORDS
    )
    boundaries = np.append(starts, len(words))
    chars = segment_sums(pc.utf8_length(words).to_numpy(), boundaries).tolist()
    tokens = np.diff(
        encoder.encode_words(words).offsets.to_numpy()[boundaries]
    ).tolist()
    for start, end in zip(leaf_offsets.tolist(), leaf_offsets[1:].tolist()):
        yield chars[start:end], tokens[start:end]


def _build_segment_tree(leaves: Sequence[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = level = [*leaves, *[0] * (width - len(leaves))]
    while len(level) > 1:
        level = [left + right for left, right in zip(level[::2], level[1::2])]
        nodes = level + nodes
    return [0, *nodes]


def _trees_to_results(trees: list[SegmentTree]) -> Results:
    return {
        "tree": [(tree.chars, tree.tokens) for tree in trees],
        "n_tokens": [tree.tokens[1] for tree in trees],
    }
