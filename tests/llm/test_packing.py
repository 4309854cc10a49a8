"""Test bin packing against exhaustive search, and packed sequences against tokenizer output."""

from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backtrail.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_sequences,
)
from backtrail.llm.packing_plan import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose

CAPACITY = 30
SIZES = st.integers(1, CAPACITY) | st.integers(6, 15)


@cache
def fewest_bins(sizes, rooms=()):
    if not sizes:
        return len(rooms)
    placements = [(*rooms, CAPACITY - sizes[0])] + [
        (*rooms[:n], free_space - sizes[0], *rooms[n + 1 :])
        for n, free_space in enumerate(rooms)
        if free_space >= sizes[0]
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(placement))) for placement in placements
    )


def expand_bins(plan):
    return [
        [*Counter(dict(contents)).elements()]
        for num_bins, contents in plan
        for _ in range(num_bins)
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(SIZES, max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining_counts = reduce_by_dominance(Counter(sizes), CAPACITY)
    fixed, remaining_sizes = expand_bins(fixed), sorted(
        Counter(remaining_counts).elements(), reverse=True
    )
    assert sorted(sum(fixed, remaining_sizes)) == sorted(sizes)
    assert all(sum(contents) <= CAPACITY for contents in fixed)
    assert len(fixed) + fewest_bins(tuple(remaining_sizes)) == fewest_bins(
        tuple(sorted(sizes, reverse=True))
    )


@given(st.lists(SIZES, max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        loads.append(0)
        loads[
            loads.index(max(load for load in loads if load + size <= CAPACITY))
        ] += size
    planned_bins = expand_bins(best_fit_decreasing(Counter(sizes), CAPACITY))
    assert sorted(map(sum, planned_bins)) == sorted(filter(None, loads))


@pytest.mark.parametrize(
    ("histogram", "fixed"),
    [
        ({29: 3, 2: 1}, [[29], [29], [29], [2]]),
        ({20: 2, 10: 2, 1: 5}, [[20, 10], [20, 10]]),
        ({21: 1, 8: 1, 4: 5}, [[21, 8]]),
        ({12: 1, 9: 2}, [[12, 9, 9]]),
        ({12: 2, 9: 4}, [[12, 9, 9], [12, 9, 9]]),
        ({5: 9}, []),
    ],
)
def test_dominant_bins(histogram, fixed):
    assert expand_bins(reduce_by_dominance(histogram, CAPACITY)[0]) == fixed


def test_plan_size_does_not_grow_with_item_count():
    histogram = {size: 10**9 // (20 + abs(size - 300)) for size in range(1, 1025)}
    plan = plan_bins(histogram, 1024)
    assert sum(len(contents) for _, contents in plan) < 10_000
    assert (
        sum(num_bins for num_bins, _ in plan)
        < 1.05 * sum(s * n for s, n in histogram.items()) / 1024
    )


def test_packed_sequences_preserve_all_tokens(corpus, byte_tokenizer):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, generate_prose(20_000, 0)]
    texts += [generate_prose(seed % 40, seed) for seed in range(150)] + ["a copy"] * 90
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    docs = corpus(
        [text for _, text in rows], [n for n, _ in rows], length=7, piece="clashes"
    )
    assigned_df = assign_sequences(
        tokenize_into_pieces(docs, byte_tokenizer, 64, end_id=2), 64
    )

    expected = []
    for doc_id, text in rows:
        ids = np.array([*byte_tokenizer.encode(text or "").ids, 2], "<u4")
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        spans = enumerate(zip(boundaries, boundaries[1:]))
        expected += [(doc_id, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in spans]
    pieces = assigned_df.collect()
    assert sort_rows(tuple(piece)[:5] for piece in pieces) == sort_rows(expected)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(assigned_df), "sequence_id", "ids")
    )
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= 1.01 * sum(piece.length for piece in pieces) / 64


def test_empty_tables_and_oversized_pieces(corpus, byte_tokenizer):
    assert (
        assign_sequences(
            tokenize_into_pieces(corpus([]), byte_tokenizer, 8, 2), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="length from 1 to 8"):
        assign_sequences(corpus(["x"], piece=0, length=9), 8)
