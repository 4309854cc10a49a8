"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from backtrail.llm import near_duplicates
from backtrail.llm.components import connected_components
from backtrail.llm.minhash import MinHash, PostingLists
from backtrail.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, words


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = rng.choice(["and", "or", "not", "so"])
    return edited


def make_overlapping_texts():
    """Generate duplicates, near-threshold variants, a transitive chain and texts sharing a passage."""
    rng = random.Random(5)
    base = words(120, 1)
    passage = words(60, 2)
    word_lists = [apply_random_edits(base, rng.randint(0, 7), rng) for _ in range(150)]
    chain = words(100, 3)
    for _ in range(40):
        word_lists.append(chain := [*chain[6:], *words(6, rng.random())])
    word_lists += [
        passage + words(rng.randint(3, 40), seed) for seed in range(100, 140)
    ]
    word_lists += [words(13, 4), words(13, 4)[:11], words(13, 4)[:9], words(30_000, 6)]
    word_lists.append(apply_random_edits(word_lists[-1], 300, rng))
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        None,
        "",
        "ONE",
        "Á b",
        "á b",
        *["a\tcopy"] * 100,
    ]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def test_groups_match_brute_force_with_small_blocks_and_tasks(corpus, cramped):
    texts = make_overlapping_texts()
    docs = corpus(list(texts.values()), list(texts), cramped, kept="clashes", digest=1)
    groups = near_duplicate_groups(docs, shingle_words=4, shelf_shingles=12_000)
    assert collect_sorted_rows(groups) == plain.near_duplicate_groups(texts, 4)


def test_templated_pages_avoid_all_pairs_comparison_without_missing_matches(
    corpus, monkeypatch
):
    row_counts = []
    original_search = near_duplicates._search

    def search_spy(candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_search(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_search", search_spy)
    template = words(160, 0)
    pages = [template + words(40, seed) for seed in range(1, 1_500)]
    pages += [pages[n][: 172 + 3 * n] + words(28 - 3 * n, n + 9_000) for n in range(5)]
    texts = dict(enumerate(map(" ".join, pages)))
    groups = collect_sorted_rows(
        near_duplicate_groups(corpus(list(texts.values())), shelf_shingles=50_000)
    )
    assert groups == plain.near_duplicate_groups(texts, 5)
    assert sum(not kept for *_, kept in groups) == 2 and sum(row_counts) < 2 * len(
        pages
    )


def test_deduplication_keeps_one_row_per_group(corpus):
    text = generate_prose(200, 1)
    other_text = generate_prose(200, 2)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, other_text),
        (None, other_text),
        (6, None),
    ]
    rows += [(7, "two texts"), (7, "with one id")]
    docs = corpus(
        [text for _, text in rows], [n for n, _ in rows], turn=9, row="clashes"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "turn", "row") == [
        (n, 9, "clashes") for n in (3, 5, 6, 7)
    ]


def test_empty_table(corpus):
    assert near_duplicate_groups(corpus([])).collect() == []


def test_skip_merge_matches_brute_force():
    rng = np.random.default_rng(0)
    minhash = MinHash.of(5, 80, 96, 1e-7)
    diff_mask = rng.random((200, 96)) < rng.random((200, 1)) / 2
    signatures = diff_mask * rng.integers(1, 4, diff_mask.shape) * 96 + np.arange(96)
    postings = PostingLists(signatures)
    candidate_mask = np.ones(200, bool)
    for probe in range(200):
        expected = np.flatnonzero(
            (signatures == signatures[probe]).sum(axis=1) >= minhash.matches
        )
        assert sorted(postings.colliding(probe, candidate_mask, minhash)) == list(
            expected
        )


def test_prefix_filter_retains_all_similar_pairs():
    rng = np.random.default_rng(2)
    minhash = MinHash.of(5, 80, 96, 1e-7)
    shingle_pool = np.sort(rng.integers(0, 2**64, 40, np.uint64))
    sets = [
        shingle_pool[rng.random(40) < np.linspace(1.6, -0.6, 40)] for _ in range(80)
    ]
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    rarest = [
        minhash.rarest([shingle_set], shingles[counts > 1], counts[counts > 1])
        for shingle_set in sets
    ]
    prefixes = [set(prefix) for prefix, _ in rarest]
    core_prefixes = [set(prefix[core]) for prefix, core in rarest]
    similar_pairs = [
        (a, b)
        for b in range(80)
        for a in np.flatnonzero(minhash.are_similar(sets[b], sets))
    ]
    size_ordered_pairs = [
        (a, b) for a, b in similar_pairs if a != b and len(sets[a]) <= len(sets[b])
    ]
    assert len(size_ordered_pairs) > 60 and all(
        core_prefixes[a] & prefixes[b] for a, b in size_ordered_pairs
    )
    assert all(
        len(prefix) <= 1 + len(shingle_set) // 5
        for prefix, shingle_set in zip(prefixes, sets)
    )


def test_signatures_collide_independently_at_jaccard_rate():
    rng = np.random.default_rng(1)
    minhash = MinHash.of(5, 80, 96, 1e-7)
    unions = (rng.integers(0, 2**64, size, np.uint64) for size in [10, 100, 5000] * 400)
    set_pairs = (
        (union[len(union) // 10 :], union[: -len(union) // 10]) for union in unions
    )
    matches = [
        (minhash.signature(a) == minhash.signature(b)).sum() for a, b in set_pairs
    ]
    assert np.mean(matches) == pytest.approx(0.8 * 96, abs=0.5)
    assert np.std(matches) == pytest.approx((96 * 0.8 * 0.2) ** 0.5, rel=0.1)
    assert min(matches) >= minhash.matches


def test_connected_components_of_path_and_star_graphs(cramped):
    ids = random.Random(0).sample(range(1000), 150)
    edges = [*zip(ids[:40], ids[1:41]), *((ids[50], leaf) for leaf in ids[51:])]
    edges_df = cramped.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], ["high", "low"]
    )
    labels = plain.connected_component_labels(ids, edges)
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        p for p in labels.items() if p[0] != p[1]
    )
