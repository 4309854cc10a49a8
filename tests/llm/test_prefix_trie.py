"""Test the prefix trie against a dictionary-based reference. All conversations are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from backtrail.llm.prefix_trie import build_prefix_trie
from backtrail.llm.sparse_table import SparseTable
from tests.compare import sort_rows, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
METRIC_COLUMNS = (
    "parent_conv_id",
    "n_convs",
    "n_ends",
    "n_children",
    "n_leaves",
    "saved_bytes",
)


def reference_trie(conversations):
    """Yield each node's minimum conversation ID, depth, metrics, member IDs and IDs ending there."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in members if node)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for node, member_ids in members.items():
        for ancestor in (node[:depth] for depth in range(len(node) + 1)):
            leaf_counts[ancestor] += not child_counts[node]
            saved_bytes[ancestor] += (
                (len(member_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    for node, member_ids in members.items():
        end_ids = [
            member_id
            for member_id in member_ids
            if len(conversations[member_id]) == len(node)
        ]
        parent_id = members[node[:-1]][0] if node else None
        metrics = (
            parent_id,
            len(member_ids),
            len(end_ids),
            child_counts[node],
            leaf_counts[node],
            saved_bytes[node],
        )
        yield member_ids[0], len(node), *metrics, member_ids, end_ids


def trie_to_rows(trie):
    ids_by_rank = [
        conv_id for _, conv_id in collect_sorted_rows(trie.members, "rank", "conv_id")
    ]
    end_ids = defaultdict(list)
    for depth, first_rank, _, ids in collect_sorted_rows(trie.endings):
        end_ids[depth, first_rank] += ids
    for node in trie.nodes.collect():
        member_ids = sorted(
            ids_by_rank[node.first_rank : node.first_rank + node.n_convs]
        )
        metrics = (node[name] for name in METRIC_COLUMNS)
        yield node.conv_id, node.depth, *metrics, member_ids, end_ids[
            node.depth, node.first_rank
        ]


def assert_trie_matches_reference(session, conversations):
    rows = [
        (i, n, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids_df = session.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_prefix_trie(session.createDataFrame(rows, TURNS_SCHEMA), conv_ids_df)
    assert sort_rows(trie_to_rows(trie)) == sort_rows(reference_trie(conversations))
    return trie


@given(st.lists(st.integers(0, 4), min_size=1, max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    positions = np.arange(len(values) + 1)
    first, last = np.triu_indices(len(values))
    minima = [min(values[a : b + 1]) for a, b in zip(first, last)]
    assert table.minima(first, last).tolist() == minima
    boundaries = [
        -1,
        *(n for n, value in enumerate(values) if value < threshold),
        len(values),
    ]
    assert table.run_ends(positions, threshold).tolist() == [
        min(n for n in boundaries if n >= pos) for pos in positions
    ]
    starts = [1 + max(n for n in boundaries if n < pos) for pos in positions]
    assert table.run_starts(positions, threshold).tolist() == starts


def test_small_trie_has_expected_node_metrics(spark):
    hi = ("user", "hi")
    yes = ("bot", "sí")
    no = ("bot", "no")
    trie = assert_trie_matches_reference(
        spark, {5: [hi, yes], 3: [hi, yes], 4: [hi, no], 9: [hi], 7: []}
    )
    assert collect_sorted_rows(trie.nodes, "depth", "conv_id", *METRIC_COLUMNS) == [
        (0, 3, None, 5, 1, 1, 2, 9),
        (1, 3, 3, 4, 1, 2, 2, 9),
        (2, 3, 3, 2, 2, 0, 1, 3),
        (2, 4, 3, 1, 1, 0, 1, 0),
    ]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_shared_prefixes_and_duplicate_conversations(request, session):
    rng = random.Random(5)

    def random_turns():
        messages = rng.choices(
            ["", "a", "é😀", "an answer"], [1, 6, 2, 1], k=rng.randrange(7)
        )
        return [(rng.choice(["user"] * 5 + ["bot"]), text) for text in messages]

    conversations = {rng.randrange(-(2**62), 2**62): random_turns() for _ in range(300)}
    conversations |= dict.fromkeys(range(150), [("user", "a"), ("bot", "a")])
    conversations |= {
        -n: [("user", "deep")] * (80 + n) + [("bot", str(n))] for n in (1, 2, 3)
    }
    trie = assert_trie_matches_reference(
        request.getfixturevalue(session), conversations
    )
    if session == "cramped":
        assert trie.endings.agg(F.max(size("end_ids"))).first()[0] <= 32


def test_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "x" * 2_000_000
    rows = [
        *[(1, 5, "a", "b:c"), (1, None, None, None), (1, 5, "a", "b:c")],
        *[(2, 0, "", ""), (2, 1, "a:b", "c"), (None, 0, "lost", "turn")],
        *[(3, 0, "u", long_text), (4, 0, "u", long_text), (5, 0, "u", f"{long_text}y")],
    ]
    extra_columns = dict.fromkeys(["path", "rank", "depth", "part", "step"], lit("own"))
    trie = build_prefix_trie(
        spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(extra_columns)
    )
    expected = {1: [("", ""), ("a", "b:c"), ("a", "b:c")], 2: [("", ""), ("a:b", "c")]}
    expected |= {
        3: [("u", long_text)],
        4: [("u", long_text)],
        5: [("u", f"{long_text}y")],
    }
    assert sort_rows(trie_to_rows(trie)) == sort_rows(reference_trie(expected))


def test_turn_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, 0, "u", "a"), (1, 0, "u", "b"), (2, 0, "u", "b"), (2, 0, "u", "a")]
    nodes = build_prefix_trie(spark.createDataFrame(rows, TURNS_SCHEMA)).nodes
    assert collect_sorted_rows(nodes, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]


@pytest.mark.parametrize("conversations", [{}, {1: [], 2: []}])
def test_no_turns(spark, conversations):
    assert_trie_matches_reference(spark, conversations)
