"""Compare skew-safe primitives with brute-force results on groups far above the task row limit."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, spark_partition_id

from backtrail.scaling.blocks import BLOCK, assign_ordered_blocks
from backtrail.scaling.graph import Graph, connected_components, traverse
from backtrail.scaling.ids import ids_at_ranks, cumulative_totals
from backtrail.scaling.intervals import min_covering_value
from backtrail.scaling.joins import join_many_to_many, lookup_join
from backtrail.scaling.running import (
    running_max,
    running_row_number,
    running,
    running_sum,
)
from backtrail.settings import TASK_ROWS_KEY, task_rows
from tests.compare import sort_rows, collect_sorted_rows


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def make_graph_links(shape):
    """Return (graph, source, target, cost) edges for a large graph of `shape` and a small graph."""
    rng = random.Random(shape)
    if shape == "thin":
        pairs = [(n, n + 1) for n in range(200) if n != 150] + [(70, 71)] * 40
        pairs += [
            (n, n + rng.choice([2, 3, 9, -2])) for n in rng.sample(range(140), 12)
        ]
    else:
        pairs = [(n, n // 30 * 30 + 30 + rng.randrange(30)) for n in range(90)]
        pairs += [(0, n) for n in range(1, 10)]
    large_graph_edges = [
        ("large", source, target, rng.randrange(4)) for source, target in pairs
    ]
    return [
        *large_graph_edges,
        ("small", 0, 1, 5),
        ("small", 1, 2, 0),
        ("small", 7, 8, 1),
    ]


def test_blocks_respect_task_row_limit_with_identical_keys(cramped):
    df = cramped.range(500).withColumn("key", lit(0))
    block_sizes = collect_sorted_rows(
        assign_ordered_blocks(df, ["key"]).groupBy(BLOCK).count(), "count"
    )
    assert max(block_sizes)[0] <= task_rows(cramped)
    assert sum(size for (size,) in block_sizes) == 500


def test_running_aggregates_across_blocks(cramped):
    rng = random.Random(1)
    groups = rng.choices(["hot", None, "a", "b"], weights=[30, 10, 1, 1], k=400)
    rows = [
        (group, n, n % 3, rng.choice([None, -5, 1, n]))
        for n, group in enumerate(groups)
    ]
    amounts_by_group = defaultdict(list)
    counts = Counter()
    expected = []
    for group, n, kind, amount in rows:
        previous_max = max(amounts_by_group[group], default=None)
        amounts_by_group[group] += [] if amount is None else [amount]
        counts[group, kind] += 1
        expected.append(
            (
                group,
                n,
                kind,
                amount,
                sum(amounts_by_group[group]),
                previous_max,
                counts[group, kind],
            )
        )

    result_df = running(
        make_df(cramped, rows, "group", "n", "kind", "amount"),
        ["group"],
        ["n"],
        total=running_sum("amount"),
        highest=running_max("amount", inclusive=False),
        number=running_row_number("kind"),
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_join_matches_plain_join(cramped, how):
    keys = [1] * 150 + [2] * 80 + [None] * 50 + list(range(3, 70))
    skewed_df = make_df(cramped, enumerate(keys), "n", "key")
    lookup_df = make_df(cramped, enumerate([1, 1, None, *range(3, 50)]), "m", "key")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_many_to_many_join_salts_hot_keys_on_both_sides(cramped):
    left_df = make_df(
        cramped, enumerate([1] * 90 + [2] * 60 + [3, 4, None]), "n", "key"
    )
    right_df = make_df(
        cramped, enumerate([1] * 70 + [3] * 60 + [2, 5, None]), "m", "key"
    )
    joined_df = join_many_to_many(left_df, right_df, ["key"])
    plan = joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert "_left_salt" in plan and "_right_salt" in plan
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("shape", ["thin", "wide"])
def test_shortest_paths_across_blocks(cramped, shape):
    edges = make_graph_links(shape)
    starts = [("large", 0), ("large", 0), ("large", 64), ("large", 999), ("small", 0)]
    expected = []
    for name, start in set(starts):
        graph_edges, distances = [edge for edge in edges if edge[0] == name], {
            start: (0, 0)
        }
        for _ in graph_edges:
            for _, source, target, cost in (
                edge for edge in graph_edges if edge[1] in distances
            ):
                candidate = distances[source][0] + cost, distances[source][1] + 1
                distances[target] = min(distances.get(target, candidate), candidate)
        expected += [
            (*edge, start, *distances[edge[1]])
            for edge in graph_edges
            if edge[1] in distances
        ]

    graph = Graph(
        make_df(cramped, edges, "name", "a", "b", "cost"),
        ["name"],
        "a",
        "b",
        cost="cost",
    )
    traversed_df = traverse(graph, make_df(cramped, starts, "name", "start"))
    assert collect_sorted_rows(traversed_df.drop("step", "clock_before")) == sort_rows(
        expected
    )


@pytest.mark.parametrize("forks", [[], [(7, 8)]], ids=["path", "forked"])
def test_multi_source_traversal_of_one_chain_is_distributed_across_tasks(spark, forks):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 5_000)
    edges = [("db", *edge) for edge in [*((n, n + 1) for n in range(2_000)), *forks]]
    starts = [("db", start) for start in range(10, 2_000, 20)]
    graph = Graph(
        make_df(session, edges, "name", "a", "b"), ["name"], "a", "b", rising=True
    )
    traversed_df = traverse(graph, make_df(session, starts, "name", "start"))
    all_steps_correct = every(col("step") == col("a") - col("start") + 1)
    partition_stats = (
        traversed_df.groupBy(spark_partition_id())
        .agg(F.count("*"), all_steps_correct)
        .collect()
    )
    expected_total = sum(2_000 - start for _, start in starts)
    assert (
        sum(count for _, count, is_correct in partition_stats if is_correct)
        == expected_total
    )
    assert max(count for _, count, _ in partition_stats) < 0.9 * expected_total


@pytest.mark.parametrize("starts", [[5], [5, 5, 40, 70, 71, 500]])
def test_linear_paths_are_traversed_without_graph_search(cramped, monkeypatch, starts):
    monkeypatch.setattr("backtrail.scaling.graph.search_block", None)
    monkeypatch.setattr("backtrail.scaling.graph.label_block", None)
    edges = [("long", n, n + 1, 2) for n in range(120) if n != 70] + [
        ("short", 5, 9, 1)
    ]
    edges_df = make_df(cramped, edges, "name", "a", "b", "cost")
    graph = Graph(edges_df, ["name"], "a", "b", cost="cost", rising=True)
    starts_df = make_df(
        cramped, [("short", 5), *(("long", n) for n in starts)], "name", "start"
    )
    traversed_df = traverse(graph, starts_df, one_start=len(starts) == 1)
    expected = [
        ("long", start, n, n - start + 1, 2 * (n - start))
        for start in set(starts)
        for n in range(start, 70 if start <= 70 else 120)
    ]
    actual = collect_sorted_rows(
        traversed_df, "name", "start", "a", "step", "cost_before"
    )
    assert actual == sorted([*expected, ("short", 5, 5, 1, 0)])
    component_sizes_df = (
        connected_components(graph).groupBy("name", "component").count()
    )
    assert collect_sorted_rows(component_sizes_df, "count") == [(1,), (49,), (70,)]


@pytest.mark.parametrize("shape", ["thin", "wide"])
def test_connected_components_across_blocks(cramped, shape):
    edges, expected = make_graph_links(shape), []
    for name, source, target, _ in edges:
        endpoints = {(name, source), (name, target)}
        overlapping = [nodes for nodes in expected if nodes & endpoints]
        expected = [nodes for nodes in expected if not nodes & endpoints] + [
            endpoints.union(*overlapping)
        ]

    actual = defaultdict(set)
    graph = Graph(make_df(cramped, edges, "name", "a", "b", "cost"), ["name"], "a", "b")
    labelled_edges = connected_components(graph).collect()
    for row in labelled_edges:
        actual[row.name, row.component] |= {(row.name, row.a), (row.name, row.b)}
    assert len(labelled_edges) == len(edges)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_min_covering_value_with_many_overlapping_intervals(spark):
    rng = random.Random(2)
    points = [("a", rng.randrange(120)) for _ in range(150)] + [
        ("b", 7),
        ("b", 7),
        ("b", 50),
    ]
    intervals = [
        (rng.choice("ab"), rng.randrange(100), rng.randrange(100), rng.randrange(999))
        for _ in range(150)
    ]
    covering_values = {
        (group, point): [
            v for g, low, high, v in intervals if g == group and low <= point <= high
        ]
        for group, point in points
    }
    result_df = min_covering_value(
        make_df(spark, [*points, ("a", None)], "group", "point"),
        make_df(
            spark, [*intervals, ("a", None, 5, -1)], "group", "low", "high", "value"
        ),
        ["group"],
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*key, min(values)) for key, values in covering_values.items() if values
    )


def test_ids_at_ranks_with_sparse_and_negative_ids(cramped):
    ids = [-(2**63), *range(-40, 40), *range(1_000, 90_000, 1_000), 2**63 - 1]
    ranks = [1, 2, 41, 42, 100, len(ids)]
    actual = ids_at_ranks(
        make_df(cramped, zip(ids), "key"), "key", [0, *ranks, len(ids) + 1]
    )
    assert actual == {rank: ids[rank - 1] for rank in ranks}


def test_cumulative_totals_with_many_limits(cramped):
    rng = random.Random(3)
    rows = [(rng.randint(-9000, 9000) // 7 * 7, n) for n in range(-100, 200)]
    boundary_limits = (key + n % 2 for n, (key, _) in enumerate(rows[:90]) if key > 0)
    limits = [-(10**6), 0, 0, 1024, *boundary_limits]
    result_df = cumulative_totals(
        make_df(cramped, [*rows, (None, 999)], "key", "n"),
        "key",
        "n",
        make_df(cramped, zip([*limits, None]), "limit"),
    )
    ids_by_limit = {limit: [n for key, n in rows if key <= limit] for limit in limits}
    assert collect_sorted_rows(result_df) == sorted(
        (limit, len(ids), min(ids, default=None), max(ids, default=None))
        for limit, ids in ids_by_limit.items()
    )
