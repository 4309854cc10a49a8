"""Test traversal and connected components with path contraction against a Dijkstra reference."""

import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from backtrail.operators.tail import log_chain
from backtrail.scaling import graph as graphs
from backtrail.scaling.graph import Graph, connected_components, traverse
from backtrail.settings import TASK_ROWS_KEY
from backtrail.sources.schemas import LSN_TYPE
from tests.compare import sort_rows, collect_sorted_rows

LINKS_SCHEMA = "name int, n int, a long, b long, cost long"


def make_chain_links(name, length):
    """Build a chain with gaps, duplicates, shortcuts, dead ends, loops, back links and null targets."""
    rng = random.Random(name)
    pairs = [(2 * n, 2 * n + 2) for n in range(length) if rng.random() > 1 / length]
    for _ in range(name % 6):
        source = rng.randrange(2 * length) // rng.choice([1, 2]) * 2
        offset = rng.choice([2, 2, 4, 3, 14, 0, -2, -9, -10, None])
        pairs.append((source, offset if offset is None else source + offset))
    return [(name, n, *pair, rng.randrange(3)) for n, pair in enumerate(pairs)]


def reference_traversal(links, start):
    adjacency = defaultdict(list)
    visited = set()
    frontier = [(0, 0, start)]
    for link in links:
        adjacency[link[2]].append(link)
    while frontier:
        cost, hops, node = heapq.heappop(frontier)
        for name, n, _, target, link_cost in [] if node in visited else adjacency[node]:
            yield name, n, start, hops + 1, cost
            if target is not None:
                heapq.heappush(frontier, (cost + link_cost, hops + 1, target))
        visited.add(node)


@pytest.fixture(scope="module")
def histories():
    return {
        name: make_chain_links(name, 150 if name in (5, 6) else 9)
        for name in range(150)
    }


@pytest.mark.parametrize(
    ("session", "starts_each"),
    [("spark", 1), ("spark", 4), ("cramped", 1), ("cramped", 3)],
)
def test_traversal_matches_reference(request, histories, session, starts_each):
    spark = request.getfixturevalue(session)
    rng = random.Random(starts_each)
    starts = [
        (name, 2 * n) for name in histories for n in rng.sample(range(9), starts_each)
    ]
    links = spark.createDataFrame(
        [link for chain in histories.values() for link in chain], LINKS_SCHEMA
    )
    traversed_df = traverse(
        Graph(links, ["name"], "a", "b", cost="cost", rising=True),
        spark.createDataFrame(starts, "name int, start long"),
        one_start=starts_each == 1,
    )
    expected = [
        row
        for name, start in starts
        for row in reference_traversal(histories[name], start)
    ]
    assert collect_sorted_rows(
        traversed_df, "name", "n", "start", "step", "cost_before"
    ) == sort_rows(expected)


def test_connected_components_match_reference(spark, histories):
    links = [
        link for chain in histories.values() for link in chain if link[3] is not None
    ]
    expected = set()
    for name, chain in histories.items():
        undirected = [
            (name, n, *pair, 0) for _, n, a, b, _ in chain for pair in ((a, b), (b, a))
        ]
        undirected = [link for link in undirected if None not in link]
        traversals = (
            reference_traversal(undirected, source) for _, _, source, *_ in undirected
        )
        expected |= {
            frozenset(row[:2] for row in traversal) for traversal in traversals
        }
    graph = Graph(
        spark.createDataFrame(links, LINKS_SCHEMA), ["name"], "a", "b", rising=True
    )
    actual = defaultdict(set)
    for name, n, component in collect_sorted_rows(
        connected_components(graph), "name", "n", "component"
    ):
        actual[name, component].add((name, n))
    assert set(map(frozenset, actual.values())) == expected


@pytest.mark.parametrize("task_rows", [200_000, 30_000], ids=["one task", "in blocks"])
def test_long_chain_with_one_fork_sends_few_keys_to_python(
    spark, monkeypatch, task_rows
):
    search_inputs = []
    original_search_rows = graphs._search_rows

    def spy_search_rows(df, *args):
        search_inputs.append(df)
        return original_search_rows(df, *args)

    monkeypatch.setattr(graphs, "_search_rows", spy_search_rows)
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, task_rows)
    steps = session.range(100_000).select("id", (col("id") + 1).alias("end"))
    logs = steps.union(session.sql("SELECT 20000, 70000")).select(
        lit("deep").alias("db"),
        lit(1).cast(LSN_TYPE).alias("database_backup_lsn"),
        col("id").cast(LSN_TYPE).alias("first_lsn"),
        col("end").cast(LSN_TYPE).alias("last_lsn"),
        col("id").alias("backup_size"),
    )
    seeds = session.sql(f"SELECT 'deep' AS db, CAST(10 AS {LSN_TYPE}) AS seed_lsn")
    level = col("first_lsn") - 9 - when(col("first_lsn") >= 70_000, 49_999).otherwise(0)
    chain_df = log_chain(logs, seeds, one_seed=True)
    assert collect_sorted_rows(chain_df.groupBy(col("log_level") == level).count()) == [
        (True, 99_991)
    ]
    (search_df,) = search_inputs
    assert search_df.count() <= 6 and "backup_size" not in search_df.columns
