"""Test single-block graph search against exhaustive edge relaxation on small random graphs."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from backtrail.scaling.block_search import (
    LINK_ID,
    LINK_METRICS,
    ROUTE_METRICS,
    SOURCE,
    TARGET,
    label_block,
    search_block,
)

NODES = st.integers(0, 7)
LINKS = st.lists(
    st.tuples(st.sampled_from("ab"), NODES, NODES, st.integers(0, 3)), min_size=1
)


def block(links, starts=(), deadline=99):
    return pa.Table.from_pylist(
        [
            {
                "graph": graph,
                SOURCE: source,
                TARGET: target,
                LINK_ID: link_id,
                **dict(zip(LINK_METRICS, (cost, 1, cost))),
                **dict.fromkeys(ROUTE_METRICS, 0),
                "deadline": deadline,
            }
            for link_id, (graph, source, target, cost) in enumerate(links)
        ]
    ).append_column(
        "start",
        pa.array(
            [link[1] if link[1] in starts else None for link in links], pa.int64()
        ),
    )


def collect_visits(table, *columns):
    batches = search_block(table, ["graph"], [LINK_ID], to_portals=False)
    visits = (row for batch in batches for row in batch.to_pylist())
    return sorted(tuple(row[name] for name in (LINK_ID, *columns)) for row in visits)


@settings(deadline=None, database=None)
@given(LINKS, st.sets(NODES))
def test_visits_each_reachable_link_once_via_shortest_path(links, starts):
    expected = []
    for start in starts:
        best = {(graph, start): (0, 0) for graph in "ab"}
        for _ in range(8):
            for graph, source, target, cost in (
                link for link in links if link[:2] in best
            ):
                candidate = best[graph, source][0] + cost, best[graph, source][1] + 1
                best[graph, target] = min(
                    best.get((graph, target), candidate), candidate
                )
        sources = enumerate(link[:2] for link in links)
        expected += [
            (link_id, start, *best[node]) for link_id, node in sources if node in best
        ]
    assert collect_visits(
        block(links, starts), "start", "cost_before", "hops_before"
    ) == sorted(expected)


def test_search_stops_after_link_that_reaches_deadline():
    chain = [("a", n, n + 1, clock) for n, clock in enumerate([1, 0, 3, 1, 1])]
    assert collect_visits(block(chain, {0}, deadline=3), "clock_before") == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]


@settings(deadline=None, database=None)
@given(LINKS)
def test_component_label_is_minimum_source_node(links):
    for row in label_block(block(links), ["graph"]).to_pylist():
        edges, nodes = [link[1:3] for link in links if link[0] == row["graph"]], {
            row[SOURCE]
        }
        for _ in range(8):
            nodes = nodes.union(*(edge for edge in edges if nodes & set(edge)))
        assert row["component"] == min(source for source, _ in edges if source in nodes)
