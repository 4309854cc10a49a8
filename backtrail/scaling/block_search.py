"""Per-task algorithms on one bounded block of links; `graph` partitions and merges the work."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

SOURCE, TARGET = "_source", "_target"
LINK_METRICS = ("_cost", "_hops", "_clock")
ROUTE_METRICS = ("cost_before", "hops_before", "clock_before")
LINK_ID = "_link_id"
IS_EXIT = "_is_exit"
IS_PORTAL = "_is_portal"

_OUTPUT_BATCH_ROWS = 50_000


def search_block(
    rows: pa.Table, by: Sequence[str], link_columns: Sequence[str], to_portals: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the block's links reachable from each start node, with the shortest route to each.

    Each row is a link. It also has a `start` and route metrics if a route from that start enters
    the block at the link's source. If several do, the row is repeated with the same `LINK_ID`. With
    `to_portals`, routes stop at the first portal (boundary node) and only links into it are yielded.
    """
    visits = _run_dijkstra(rows, by, to_portals)
    while batch := list(islice(visits, _OUTPUT_BATCH_ROWS)):
        entry_indices, link_indices, *route_metrics = np.array(batch, dtype=np.int64).T
        yield from pa.table(
            {
                **{name: rows[name].take(link_indices) for name in link_columns},
                **{
                    name: rows[name].take(entry_indices)
                    for name in ("start", "deadline")
                },
                **dict(zip(ROUTE_METRICS, route_metrics)),
            }
        ).to_batches()


def label_block(links: pa.Table, by: Sequence[str]) -> pa.Table:
    """Add `component`, the minimum source node in each link's connected component."""
    links = links.sort_by(SOURCE)
    sources, targets = _encode_nodes(links, by, [SOURCE, TARGET]).tolist()
    parent = list(range(2 * len(sources)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for source, target in zip(sources, targets):
        parent[find_root(target)] = find_root(source)
    first_link_by_root: dict[int, int] = {}
    label_indices = [
        first_link_by_root.setdefault(find_root(source), link)
        for link, source in enumerate(sources)
    ]
    return links.append_column("component", links[SOURCE].take(label_indices))


def _run_dijkstra(
    rows: pa.Table, by: Sequence[str], to_portals: bool
) -> Iterator[tuple[int, ...]]:
    """Run Dijkstra from each start node, yielding (entry index, link index, cost, hops, clock)."""
    node_ids = _encode_nodes(rows, by, [SOURCE, TARGET, "start"])
    is_terminal = np.zeros(rows.num_rows, dtype=bool)
    if to_portals:
        portals = node_ids[0][rows[IS_PORTAL].is_valid().to_numpy()]
        is_terminal = rows[IS_EXIT].to_numpy() | np.isin(node_ids[1], portals)
    (sources, targets, starts), is_terminal = node_ids.tolist(), is_terminal.tolist()
    costs, hop_counts, clocks = (
        rows[name].to_numpy().tolist() for name in LINK_METRICS
    )

    link_indices = range(rows.num_rows)
    outgoing_links = defaultdict(list)
    if LINK_ID in rows.column_names:
        link_indices = np.unique(rows[LINK_ID], return_index=True)[1].tolist()
    for link in link_indices:
        outgoing_links[sources[link]].append(link)
    entries_by_start = defaultdict(list)
    for row in np.flatnonzero(rows["start"].is_valid()).tolist():
        entries_by_start[starts[row]].append(row)

    route_metrics = [rows[name] for name in ROUTE_METRICS]
    deadlines = rows["deadline"]
    for entry_indices in entries_by_start.values():
        deadline = deadlines[entry_indices[0]].as_py()
        settled = set()
        frontier = sorted(
            (*(m[row].as_py() for m in route_metrics), sources[row])
            for row in entry_indices
        )
        while frontier:
            cost, hops, clock, node = heapq.heappop(frontier)
            if node in settled or clock >= deadline:
                continue
            settled.add(node)
            for link in outgoing_links.get(node, ()):
                if is_terminal[link] or not to_portals:
                    yield entry_indices[0], link, cost, hops, clock
                if not is_terminal[link]:
                    route = (
                        cost + costs[link],
                        hops + hop_counts[link],
                        max(clock, clocks[link]),
                    )
                    heapq.heappush(frontier, (*route, targets[link]))


def _encode_nodes(
    rows: pa.Table, by: Sequence[str], columns: Sequence[str]
) -> np.ndarray:
    """Encode node columns as dense integer IDs, one per distinct group key and node value."""
    num_values = len(columns) * rows.num_rows
    node_ids = np.zeros(num_values, dtype=np.int64)
    for names in (*([key] * len(columns) for key in by), columns):
        values = pa.concat_arrays(
            [chunk for name in names for chunk in rows[name].chunks]
        )
        codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
        node_ids = np.unique(node_ids * num_values + codes, return_inverse=True)[1]
    return node_ids.reshape(len(columns), -1)
