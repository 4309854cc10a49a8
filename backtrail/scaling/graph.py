"""Shortest paths and connected components for deep, narrow graphs, such as log backup chains.

One join per level would need as many shuffles as a chain has logs. These graphs rarely branch, so
`contraction` first reduces each non-branching segment to one link, which is enough for most of them.
The remaining graphs are partitioned into blocks of bounded size, which are searched in parallel.
Graphs that fit in one task share a block. A larger graph is range-partitioned by node, and the
boundary nodes where a path can leave a block are called portals. A first search finds the shortcuts
between portals. These form a much smaller graph, which is solved recursively and tells a second
search where each path enters each block. A block entered by many start nodes is replicated, and
each replica is searched for a subset of them.

If partitioning does not shrink a graph, most of its links cross block boundaries. Such a graph is
wide and shallow, so it is solved with iterative joins instead.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from backtrail.scaling import block_search
from backtrail.scaling.block_search import (
    IS_EXIT,
    IS_PORTAL,
    LINK_ID,
    LINK_METRICS,
    ROUTE_METRICS,
    SOURCE,
    TARGET,
    label_block,
    search_block,
)
from backtrail.scaling.blocks import (
    BLOCK,
    POSITION,
    assign_ordered_blocks,
    assign_packed_blocks,
    split_oversized,
    task_count,
    coalesce_if_small,
)
from backtrail.scaling.contraction import (
    END,
    KNOTTED,
    REMAINING_METRICS,
    OPENS,
    ORIGINAL_LINK,
    STRETCH,
    contract_segments,
    expand_segments,
    mark_segments,
)
from backtrail.scaling.joins import join_many_to_many, lookup_join
from backtrail.settings import parallelism, task_rows
from backtrail.sources.scratch import (
    ensure_row_bound,
    inherit_row_bound,
    stage,
    stage_if_nonempty,
    stage_with_subsets,
    mark_as_view,
)

# Pickle the block search by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(block_search)

_NO_CLOCK = -(2**63)
_NO_DEADLINE = 2**63 - 1

# Work budget per task (start nodes times reachable links), as a multiple of the task row limit.
_VISITS_PER_TASK_ROW = 5


@dataclass(frozen=True)
class Graph:
    """One directed graph per `by` group, defined by column names of `links`.

    `cost` and `hops` are non-negative integers summed along a path; they default to 0 and 1.
    `clock` is an integer timestamp, and a path keeps its maximum. Links with a null in `by` or
    `source` are ignored, and those with a null `target` are dead ends. `rising` indicates that
    links usually point to a higher node, which makes segment contraction worthwhile.
    """

    links: DataFrame
    by: Sequence[str]
    source: str
    target: str
    cost: str | None = None
    hops: str | None = None
    clock: str | None = None
    rising: bool = False


def traverse(graph: Graph, starts: DataFrame, one_start: bool = False) -> DataFrame:
    """Return each link once per `start` node that reaches it, with its 1-based `step`.

    `cost_before`, `hops_before` and `clock_before` describe the lowest-cost path to the link, with
    ties broken by fewest hops. `starts` has `start`, some or all of the `by` columns, and an
    optional `deadline`: a path ends when its clock reaches it. Duplicate starts use the latest
    deadline. Set `one_start` only if no graph has more than one start; it skips skew detection.
    """
    by = list(graph.by)
    links = _with_metrics(graph).dropna(subset=[*graph.by, SOURCE])
    deadline = col("deadline") if "deadline" in starts.columns else lit(_NO_DEADLINE)
    distinct_starts = starts.groupBy(
        *_existing_columns(by, starts), col("start").alias(SOURCE)
    ).agg(F.max(deadline).alias("deadline"))
    links = mark_as_view(graph.links, links)
    starts = ensure_row_bound(inherit_row_bound(starts, distinct_starts))[0]
    if graph.rising and graph.clock is None:
        traversed = _traverse_contracted(links, starts, by, one_start)
    else:
        traversed = _traverse_by_search(links, starts, by, one_start)
    step_expr = "hops_before + 1 AS step"
    return traversed.selectExpr(
        *graph.links.columns, "start", step_expr, *ROUTE_METRICS
    )


def connected_components(graph: Graph) -> DataFrame:
    """Label each link with `component`, the representative node of its connected component."""
    links = (_with_metrics if graph.rising else _with_endpoints)(graph)
    links = mark_as_view(graph.links, links.dropna(subset=[*graph.by, SOURCE, TARGET]))
    labelled = (_contracted_components if graph.rising else _label_components)(
        links, list(graph.by)
    )
    return labelled.select(*graph.links.columns, "component")


def summarize_segments(graph: Graph) -> DataFrame:
    """Return each non-branching segment's first link, with the segment's `end`, `cost` and `hops`."""
    links = mark_as_view(
        graph.links, _with_metrics(graph).dropna(subset=[*graph.by, SOURCE])
    )
    summary_exprs = (
        f"{column} AS {alias}"
        for column, alias in zip((END, *REMAINING_METRICS), ("`end`", "cost", "hops"))
    )
    return (
        mark_segments(links, graph.by)
        .filter(OPENS)
        .selectExpr(*graph.links.columns, *summary_exprs)
    )


def _traverse_contracted(
    links: DataFrame, starts: DataFrame, by: list[str], one_start: bool
) -> DataFrame:
    """Run `_traverse_by_search` on the contracted graph, linking each start to its segment's end."""
    links_with_starts = lookup_join(
        links, starts, [*_existing_columns(by, starts), SOURCE], "left"
    )
    is_start = isnotnull("deadline")
    needs_search = col(KNOTTED)
    marked, isolated_start_links, search_links, search_start_links = stage_with_subsets(
        mark_segments(mark_as_view(links, links_with_starts), by),
        ~needs_search & is_start,
        needs_search & (is_start | col(OPENS)),
        needs_search & is_start,
    )
    reached = _start_entries(contract_segments(isolated_start_links, by))
    if ensure_row_bound(search_start_links)[1]:
        start_nodes = search_start_links.select(*by, SOURCE, "deadline").coalesce(
            task_count(search_start_links)
        )
        distinct_starts = inherit_row_bound(search_start_links, start_nodes.distinct())
        searched = _traverse_by_search(
            contract_segments(search_links, by), distinct_starts, by, one_start
        )
        reached = searched.unionByName(reached, allowMissingColumns=True)
    if one_start:
        reached = inherit_row_bound([isolated_start_links, search_links], reached)
    return expand_segments(coalesce_if_small(marked), reached, by, one_start)


def _contracted_components(links: DataFrame, by: list[str]) -> DataFrame:
    """Run `_label_components` on the contracted graph. An isolated path's label is its end node."""
    marked, connected_segment_heads = stage_with_subsets(
        mark_segments(links, by), col(KNOTTED) & col(OPENS)
    )
    components = _label_components(contract_segments(connected_segment_heads, by), by)
    labels = components.select(*by, col(ORIGINAL_LINK).alias(STRETCH), "component")
    labelled = lookup_join(
        marked,
        inherit_row_bound(connected_segment_heads, labels),
        [*by, STRETCH],
        "left",
    )
    return labelled.withColumn("component", coalesce("component", END))


def _traverse_by_search(
    links: DataFrame, starts: DataFrame, by: list[str], one_start: bool = False
) -> DataFrame:
    """Implement `traverse` with a block search. Expects standard link columns and distinct starts."""
    starts, _ = ensure_row_bound(starts)
    small_graphs, oversized_graphs = split_oversized(links, by)
    search = _search_whole_blocks if one_start else _search
    traversed = search(
        assign_packed_blocks(small_graphs, by),
        _start_entries(starts),
        by,
        links.columns,
    )
    if oversized_graphs is None:
        return traversed

    blocks = _partition_links(oversized_graphs, by)
    entries = _block_entries(blocks, starts, by)
    return traversed.unionByName(search(blocks, entries, by, links.columns))


def _block_entries(blocks: DataFrame, starts: DataFrame, by: list[str]) -> DataFrame:
    """Return each start's entries in a partitioned graph: its own node and every reachable portal."""
    entry_nodes = stage(
        lookup_join(
            blocks.select(*by, SOURCE, LINK_ID),
            starts,
            [*_existing_columns(by, starts), SOURCE],
        )
        .unionByName(_find_portals(blocks, by, SOURCE), allowMissingColumns=True)
        .groupBy(*by, SOURCE)
        .agg(F.max("deadline").alias("deadline"), F.max(IS_PORTAL).alias(IS_PORTAL))
    )
    matched_starts = inherit_row_bound(
        entry_nodes, entry_nodes.drop(IS_PORTAL).dropna()
    )
    shortcuts = _build_shortcuts(blocks, entry_nodes, by)
    if not _has_halved(blocks, shortcuts):
        return _relax(shortcuts, _start_entries(matched_starts), by)
    portal_entries = _target_entries(
        _traverse_by_search(shortcuts, matched_starts, by), by
    )
    return _select_best_entries(
        _start_entries(matched_starts).unionByName(portal_entries), by
    )


def _build_shortcuts(
    blocks: DataFrame, entry_nodes: DataFrame, by: list[str]
) -> DataFrame:
    """Collapse the best path from each start or portal to each next portal into a single link."""
    deadline = when(col(IS_PORTAL), _NO_DEADLINE).otherwise(col("deadline"))
    entries = _start_entries(
        mark_as_view(entry_nodes, entry_nodes.withColumn("deadline", deadline))
    )
    link_columns = [*by, SOURCE, TARGET, *LINK_METRICS]
    best_paths = _select_best_entries(
        _target_entries(
            _search(blocks, entries, by, link_columns, to_portals=True), by
        ),
        by,
    )
    return stage(
        best_paths.select(*by, "start", SOURCE, *ROUTE_METRICS).toDF(*link_columns)
    )


def _search(
    blocks: DataFrame,
    entries: DataFrame,
    by: list[str],
    link_columns: list[str],
    to_portals: bool = False,
) -> DataFrame:
    """Search all blocks, salting skewed ones. An entry describes the path from a start to a node.

    Work scales with starts times links. If a block is too much work for one task, its starts are
    salted, the block is replicated per salt, and each entry goes only to the replica for its salt.
    """
    entries, _ = ensure_row_bound(entries)
    join_keys = [*_existing_columns(by, entries), SOURCE]
    block_keys = [*by, BLOCK]
    if (skewed_blocks := _find_skewed_blocks(blocks, entries, by)) is None:
        return _search_whole_blocks(blocks, entries, by, link_columns, to_portals)
    unskewed_blocks = mark_as_view(
        blocks, lookup_join(blocks, skewed_blocks, block_keys, "left_anti")
    )
    links = stage(
        lookup_join(blocks, skewed_blocks, block_keys).withColumn(
            LINK_ID, monotonically_increasing_id()
        )
    )
    replicated_links = links.withColumn(
        "_share", explode(sequence(lit(0), col("_shares") - 1))
    )
    salted_entries = join_many_to_many(links, entries, join_keys).withColumn(
        "_share", pmod(F.hash("start"), "_shares")
    )
    rows = replicated_links.unionByName(salted_entries, allowMissingColumns=True)
    rows = rows.withColumn(BLOCK, xxhash64(*block_keys, "_share"))
    skewed_results = _search_rows(
        rows, parallelism(rows.sparkSession), by, link_columns, to_portals
    )
    return skewed_results.union(
        _search_whole_blocks(unskewed_blocks, entries, by, link_columns, to_portals)
    )


def _find_skewed_blocks(
    blocks: DataFrame, entries: DataFrame, by: list[str]
) -> DataFrame | None:
    """Return the (graph, block) pairs that need salting with their salt count `_shares`, or None."""
    max_rows = task_rows(blocks.sparkSession)
    max_visits = _VISITS_PER_TASK_ROW * max_rows
    if ensure_row_bound(blocks)[1] * ensure_row_bound(entries)[1] <= max_visits:
        return None
    links_with_entries = lookup_join(
        blocks, entries, [*_existing_columns(by, entries), SOURCE], "left"
    )
    num_starts = count_distinct("start")
    num_salts = least(
        num_starts, ceil(num_starts * least(count("*"), lit(max_rows)) / max_visits)
    )
    salt_counts = links_with_entries.groupBy(*by, BLOCK).agg(num_salts.alias("_shares"))
    return stage_if_nonempty(salt_counts.filter("_shares > 1"))


def _search_whole_blocks(
    blocks: DataFrame,
    entries: DataFrame,
    by: list[str],
    link_columns: list[str],
    to_portals: bool = False,
) -> DataFrame:
    links = blocks.selectExpr(
        *link_columns, BLOCK, *_existing_columns([LINK_ID, IS_EXIT], blocks)
    )
    rows = lookup_join(
        links,
        entries,
        [*_existing_columns(by, entries), SOURCE],
        "left",
        salt_by=link_columns,
    )
    return _search_rows(rows, task_count(blocks), by, link_columns, to_portals)


def _search_rows(
    rows: DataFrame,
    tasks: int,
    by: list[str],
    link_columns: list[str],
    to_portals: bool,
) -> DataFrame:
    def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        return search_block(table, by, link_columns, to_portals)

    output_columns = (*link_columns, "start", "deadline", *ROUTE_METRICS)
    schema = StructType([rows.schema[name] for name in output_columns])
    return _group_by_block(rows, tasks).applyInArrow(search_group, schema.toNullable())


def _start_entries(starts: DataFrame) -> DataFrame:
    """Create the initial entry for each start at its own node."""
    initial_metrics = (
        f"{value}L AS {name}" for name, value in zip(ROUTE_METRICS, (0, 0, _NO_CLOCK))
    )
    return mark_as_view(
        starts, starts.selectExpr("*", f"{SOURCE} AS start", *initial_metrics)
    )


def _target_entries(traversed: DataFrame, by: list[str]) -> DataFrame:
    """Convert each traversed link to an entry at its target node."""
    (cost, hops, clock), (link_cost, link_hops, link_clock) = (
        ROUTE_METRICS,
        LINK_METRICS,
    )
    return traversed.filter(isnotnull(TARGET)).select(
        *by,
        "start",
        "deadline",
        col(TARGET).alias(SOURCE),
        (col(cost) + col(link_cost)).alias(cost),
        (col(hops) + col(link_hops)).alias(hops),
        greatest(clock, link_clock).alias(clock),
    )


def _select_best_entries(entries: DataFrame, by: list[str]) -> DataFrame:
    keys = [*by, "start", "deadline", SOURCE]
    best = F.min(struct(*ROUTE_METRICS)).alias("best")
    return entries.groupBy(*keys).agg(best).select(*keys, "best.*")


def _relax(links: DataFrame, entries: DataFrame, by: list[str]) -> DataFrame:
    """Find the best entry at each node by repeating join-based edge relaxation until convergence."""
    frontier, frontier_size = ensure_row_bound(entries)
    while frontier_size:
        outgoing_links = lookup_join(links, frontier, [*by, SOURCE])
        before_deadline = outgoing_links.filter(col("clock_before") < col("deadline"))
        previous = entries
        entries = stage(
            _select_best_entries(
                entries.unionByName(_target_entries(before_deadline, by)), by
            )
        )
        frontier, frontier_size = ensure_row_bound(
            entries.join(previous, entries.columns, "left_anti")
        )
    return entries


def _label_components(links: DataFrame, by: list[str], depth: int = 0) -> DataFrame:
    """Label components within each block, then merge them across blocks through their portals."""
    small_graphs, oversized_graphs = split_oversized(links, by)
    labelled = _label(assign_packed_blocks(small_graphs, by), by)
    if oversized_graphs is None:
        return labelled

    blocks = _partition_links(oversized_graphs, by)
    local_components = stage(
        _label(mark_as_view(blocks, blocks.select(*links.columns, BLOCK)), by)
    )
    portal_links = stage(
        lookup_join(
            _node_labels(local_components, by),
            _find_portals(blocks, by, "node"),
            [*by, "node"],
            "left_semi",
        )
        .select(*by, col("component").alias(SOURCE), col("node").alias(TARGET))
        .filter(col(SOURCE) != col(TARGET))
        .distinct()
    )
    if not _has_halved(blocks, portal_links):
        contracted_labels = _contract_neighbours(portal_links, by, seed=depth)
        local_components = _relabel_nodes(
            local_components, "component", contracted_labels, by
        )
        portal_links = _relabel_nodes(
            _relabel_nodes(portal_links, SOURCE, contracted_labels, by),
            TARGET,
            contracted_labels,
            by,
        )
        portal_links = portal_links.filter(col(SOURCE) != col(TARGET)).distinct()
    global_labels = _node_labels(
        _label_components(portal_links, by, depth + 1), by
    ).distinct()
    return labelled.unionByName(
        _relabel_nodes(local_components, "component", global_labels, by)
    )


def _label(blocks: DataFrame, by: list[str]) -> DataFrame:
    def label_group(links: pa.Table) -> pa.Table:
        return label_block(links.drop_columns(BLOCK), by)

    schema = blocks.drop(BLOCK).withColumn("component", col(SOURCE)).schema
    return _group_by_block(blocks, task_count(blocks)).applyInArrow(
        label_group, schema.toNullable()
    )


def _node_labels(labelled: DataFrame, by: list[str]) -> DataFrame:
    return labelled.select(
        *by, explode(array(SOURCE, TARGET)).alias("node"), "component"
    )


def _contract_neighbours(links: DataFrame, by: list[str], seed: int) -> DataFrame:
    """Randomised contraction: map each node to the lowest-hash node among it and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("node"))
        for endpoint in (SOURCE, TARGET)
    ]
    return stage(
        _node_labels(links.withColumn("component", least(*hashed_endpoints)), by)
        .groupBy(*by, "node")
        .agg(F.min("component")["node"].alias("component"))
    )


def _relabel_nodes(
    rows: DataFrame, column: str, labels: DataFrame, by: list[str]
) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, keeping unmatched nodes."""
    label_lookup = labels.select(
        *by, col("node").alias(column), col("component").alias("_label")
    )
    return (
        lookup_join(rows, mark_as_view(labels, label_lookup), [*by, column], "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _partition_links(links: DataFrame, by: list[str]) -> DataFrame:
    """Partition links into ordered blocks and flag the exit links.

    A link is an exit unless its target lies strictly inside the range of its block's sources.
    """
    blocks = assign_ordered_blocks(links, [*by, SOURCE, TARGET])
    source_ranges = blocks.groupBy(*by, BLOCK).agg(
        F.min(SOURCE).alias("_lowest"), F.max(SOURCE).alias("_highest")
    )
    is_exit = (col(TARGET) <= col("_lowest")) | (col(TARGET) >= col("_highest"))
    marked = lookup_join(blocks, source_ranges, [*by, BLOCK]).select(
        *links.columns,
        BLOCK,
        col(POSITION).alias(LINK_ID),
        coalesce(is_exit, lit(False)).alias(IS_EXIT),
    )
    return mark_as_view(blocks, marked)


def _has_halved(links: DataFrame, reduced_links: DataFrame) -> bool:
    return 2 * ensure_row_bound(reduced_links)[1] <= ensure_row_bound(links)[1]


def _group_by_block(rows: DataFrame, tasks: int) -> GroupedData:
    """Group rows by block with an explicit partition count.

    Links compress so well that Spark would otherwise coalesce them into too few partitions.
    """
    return (rows.repartition(tasks, BLOCK) if tasks > 1 else rows.coalesce(1)).groupBy(
        BLOCK
    )


def _find_portals(blocks: DataFrame, by: list[str], name: str) -> DataFrame:
    exit_links = blocks.filter(IS_EXIT)
    return exit_links.select(
        *by, col(TARGET).alias(name), lit(True).alias(IS_PORTAL)
    ).distinct()


def _with_endpoints(graph: Graph, *further: str) -> DataFrame:
    endpoint_exprs = f"{graph.source} AS {SOURCE}", f"{graph.target} AS {TARGET}"
    return graph.links.selectExpr("*", *endpoint_exprs, *further)


def _with_metrics(graph: Graph) -> DataFrame:
    metric_specs = zip(
        LINK_METRICS, (graph.cost, graph.hops, graph.clock), (0, 1, _NO_CLOCK)
    )
    metric_exprs = (
        f"nvl(bigint({column or 'NULL'}), {default}L) AS {name}"
        for name, column, default in metric_specs
    )
    return _with_endpoints(graph, *metric_exprs)


def _existing_columns(names: list[str], df: DataFrame) -> list[str]:
    return [name for name in names if name in df.columns]
