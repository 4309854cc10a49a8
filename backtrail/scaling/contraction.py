"""Path contraction in the JVM: collapse each non-branching graph segment into one weighted link.

Both endpoints of every link are sorted by node and scanned in descending order. A link continues
into another if theirs are the only two endpoints at that node and no other endpoint sorts between.
The scan visits a segment's last link first, so running totals give each link the remaining cost
and hops of its segment.

A graph that is too large for one task is scanned in ordered blocks that overlap by a few rows, with
the totals carried across blocks. The result is the same as for a single-task scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, desc, explode, expr

from backtrail.scaling.block_search import LINK_METRICS, SOURCE, TARGET
from backtrail.scaling.blocks import (
    BLOCK,
    POSITION,
    assign_ordered_blocks,
    split_oversized,
)
from backtrail.scaling.joins import join_many_to_many, lookup_join
from backtrail.scaling.running import (
    running_max,
    running_row_number,
    running_in_blocks,
    running_sum,
)
from backtrail.settings import task_rows
from backtrail.sources.scratch import inherit_row_bound, stage, mark_as_view

STRETCH = "_stretch"
END = "_end"
OPENS = "_opens"
KNOTTED = "_knotted"
REMAINING_METRICS = ("_cost_left", "_hops_left")
ORIGINAL_LINK = "_stands_for"

_COST, _HOPS, _CLOCK = LINK_METRICS

# For a segment's last link: its scan position, its target node and the preceding running totals.
_SEGMENT_END_EXPR = f"""if(_leaves AND NOT _runs_on, struct(
    _place, _aim, _costs - _link.{_COST} AS _costs, _steps - _link.{_HOPS} AS _steps), NULL)"""


def mark_segments(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Annotate each link with its segment ID (`STRETCH`) and the segment's last node (`END`).

    `REMAINING_METRICS` hold the cost and hops from the link to that node. `OPENS` flags a segment's
    first link. `KNOTTED` is false only in a graph of disjoint paths, where no segments share a node.
    """
    regular_links, oversized_links = split_oversized(links, by)
    marked_links = _scan(_explode_endpoints(regular_links, by), by)
    if oversized_links is None:
        return marked_links
    return marked_links.unionByName(
        _scan_blocks(_explode_endpoints(oversized_links, by), by)
    )


def contract_segments(marked_links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Contract each given link and the rest of its segment into a single link.

    `ORIGINAL_LINK` holds the ID of the segment that the contracted link represents.
    """
    contracted_links = marked_links.selectExpr(
        *by,
        SOURCE,
        f"{END} AS {TARGET}",
        f"_cost_left AS {_COST}",
        f"_hops_left AS {_HOPS}",
        _CLOCK,
        f"{STRETCH} AS {ORIGINAL_LINK}",
    )
    return mark_as_view(marked_links, contracted_links)


def expand_segments(
    marked_links: DataFrame, routes: DataFrame, by: Sequence[str], single_start: bool
) -> DataFrame:
    """Expand each `start`'s routes to contracted links into routes to the original links."""
    segment_entries = routes.selectExpr(
        *by,
        f"{ORIGINAL_LINK} AS {STRETCH}",
        f"{SOURCE} AS _entry",
        "start",
        f"cost_before + {_COST} AS _cost_at_end",
        f"hops_before + {_HOPS} AS _hops_at_end",
        "clock_before",
    )
    if single_start:
        joined = lookup_join(
            marked_links, inherit_row_bound(routes, segment_entries), [*by, STRETCH]
        )
    else:
        joined = join_many_to_many(segment_entries, marked_links, [*by, STRETCH])
    # A route that cycles back into its own segment stops at its start node.
    reachable_links = joined.filter(
        f"{SOURCE} >= _entry AND NOT (_entry < start AND start <= {SOURCE})"
    )
    cost = expr("_cost_at_end - _cost_left")
    hops = expr("_hops_at_end - _hops_left")
    return reachable_links.withColumns({"cost_before": cost, "hops_before": hops})


def _explode_endpoints(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each link into one row per endpoint `_node`, with the link's target in `_aim`.

    Only the source row, where `_leaves` is true, carries the `_link` struct.
    """
    return links.selectExpr("*", "explode(array(true, false)) AS _leaves").selectExpr(
        *by,
        f"if(_leaves, {SOURCE}, {TARGET}) AS _node",
        "_leaves",
        f"{TARGET} AS _aim",
        f"if(_leaves, struct(* EXCEPT ({', '.join(by)}, _leaves)), NULL) AS _link",
    )


def _scan(endpoints: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each link's segment columns with a single sort of the endpoints."""
    window = f"PARTITION BY {', '.join(by)} ORDER BY _node DESC, _leaves DESC, _aim"
    running_window = f"{window} ROWS UNBOUNDED PRECEDING"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    scanned = endpoints.selectExpr(
        "*",
        *_junction_conditions(window),
        f"bigint(row_number() OVER ({window})) AS _place",
        f"sum(_link.{_COST}) OVER ({running_window}) AS _costs",
        f"sum(_link.{_HOPS}) OVER ({running_window}) AS _steps",
    ).selectExpr(
        "*",
        _opens(window),
        f"last({_SEGMENT_END_EXPR}, true) OVER ({running_window}) AS _last",
        f"count_if(_meets) OVER ({unbounded_window}) > count_if(_runs_on) OVER ({unbounded_window}) AS {KNOTTED}",
    )
    return _select_marked_links(scanned, by)


def _scan_blocks(endpoints: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the same result as `_scan` for oversized graphs, using overlapping blocks.

    Each block also includes the three preceding rows and the two following rows.
    """
    block_size = task_rows(endpoints.sparkSession)
    blocks = assign_ordered_blocks(
        endpoints, [*by, desc("_node"), desc("_leaves"), "_aim"]
    )
    running_totals = {
        "_costs": running_sum(f"_link.{_COST}"),
        "_steps": running_sum(f"_link.{_HOPS}"),
    }
    window = f"PARTITION BY {', '.join(by)}, {BLOCK} ORDER BY _place"
    overlapping_blocks = expr(
        f"sequence((_place - 2) div {block_size}, (_place + 3) div {block_size})"
    )
    scanned = stage(
        running_in_blocks(
            blocks, by, [POSITION], _place=running_row_number(), **running_totals
        )
        .withColumn(BLOCK, explode(overlapping_blocks))
        .selectExpr("*", *_junction_conditions(window))
        .selectExpr("*", _opens(window))
        .filter(f"{BLOCK} = _place div {block_size}")
    )
    has_connected_segments = (count_if("_meets") > count_if("_runs_on")).alias(KNOTTED)
    with_segment_ends = running_in_blocks(
        scanned, by, ["_place"], _last=running_max(expr(_SEGMENT_END_EXPR))
    )
    return _select_marked_links(
        lookup_join(
            with_segment_ends, scanned.groupBy(*by).agg(has_connected_segments), by
        ),
        by,
    )


def _junction_conditions(window: str) -> tuple[str, str]:
    """Build the SQL expressions for the `_runs_on` and `_meets` flags.

    `_runs_on` is true if a link continues into another in the same segment. `_meets` is true if an
    endpoint is at the same node as the previous row.
    """
    continues_expr = f"""
        lag(_node, 1) OVER ({window}) = _aim AND NOT lag(_leaves, 1) OVER ({window})
        AND lag(_node, 2) OVER ({window}) = _aim AND lag(_leaves, 2) OVER ({window})
        AND lag(_node, 3) OVER ({window}) != _aim"""
    same_node_expr = f"lag(_node, 1) OVER ({window}) = _node"
    return (
        f"ifnull(_leaves AND {continues_expr}, false) AS _runs_on",
        f"{same_node_expr} AS _meets",
    )


def _opens(window: str) -> str:
    return f"NOT lead(_runs_on, 2, false) OVER ({window}) AS {OPENS}"


def _select_marked_links(scanned: DataFrame, by: Sequence[str]) -> DataFrame:
    return scanned.filter("_leaves").selectExpr(
        *by,
        "_link.*",
        f"_last._place AS {STRETCH}",
        f"_last._aim AS {END}",
        "_costs - _last._costs AS _cost_left",
        "_steps - _last._steps AS _hops_left",
        OPENS,
        KNOTTED,
    )
