"""Running aggregates and row numbers over groups of any size.

A plain window sorts each group in one task, so it is only used for groups measured to fit in one.
Larger groups are split into ordered blocks. Each block is scanned by its own task and then
merged with the aggregate of the preceding blocks.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from backtrail.scaling.blocks import (
    BLOCK,
    POSITION,
    broadcast_if_small,
    join_groups,
    assign_ordered_blocks,
    split_oversized,
)
from backtrail.sources.scratch import inherit_row_bound, mark_as_view

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate and the function that merges two of its partial results."""

    value: Column | str
    inclusive: bool
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    of_nothing: int | None
    within: tuple[str, ...] = ()


def running_sum(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    """Define a running sum that defaults to 0. Includes the current row if `inclusive`."""
    return RunningAggregate(value, inclusive, F.sum, operator.add, 0)


def running_max(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    """Define a running maximum that ignores nulls. Includes the current row if `inclusive`."""
    return RunningAggregate(value, inclusive, F.max, greatest, None)


def running_min(value: Column | str, inclusive: bool = True) -> RunningAggregate:
    """Define a running minimum that ignores nulls. Includes the current row if `inclusive`."""
    return RunningAggregate(value, inclusive, F.min, least, None)


def running_row_number(*within: str) -> RunningAggregate:
    """Define a 1-based row number, optionally partitioned further by the `within` columns."""
    return replace(running_sum(lit(1)), within=within)


def running(
    frame: DataFrame, by: Sequence[str], order: Order, **totals: RunningAggregate
) -> DataFrame:
    """Add a column for each running aggregate, computed per group in `order`. `by` may be empty.

    Exact duplicate rows are sorted by a single task, so pre-aggregate them first.
    """
    small_groups, oversized_groups = split_oversized(frame, by)
    result = running_in_windows(small_groups, by, order, **totals)
    if oversized_groups is None:
        return mark_as_view(small_groups, result)
    blocks = assign_ordered_blocks(oversized_groups, [*by, *order])
    return result.unionByName(
        running_in_blocks(blocks, by, [POSITION], **totals).drop(POSITION)
    )


def running_in_blocks(
    blocks: DataFrame, by: Sequence[str], order: Order, **totals: RunningAggregate
) -> DataFrame:
    """Like `running`, for rows already in bounded-size blocks whose `BLOCK` increases with `order`."""
    result = running_in_windows(blocks, [*by, BLOCK], order, **totals)
    for within in dict.fromkeys(agg.within for agg in totals.values()):
        partition_aggs = {
            name: agg for name, agg in totals.items() if agg.within == within
        }
        result = _merge_preceding_block_totals(
            result, blocks, [*by, *within], partition_aggs
        )
    return result.drop(BLOCK)


def join_max_as_of(
    probes: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    as_of_col: str,
    value_col: str,
) -> DataFrame:
    """As-of join each probe row to the maximum `value_col` in `history` at or before its `as_of_col`.

    As in a regular join, null keys never match.
    """
    history_events = history.dropna(subset=[*by, as_of_col]).select(
        *by, as_of_col, col(value_col).alias("_offer"), lit(False).alias("_is_probe")
    )
    events = history_events.unionByName(
        probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    events = inherit_row_bound([probes, history], events)
    with_running_max = running(
        events, by, [as_of_col, "_is_probe"], **{value_col: running_max("_offer")}
    )
    return inherit_row_bound(
        with_running_max,
        with_running_max.filter("_is_probe").select(*probes.columns, value_col),
    )


def running_in_windows(
    frame: DataFrame, by: Sequence[str], order: Order, **totals: RunningAggregate
) -> DataFrame:
    """Like `running`, using plain window functions for groups known to fit in one task."""

    def build_window_expr(agg: RunningAggregate) -> Column:
        window = Window.partitionBy(*by, *agg.within).orderBy(*order)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.inclusive else -1
        )
        return coalesce(
            agg.aggregate(agg.value).over(cumulative_window), lit(agg.of_nothing)
        )

    return frame.withColumns(
        {name: build_window_expr(agg) for name, agg in totals.items()}
    )


def _merge_preceding_block_totals(
    partial_results: DataFrame,
    blocks: DataFrame,
    by: Sequence[str],
    totals: Mapping[str, RunningAggregate],
) -> DataFrame:
    block_totals = blocks.groupBy(*by, col(BLOCK).alias("_turn")).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in totals.items())
    )
    preceding_aggs = {
        f"_earlier_{name}": replace(agg, value=name, inclusive=False, within=())
        for name, agg in totals.items()
    }
    preceding_totals = broadcast_if_small(
        running(block_totals, by, ["_turn"], **preceding_aggs)
    ).select(*by, col("_turn").alias(BLOCK), *preceding_aggs)
    merged_columns = {
        name: agg.merge(col(f"_earlier_{name}"), col(name))
        for name, agg in totals.items()
    }
    return (
        join_groups(partial_results, preceding_totals, [*by, BLOCK])
        .withColumns(merged_columns)
        .drop(*preceding_aggs)
    )
