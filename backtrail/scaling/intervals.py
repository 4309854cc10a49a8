"""Interval operations that use ordered scans to avoid pairwise joins within a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import running_max, running, running_sum
from backtrail.sources.scratch import (
    ensure_row_bound,
    inherit_row_bound,
    stage,
    stage_if_nonempty,
    mark_as_view,
)

_MAX_DIRECT_JOIN_POINTS = 48
_OPENS, _POINT, _CLOSES = 0, 1, 2


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    starts_new_run: Column,
    *aggregates: Column
) -> DataFrame:
    """Merge each run of intervals into one row with its `start`, `end` and the given aggregates.

    `starts_new_run` is true for an interval that begins a run. It may use the column `reach`, the
    maximum end of the preceding intervals. Duplicate intervals are pre-aggregated, so each
    aggregate must be aliased to its input column and give the same result when applied in stages.
    """
    order = [start, end]
    deduplicated = intervals.groupBy(*by, *order).agg(
        count("*").alias("_copies"), *aggregates
    )
    previous_max_end = running_max(end, inclusive=False)
    with_max_end = running(
        inherit_row_bound(intervals, deduplicated), by, order, reach=previous_max_end
    )
    run_start = when(col("reach").isNull() | starts_new_run, col(start))
    runs = running(with_max_end, by, order, _run=running_max(run_start))
    return runs.groupBy(*by, col("_run").alias(start)).agg(
        F.max(end).alias(end), *aggregates
    )


def min_covering_value(
    points: DataFrame, intervals: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the minimum `value` of the [`low`, `high`] intervals containing each distinct `point`.

    Groups with few points are joined directly to their intervals. Larger groups are matched by rank.
    """
    points, _ = ensure_row_bound(
        inherit_row_bound(points, points.select(*by, "point").dropna().distinct())
    )
    large_groups = stage_if_nonempty(
        points.groupBy(*by).count().filter(col("count") > _MAX_DIRECT_JOIN_POINTS)
    )
    small_group_points = (
        points
        if large_groups is None
        else mark_as_view(points, lookup_join(points, large_groups, by, "left_anti"))
    )
    candidates = lookup_join(intervals, small_group_points, by).filter(
        col("point").between(col("low"), col("high"))
    )
    candidates = candidates.select(*by, "point", "value")
    if large_groups is not None:
        large_group_inputs = (
            lookup_join(df, large_groups, by, "left_semi") for df in (points, intervals)
        )
        candidates = candidates.unionByName(
            _covering_values_by_rank(*large_group_inputs, by)
        )
    return candidates.groupBy(*by, "point").agg(F.min("value").alias("value"))


def _covering_values_by_rank(
    points: DataFrame, intervals: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return a few candidate values per point, including the minimum over its covering intervals.

    One scan ranks the points, which turns each interval into a range of ranks. Each range is indexed
    under a few aligned cells of 1, 2, 4, ... ranks, and each point looks up one cell per size. The
    cost stays near linear even if every interval covers every point.
    """
    interval_events = intervals.filter(col("low") <= col("high")).withColumn(
        "side", explode(lit([_OPENS, _CLOSES]))
    )
    point_events = points.select(
        *by, col("point").alias("low"), lit(_POINT).alias("side")
    )
    events = interval_events.unionByName(point_events, allowMissingColumns=True)
    event_position = when(col("side") == _CLOSES, col("high")).otherwise(col("low"))
    points_before = running_sum((col("side") == _POINT).cast("int"), inclusive=False)
    ranked = stage(
        running(events, by, [event_position, "side"], rank=points_before)
        .groupBy(*by, "low", "high")
        .agg(
            F.min("rank").alias("rank"),
            F.max("rank").alias("beyond"),
            F.min("value").alias("value"),
        )
        .filter(col("high").isNull() | (col("rank") < col("beyond")))
    )
    max_width = ranked.agg(F.max(col("beyond") - col("rank"))).first()[0] or 1
    with_cell_sizes = ranked.withColumn(
        "size", explode(lit([2**n for n in range(max_width.bit_length())]))
    )

    first_cell = expr("(rank + size - 1) div size")
    last_cell = expr("beyond div size - 1")
    cells = (
        with_cell_sizes.filter(first_cell <= last_cell)
        .withColumn("cell", explode(array(first_cell, last_cell)))
        .groupBy(*by, "size", "cell")
        .agg(F.min("value").alias("value"))
    )
    probes = with_cell_sizes.filter(col("high").isNull()).select(
        *by, col("low").alias("point"), "size", expr("rank div size").alias("cell")
    )
    return lookup_join(probes, cells, [*by, "size", "cell"]).select(
        *by, "point", "value"
    )
