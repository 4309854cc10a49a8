"""Bulk evaluation of purge calls: previews, backlogs and sequential execution.

The counter table is scanned a fixed number of times, regardless of the number of calls.
"""

from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    least,
    lit,
    unix_date,
    when,
)

from backtrail.functions.times import UNIX_SECONDS, TickScale, retention_cutoff
from backtrail.operators.purge import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_ITERATIONS,
    filter_retained_rows,
)
from backtrail.scaling.ids import ids_by_rank, cumulative_totals
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import running_max, running_row_number, running
from backtrail.settings import task_rows
from backtrail.sources.footers import row_count
from backtrail.sources.scratch import (
    ensure_row_bound,
    inherit_row_bound,
    stage,
    mark_as_view,
)

_CALL_ORDER = ("run_at", "purge_id")


class AppliedCalls(NamedTuple):
    """The outcome of each call in a sequence, and the rows retained after the last call."""

    outcomes: DataFrame
    survivors: DataFrame


def preview_calls(
    counters: DataFrame, requests: DataFrame, clock: TickScale = UNIX_SECONDS
) -> DataFrame:
    """Return each request with its cutoff, id range and `would_delete` count if run in isolation."""
    batch_size = coalesce("batch_size", lit(DEFAULT_BATCH_SIZE)).cast("long")
    iterations = coalesce("max_iterations", lit(DEFAULT_ITERATIONS))
    cutoff = retention_cutoff(col("end_datetime"), col("run_at"))
    calls = requests.withColumns(
        {
            "cutoff": cutoff,
            "cutoff_tick": clock.tick(cutoff),
            "rejected": batch_size < 0,
            "budget": greatest(batch_size, lit(0)) * greatest(iterations, lit(0)),
        }
    )
    range_rows = col("range_rows")
    return _add_id_ranges(calls, "cutoff_tick", counters, "tick").withColumn(
        "would_delete", when(range_rows < 2, 0).otherwise(least(range_rows, "budget"))
    )


def compute_daily_backlog(
    counters: DataFrame, clock: TickScale = UNIX_SECONDS
) -> DataFrame:
    """Return the id range and number of default-size batches for each end-of-day cutoff."""
    dated = counters.select(unix_date(clock.day(col("tick"))).alias("day"), "id")
    batch_count = expr(f"(range_rows - 1) div {DEFAULT_BATCH_SIZE} + 1")
    return _add_id_ranges(
        dated.select("day").dropna().distinct(), "day", dated, "day"
    ).select(
        date_from_unix_date("day").alias("sample_day"),
        "expired_rows",
        "end_id",
        "range_rows",
        when(col("range_rows") < 2, 0).otherwise(batch_count).alias("batches"),
    )


def apply_calls(
    counters: DataFrame, requests: DataFrame, clock: TickScale = UNIX_SECONDS
) -> AppliedCalls:
    """Apply the requests in chronological order, each to the rows retained by earlier ones.

    The deleted rows are always a prefix of the ids, so the cumulative delete count is the only
    state carried between calls. The ids at those ranks are then resolved in a single lookup.
    """
    steps, total_deleted = _compute_sequential_deletes(
        preview_calls(counters, requests, clock)
    )
    deleted_before = col("gone") - col("records_deleted")
    steps = steps.withColumn("rank", deleted_before + 1)
    ranks = steps.select(explode(array("rank", lit(total_deleted))).alias("rank"))
    ids = stage(ids_by_rank(counters, "id", ranks))
    has_range = ~col("rejected") & (col("range_rows") > deleted_before)
    outcomes = lookup_join(steps, ids, ["rank"], "left").select(
        "purge_id",
        "rejected",
        when(has_range, col("id")).alias("begin_id"),
        when(has_range, col("end_id")).alias("end_id"),
        "records_deleted",
        (row_count(counters) - col("gone")).alias("rows_left"),
    )
    (last_id,) = ids.filter(col("rank") == total_deleted).agg(F.max("id")).first()
    return AppliedCalls(outcomes, filter_retained_rows(counters, last_id))


def _compute_sequential_deletes(previews: DataFrame) -> tuple[DataFrame, int]:
    """Return the calls with `records_deleted` and its running total `gone`, plus the final total.

    A call with a zero `budget` or fewer than two rows in range is a no-op regardless of earlier
    calls, so the running total is just forward-filled for it.
    """
    required_cols = ["rejected", "end_id", "range_rows", "budget"]
    calls = stage(previews.select(*_CALL_ORDER, *required_cols))
    may_delete = (col("budget") > 0) & (col("range_rows") > 1)
    simulated, total_deleted = _simulate_dependent_calls(
        mark_as_view(calls, calls.filter(may_delete))
    )
    noop_calls = calls.filter(~may_delete).withColumns(
        {"records_deleted": lit(0), "gone": lit(0)}
    )
    steps = inherit_row_bound(calls, simulated.unionByName(noop_calls))
    return running(steps, [], _CALL_ORDER, gone=running_max("gone")), total_deleted


def _simulate_dependent_calls(previews: DataFrame) -> tuple[DataFrame, int]:
    """Implement `_compute_sequential_deletes` for calls whose effect depends on earlier calls.

    Each task processes a bounded chunk of calls, starting from the previous chunk's total.
    """

    def simulate_chunk(calls: pa.Table) -> pa.Table:
        calls = calls.sort_by("turn")
        totals = [total_deleted]
        for range_rows, row_limit in zip(
            calls["range_rows"].to_pylist(), calls["budget"].to_pylist()
        ):
            remaining = range_rows - totals[-1]
            totals.append(
                totals[-1] + (min(remaining, row_limit) if remaining > 1 else 0)
            )
        deleted_counts = [after - before for before, after in pairwise(totals)]
        return calls.append_column("records_deleted", [deleted_counts]).append_column(
            "gone", [totals[1:]]
        )

    chunk_size = task_rows(previews.sparkSession)
    calls, row_bound = ensure_row_bound(
        stage(running(previews, [], _CALL_ORDER, turn=running_row_number()))
    )
    schema = f"{calls.schema.toNullable().toDDL()}, records_deleted long, gone long"
    chunk_results, total_deleted = [], 0
    for start in range(1, max(row_bound, 1) + 1, chunk_size):
        chunk = calls.filter(col("turn").between(start, start + chunk_size - 1))
        chunk_results.append(
            stage(chunk.groupBy().applyInArrow(simulate_chunk, schema))
        )
        total_deleted = chunk_results[-1].agg(F.max("gone")).first()[0] or 0
    return reduce(DataFrame.union, chunk_results).drop("turn"), total_deleted


def _add_id_ranges(
    calls: DataFrame, cutoff_col: str, counters: DataFrame, time_col: str
) -> DataFrame:
    """Add `expired_rows`, `begin_id`, `end_id` and `range_rows` for each call's cutoff."""

    def compute_totals(
        key_col: str, df: DataFrame, limit_col: str, *output_cols: str
    ) -> DataFrame:
        limits = mark_as_view(df, df.select(col(limit_col).alias("limit")))
        totals, _ = ensure_row_bound(cumulative_totals(counters, key_col, "id", limits))
        return mark_as_view(totals, totals.toDF(limit_col, *output_cols))

    calls, _ = ensure_row_bound(calls)
    expired = compute_totals(
        time_col, calls, cutoff_col, "expired_rows", "first_expired_id", "end_id"
    )
    ranges = compute_totals(
        "id", expired, "end_id", "range_rows", "begin_id", "last_id"
    )
    joined = lookup_join(
        lookup_join(calls, expired, [cutoff_col]), ranges, ["end_id"], "left"
    )
    return inherit_row_bound(calls, joined.fillna(0, ["range_rows"]))
