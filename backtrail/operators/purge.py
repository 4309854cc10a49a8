"""Batch-limited retention purge for a time series table with a unique integer id.

A purge converts its cutoff to an id range and deletes in ascending id order. Ids are only roughly
ordered by time, so the range can include unexpired rows, which are deleted too. In exchange, the
deleted rows are always a prefix of the ids: a single id marks the boundary, and both the deleted
and the retained rows are selected by simple predicates that push down to the Parquet scan.
"""

import sys
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import IntegralType

from backtrail.functions.times import UNIX_SECONDS, TickScale, retention_cutoff_literal
from backtrail.scaling.ids import assign_id_blocks, ids_at_ranks
from backtrail.scaling.running import running_row_number, running_in_blocks
from backtrail.sources.footers import get_column_min
from backtrail.sources.tables import scan_counters

DEFAULT_BATCH_SIZE = 1_000
DEFAULT_ITERATIONS = 1
UNTIL_EMPTY = sys.maxsize


@dataclass(frozen=True)
class TableLayout:
    """A table's id and time column names, and the tick scale used for integer times."""

    id_col: str = "id"
    time_col: str = "tick"
    clock: TickScale = UNIX_SECONDS


COUNTERS_LAYOUT = TableLayout()


class IdRange(NamedTuple):
    """The table's lowest id and its highest expired id; both None if nothing has expired."""

    begin_id: int | None
    end_id: int | None

    @property
    def is_purgeable(self) -> bool:
        """Whether the range has more than one row. Single-row ranges are not purged."""
        return self.end_id is not None and self.begin_id < self.end_id


class PurgeResult(NamedTuple):
    """The deleted rows, retained rows, single-row `records_deleted` summary and id range."""

    deleted: DataFrame
    survivors: DataFrame
    summary: DataFrame
    bounds: IdRange


def purge(
    counters: DataFrame,
    end: datetime | None = None,
    max_iterations: int = DEFAULT_ITERATIONS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    now: datetime | None = None,
    layout: TableLayout = COUNTERS_LAYOUT,
) -> PurgeResult:
    """Delete up to `max_iterations` batches from the id range ending at the retention cutoff."""
    row_limit = compute_row_limit(max_iterations, batch_size)
    counters = scan_counters(counters, layout.id_col, layout.time_col)
    bounds = find_id_range(counters, end, now or datetime.now(), layout)
    last_id = find_last_deleted_id(counters, bounds, row_limit, layout)
    deleted = counters.filter(_is_id_at_most(last_id, layout))
    return PurgeResult(
        deleted,
        filter_retained_rows(counters, last_id, layout),
        count_deleted_rows(deleted),
        bounds,
    )


def compute_row_limit(max_iterations: int, batch_size: int) -> int:
    """Return the maximum number of rows a call may delete. Raise if `batch_size` is negative."""
    if batch_size < 0:
        raise ValueError(f"the batch size must not be negative: {batch_size}")
    return max(max_iterations, 0) * batch_size


def has_tick_timestamps(counters: DataFrame, layout: TableLayout) -> bool:
    """Return whether the time column holds integer ticks rather than timestamps."""
    return isinstance(counters.schema[layout.time_col].dataType, IntegralType)


def is_expired(
    counters: DataFrame, cutoff: Column, layout: TableLayout = COUNTERS_LAYOUT
) -> Column:
    """Return a predicate for rows at or before the `cutoff` timestamp; null if the time is null."""
    if has_tick_timestamps(counters, layout):
        cutoff = layout.clock.tick(cutoff)
    return col(layout.time_col) <= cutoff


def filter_expired(
    counters: DataFrame, cutoff: Column, layout: TableLayout = COUNTERS_LAYOUT
) -> DataFrame:
    """Return the rows at or before the `cutoff` timestamp."""
    return counters.filter(is_expired(counters, cutoff, layout))


def find_id_range(
    counters: DataFrame,
    end: datetime | None,
    now: datetime,
    layout: TableLayout = COUNTERS_LAYOUT,
) -> IdRange:
    """Return the id range to purge, after applying the retention guard to the requested `end`.

    Neither bound needs a full table scan: the cutoff predicate is pushed down, and the lowest id
    comes from the Parquet footers, falling back to the rows up to the first expired id.
    """
    expired = filter_expired(counters, retention_cutoff_literal(now, end), layout)
    first_expired_id, end_id = expired.agg(
        F.min(layout.id_col), F.max(layout.id_col)
    ).first()
    if end_id is None:
        return IdRange(None, None)
    return IdRange(get_column_min(counters, layout.id_col, first_expired_id), end_id)


def filter_id_range(
    counters: DataFrame, bounds: IdRange, layout: TableLayout = COUNTERS_LAYOUT
) -> DataFrame:
    """Return all rows in the purgeable id range, regardless of their time."""
    return counters.filter(
        _is_id_at_most(bounds.end_id if bounds.is_purgeable else None, layout)
    )


def find_last_deleted_id(
    counters: DataFrame,
    bounds: IdRange,
    row_limit: int,
    layout: TableLayout = COUNTERS_LAYOUT,
) -> int | None:
    """Return the highest id deleted within `row_limit` rows, or None if nothing is deleted."""
    if row_limit == 0 or not bounds.is_purgeable:
        return None
    if row_limit > bounds.end_id - bounds.begin_id or row_limit >= UNTIL_EMPTY:
        return bounds.end_id
    range_df = filter_id_range(counters, bounds, layout)
    return ids_at_ranks(range_df, layout.id_col, [row_limit]).get(
        row_limit, bounds.end_id
    )


def assign_purge_batches(
    range_df: DataFrame,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_iterations: int = UNTIL_EMPTY,
    layout: TableLayout = COUNTERS_LAYOUT,
) -> DataFrame:
    """Return the rows a call deletes, each with its 1-based `batch_no`."""
    if compute_row_limit(max_iterations, batch_size) == 0:
        return range_df.filter(lit(False)).withColumn(
            "batch_no", lit(None).cast("long")
        )
    blocks = assign_id_blocks(range_df, layout.id_col)
    return (
        running_in_blocks(blocks, [], [layout.id_col], batch_no=running_row_number())
        .withColumn("batch_no", expr(f"(batch_no - 1) div {batch_size} + 1"))
        .filter(col("batch_no") <= max_iterations)
    )


def filter_retained_rows(
    counters: DataFrame, last_id: int | None, layout: TableLayout = COUNTERS_LAYOUT
) -> DataFrame:
    """Return the rows with an id above `last_id`, or all rows if it is None."""
    return counters.filter(~_is_id_at_most(last_id, layout))


def count_deleted_rows(deleted: DataFrame) -> DataFrame:
    """Return a single row with the `records_deleted` count, which is 0 for empty input."""
    return deleted.agg(count("*").alias("records_deleted"))


def _is_id_at_most(last_id: int | None, layout: TableLayout) -> Column:
    return lit(False) if last_id is None else col(layout.id_col) <= last_id
