"""Detect groups that are too large for one task and split them into ordered blocks."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from backtrail.settings import parallelism, task_rows
from backtrail.sources.scratch import ensure_row_bound, stage, mark_as_view

BLOCK = "_block"
POSITION = "_position"
NUM_SPLITS = "_pieces"

# Group sizes are estimated by sampling. A group at the task row limit yields about this many rows.
_SAMPLES_PER_TASK = 200
_STORED_ROW_BYTES = 40


def is_estimated_small(df: DataFrame) -> bool:
    """Check whether a DataFrame fits in one task, using Spark's estimate from file sizes.

    This runs no job. It is reliable enough to skip a safeguard, but not to justify a broadcast.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= task_rows(df.sparkSession) * _STORED_ROW_BYTES


def is_bucketed(df: DataFrame, key: str) -> bool:
    """Check whether a DataFrame is hash-partitioned by `key`, so a join need not shuffle it."""
    partitioning = df._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    return (
        re.fullmatch(rf"hashpartitioning\({key}#\w+, \d+\)", partitioning) is not None
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the DataFrame's measured size is within the task row limit."""
    df, row_bound = ensure_row_bound(df)
    return broadcast(df) if row_bound <= task_rows(df.sparkSession) else df


def join_groups(
    df: DataFrame, groups: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-group data using null-safe equality, to match `groupBy` semantics."""
    key_aliases = {name: f"_group_{name}" for name in by}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(groups.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def find_oversized_groups(
    df: DataFrame, by: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys that exceed `max_rows` with their `NUM_SPLITS`, or None if there are none.

    Group sizes are estimates. They affect only how work is partitioned, never the result.
    """
    expected_samples = min(max_rows, _SAMPLES_PER_TASK)
    groups, num_groups = ensure_row_bound(
        df.select(*by)
        .sample(fraction=expected_samples / max_rows, seed=0)
        .groupBy(*by)
        .agg(ceil(count("*") / expected_samples).alias(NUM_SPLITS))
        .filter(col(NUM_SPLITS) > 1)
    )
    return groups if num_groups else None


def split_oversized(
    df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if all fit)."""
    df, row_bound = ensure_row_bound(df)
    max_rows = task_rows(df.sparkSession)
    if row_bound <= max_rows:
        return df, None
    if not by:
        return df.filter(lit(False)), df
    oversized_groups = find_oversized_groups(df, by, max_rows)
    if oversized_groups is None:
        return df, None
    oversized_keys = broadcast_if_small(oversized_groups)
    return (
        mark_as_view(df, join_groups(df, oversized_keys, by, "left_anti")),
        mark_as_view(df, join_groups(df, oversized_keys, by, "left_semi")),
    )


def block_count(df: DataFrame) -> int:
    """Return the target block count, leaving blocks a quarter full to allow for uneven sizes."""
    return 1 + 4 * ensure_row_bound(df)[1] // task_rows(df.sparkSession)


def task_count(df: DataFrame) -> int:
    """Return the number of tasks to distribute a DataFrame's blocks across."""
    return min(block_count(df), parallelism(df.sparkSession))


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a narrow, materialized table to one partition if its measured size fits one block.

    Aggregations and windows on it then need no shuffle. Pass only a whole materialized table: any
    pending transformations would also run in that single task.
    """
    return mark_as_view(table, table.coalesce(1)) if block_count(table) == 1 else table


def assign_packed_blocks(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a hash-based `BLOCK` that packs small groups together and never splits a group."""
    df, _ = ensure_row_bound(df)
    return mark_as_view(df, df.withColumn(BLOCK, pmod(xxhash64(*by), block_count(df))))


def assign_ordered_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort in parallel and add an increasing `POSITION` and an increasing `BLOCK` of bounded size.

    The result is staged because range partition boundaries are sampled: all downstream readers,
    and any retry, must see the same blocks.
    """
    df, _ = ensure_row_bound(df)
    # Break ties with a hash so that rows with equal sort keys can span several partitions.
    sort_keys = [*order_by, xxhash64(*df.columns)]
    return stage(
        df.repartitionByRange(task_count(df), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(POSITION, monotonically_increasing_id())
        .withColumn(BLOCK, expr(f"{POSITION} div {task_rows(df.sparkSession)}"))
    )
