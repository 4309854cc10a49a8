"""Equi-joins on skewed keys.

AQE skew handling is not enough here: it skips joins that share a shuffle with an aggregation or a
window, and it detects skew from a join's input size rather than its output size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from backtrail.scaling.blocks import (
    NUM_SPLITS,
    broadcast_if_small,
    join_groups,
    is_estimated_small,
    find_oversized_groups,
)
from backtrail.settings import parallelism, task_rows
from backtrail.sources.scratch import ensure_row_bound, get_row_bound

# Writing a joined row is cheap, so a task may output this multiple of the task row limit.
_OUTPUT_ROWS_PER_TASK_ROW = 20


@dataclass(frozen=True)
class HotIds:
    """The few values of an integer key that are too frequent for one task.

    Their salts are plain column expressions, so they also work in range joins and subqueries.
    """

    ids: Sequence[int] = ()
    salts: int = 1

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "HotIds":
        """Detect hot ids by sampling `rows`. Small DataFrames are skipped.

        Keeps at most one id per task; any other id has fewer rows than the per-task average.
        """
        max_rows = task_rows(rows.sparkSession)
        num_tasks = parallelism(rows.sparkSession)
        if (
            is_estimated_small(rows)
            or (hot_keys := find_oversized_groups(rows, [key], max_rows)) is None
        ):
            return cls()
        return cls(
            [row[key] for row in hot_keys.orderBy(desc(NUM_SPLITS)).take(num_tasks)],
            num_tasks,
        )

    def one_salt(self, key: Column, row_id: Column) -> Column:
        """Return the salt for a row on the skewed side of the join."""
        return when(key.isin(self.ids), pmod(F.hash(row_id), self.salts)).otherwise(0)

    def every_salt(self, key: Column) -> Column:
        """Explode a row on the non-skewed side into one row per salt of its key."""
        max_salt = when(key.isin(self.ids), self.salts - 1).otherwise(0)
        return explode(sequence(lit(0), max_salt))


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, spreading hot keys across tasks.

    The lookup table is broadcast if its measured size is small. Otherwise the hot keys of `rows` are
    salted and only their matching lookup rows are replicated. The salt is a hash of `salt_by` (all
    columns by default), so it is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep unmatched rows of its table: {how}")
    on = list(on)
    max_rows = task_rows(rows.sparkSession)
    is_small = (
        known_bound := get_row_bound(lookup_table)
    ) is not None and known_bound <= max_rows
    if how in ("left_semi", "left_anti") and not is_small:
        lookup_table = lookup_table.select(*on).distinct()
    lookup_table, row_bound = ensure_row_bound(lookup_table)
    if row_bound <= max_rows:
        return rows.join(broadcast(lookup_table), on, how)
    return salted_join(rows, lookup_table, on, how, salt_by)


def salted_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Like `lookup_join` without the broadcast, for a table that is large or may have large rows."""
    on = list(on)
    hot_keys = find_oversized_groups(rows, on, task_rows(rows.sparkSession))
    if hot_keys is None:
        return rows.join(lookup_table, on, how)
    salted, replicated = _salt(
        rows, lookup_table, hot_keys, on, salt_by or rows.columns, "_salt"
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames where a key can be frequent on both sides, inflating the output.

    Salting splits the output for each such key into tiles of bounded size.
    """
    spark, on = left.sparkSession, list(on)
    (right, right_row_bound), left_row_bound = ensure_row_bound(right), get_row_bound(
        left
    )
    if right_row_bound <= task_rows(spark):
        num_cores = spark.sparkContext.defaultParallelism
        if left_row_bound is None or left_row_bound < num_cores * task_rows(spark):
            left = left.repartition(num_cores)
        return left.join(broadcast(right), on)
    left, _ = ensure_row_bound(left)
    max_rows_per_side = math.isqrt(_OUTPUT_ROWS_PER_TASK_ROW * task_rows(spark))
    left_hot_keys, right_hot_keys = (
        find_oversized_groups(side, on, max_rows_per_side) for side in (left, right)
    )
    salt_cols = []
    if left_hot_keys is not None:
        salt_cols.append("_left_salt")
        left, right = _salt(left, right, left_hot_keys, on, left.columns, salt_cols[-1])
    if right_hot_keys is not None:
        salt_cols.append("_right_salt")
        right, left = _salt(
            right, left, right_hot_keys, on, right.columns, salt_cols[-1]
        )
    return left.hint("merge").join(right, [*on, *salt_cols]).drop(*salt_cols)


def _salt(
    rows: DataFrame,
    other_side: DataFrame,
    hot_keys: DataFrame,
    on: list[str],
    salt_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in `rows` and replicate the matching rows of `other_side` once per salt."""
    hot_keys = broadcast_if_small(hot_keys)
    num_salts = coalesce(NUM_SPLITS, lit(1))
    row_salt = pmod(xxhash64(*salt_by), num_salts)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        join_groups(rows, hot_keys, on, "left").select(
            *rows.columns, row_salt.alias(salt_col)
        ),
        other_side.join(hot_keys, on, "left").select(
            *other_side.columns, exploded_salts.alias(salt_col)
        ),
    )
