"""Upsert rows into a stored table by key, rewriting only the affected partitions."""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from backtrail.scaling.joins import lookup_join
from backtrail.settings import bucket_rows
from backtrail.sources.scratch import (
    ensure_row_bound,
    inherit_row_bound,
    register_row_count,
)
from backtrail.sources.store import Commit

_KEY = "_key"


def resize_buckets(commit: Commit, arriving: int = 0) -> None:
    """Increase the bucket count if a store's bucketed tables exceed their capacity.

    Tables are rewritten with twice the required capacity to amortize resizing. Rows are counted
    only once enough have been written that a resize may be needed. Reserving capacity for
    `arriving` rows before they are added avoids rewriting them.
    """
    bucketed_tables = commit.state.get("bucketed", {})
    rows_per_bucket = bucket_rows(commit.spark)
    capacity = commit.state.get("buckets", 1) * rows_per_bucket
    row_bound = max(
        (metadata["rows_at_most"] for metadata in bucketed_tables.values()), default=0
    )
    if row_bound + arriving <= 2 * capacity:
        return
    row_counts = {table: commit.read(table).count() for table in bucketed_tables}
    required_capacity = max(row_counts.values(), default=0) + arriving
    needs_resize = required_capacity > capacity
    if needs_resize:
        commit.state["buckets"] = 2 * math.ceil(required_capacity / rows_per_bucket)
    for table, metadata in bucketed_tables.items():
        metadata["rows_at_most"] = row_counts[table]
        if needs_resize:
            commit.put(table, commit.read(table), _bucket_id(commit, metadata["by"]))


class Upsert:
    """Reads and replaces, within a commit, the rows whose `by` key appears in `affected_df`.

    Tables are partitioned by a function of the key, by default hash buckets whose count grows
    with the data. Only partitions containing an affected key are read or written. Key comparison
    is null-safe.
    """

    def __init__(
        self,
        commit: Commit,
        affected_df: DataFrame,
        by: Sequence[str],
        part: Column | None = None,
    ):
        self._commit = commit
        self._by = list(by)
        self._is_bucketed = part is None
        self._touched, _ = ensure_row_bound(affected_df)
        self._key = struct(*by).alias(_KEY)
        self._part = _bucket_id(commit, by) if part is None else part

    def read(self, table: str) -> DataFrame:
        """Read the existing rows for the affected keys."""
        return self._stored(table, "left_semi")

    def append(self, table: str, df: DataFrame) -> int:
        """Append rows without changing existing ones, and return the number of rows written."""
        row_count = self._commit.append(table, df, self._part)
        if self._is_bucketed:
            bucketed_tables = self._commit.state.setdefault("bucketed", {})
            metadata = bucketed_tables.setdefault(
                table, {"by": self._by, "rows_at_most": 0}
            )
            metadata["rows_at_most"] += row_count
        return row_count

    def keep(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows and read them back, so downstream steps need no staged copy."""
        commit = self._commit
        start_index = len(self._commit.folders_written)
        row_count = self.append(table, df)
        paths = [
            commit.folder.child(name) for name in commit.folders_written[start_index:]
        ]
        return register_row_count(
            commit.spark.read.load(paths, "parquet", df.schema), row_count
        )

    def unknown(self, table: str, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the table. `df` must contain only affected keys."""
        if table not in self._commit:
            return df
        existing_keys_df = self.read(table).select(self._key).distinct()
        return (
            df.select("*", self._key)
            .join(existing_keys_df, _KEY, "left_anti")
            .drop(_KEY)
        )

    def insert_new(self, table: str, df: DataFrame) -> DataFrame:
        """Insert and return only the rows whose key is not already in the table."""
        df = self.unknown(table, df)
        self.append(table, df)
        return df

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the affected keys' rows with `df`, deleting affected keys absent from `df`."""
        if table in self._commit:
            df = df.unionByName(self._stored(table, "left_anti"))
            self._commit.drop_parts(table, self._parts_hit)
        self.append(table, df)

    def merge(
        self, table: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the affected keys' rows with `merge_fn` applied to their union with `df`."""
        if table in self._commit:
            df = df.unionByName(self.read(table))
        self.replace(table, merge_fn(df))

    @cached_property
    def _parts_hit(self) -> list[str]:
        partitions_df = self._touched.select(self._part.cast("string")).distinct()
        return [name for (name,) in partitions_df.collect()]

    @cached_property
    def _keys(self) -> DataFrame:
        return inherit_row_bound(
            self._touched, self._touched.select(self._key).distinct()
        )

    def _stored(self, table: str, how: str) -> DataFrame:
        stored_df = self._commit.read(table, self._parts_hit).select("*", self._key)
        return lookup_join(stored_df, self._keys, [_KEY], how).drop(_KEY)


def _bucket_id(commit: Commit, by: Sequence[str]) -> Column:
    return pmod(xxhash64(*by), lit(commit.state.get("buckets", 1)))
