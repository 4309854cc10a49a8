"""Stage intermediate tables in the cluster's shared checkpoint directory.

Staging truncates a result's lineage and protects it from executor loss. Parquet also gives
downstream steps column pruning and accurate sizes, and the write counts rows at no extra cost.
The helpers in `backtrail.scaling` choose their strategy from those counts. A staged table is
removed when its `scratch_scope` exits, or at process exit if it has no scope.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from backtrail.settings import task_rows
from backtrail.sources.counted import (
    await_observed_metrics,
    write_with_condition_counts,
)
from backtrail.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_Tables = list[tuple[Folder, str]]

_row_bounds: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_ranges: WeakKeyDictionary[DataFrame, dict[str, tuple[Any, Any]]] = WeakKeyDictionary()
_locations: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = WeakKeyDictionary()
_unscoped_tables: _Tables = []
_staged_tables: ContextVar[_Tables] = ContextVar("staged", default=_unscoped_tables)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only a local session may leave it unset. It then uses a temporary directory removed at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _local_folder()


def stage(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly materialize a DataFrame and read it back, optionally in another session."""
    return stage_with_subsets(frame, spark=spark)[0]


def stage_with_subsets(
    frame: DataFrame, *conditions: Column, spark: SparkSession | None = None
) -> list[DataFrame]:
    """Return the staged DataFrame and one subset per condition, recording exact row counts."""
    spark = spark or frame.sparkSession
    folder = Folder(spark, shared_folder(spark))
    name = f"backtrail-stage-{uuid.uuid4().hex}"
    _staged_tables.get().append((folder, name))
    counts = write_with_condition_counts(frame, folder.child(name), conditions)
    staged_df = spark.read.schema(frame.schema).parquet(folder.child(name))
    dfs, _locations[staged_df] = [staged_df, *map(staged_df.where, conditions)], (
        folder,
        name,
    )
    _row_bounds.update(zip(dfs, counts))
    return dfs


def stage_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute` and remove any intermediate tables it staged."""
    outer_tables = _staged_tables.get()
    with scratch_scope():
        result_df = stage(compute())
        outer_tables.append(_staged_tables.get().pop())
    return result_df


def drop_staged(frame: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `stage`. No-op for other DataFrames."""
    if frame in _locations:
        _remove_tables([_locations.pop(frame)])


def stage_if_nonempty(frame: DataFrame) -> DataFrame | None:
    """Stage a DataFrame that is usually empty. If it is empty, skip the write and return None."""
    return stage(frame) if frame.count() else None


def get_row_bound(frame: DataFrame) -> int | None:
    """Return an upper bound on a DataFrame's row count, or None if unknown."""
    return _row_bounds.get(frame)


def ensure_row_bound(frame: DataFrame) -> tuple[DataFrame, int]:
    """Return the DataFrame and an upper bound on its row count, staging it if none is known."""
    if frame not in _row_bounds:
        frame = stage(frame)
    return frame, _row_bounds[frame]


def ensure_row_bound_with_range(frame: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Like `ensure_row_bound`, but also record a column's `value_range` if staging is needed."""
    if frame in _row_bounds:
        return ensure_row_bound(frame)
    observation = Observation()
    observed_df = frame.observe(
        observation, F.min(column).alias("lowest"), F.max(column).alias("highest")
    )
    staged_df, row_bound = ensure_row_bound(observed_df)
    if metrics := await_observed_metrics(observation):
        _ranges[staged_df] = {column: (metrics["lowest"], metrics["highest"])}
    return staged_df, row_bound


def value_range(frame: DataFrame, column: str) -> tuple[Any, Any]:
    """Return a column's (min, max), scanning the DataFrame only if the range is not cached."""
    return (
        _ranges.get(frame, {}).get(column)
        or frame.agg(F.min(column), F.max(column)).first()
    )


def register_row_count(frame: DataFrame, row_count: int) -> DataFrame:
    """Record the row count of a materialized DataFrame to avoid restaging it. Returns `frame`."""
    _row_bounds[frame] = row_count
    return frame


def inherit_row_bound(
    source: DataFrame | list[DataFrame], derived_df: DataFrame
) -> DataFrame:
    """Return `derived_df`, which must have no more rows than its sources combined.

    If their total bound is known and fits in one task, record it so `ensure_row_bound` skips staging.
    """
    bounds = [
        get_row_bound(frame)
        for frame in (source if isinstance(source, list) else [source])
    ]
    if None not in bounds and sum(bounds) <= task_rows(derived_df.sparkSession):
        _row_bounds[derived_df] = sum(bounds)
    return derived_df


def mark_as_view(source_df: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Propagate the row bound to `derived_df`, a filter or projection not worth staging."""
    if source_df in _row_bounds:
        _row_bounds[derived_df] = _row_bounds[source_df]
    return derived_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove tables staged within this scope on exit. Consume or publish results before then."""
    tables: _Tables = []
    token = _staged_tables.set(tables)
    try:
        yield
    finally:
        _staged_tables.reset(token)
        _remove_tables(tables)


@cache
def _local_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(prefix="backtrail-")
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def _remove_tables(tables: _Tables) -> None:
    for folder, name in tables:
        folder.remove(name)


atexit.register(_remove_tables, _unscoped_tables)
