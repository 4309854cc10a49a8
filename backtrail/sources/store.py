"""An output directory whose Parquet tables and job state are updated through atomic commits.

Parquet cannot be updated in place, and a failed overwrite loses the table. Data is therefore
written to new directories first, and a JSON manifest under `_commits` then lists the directories
of each table. Readers see only the latest commit: partial writes are never visible, and tables
committed together become visible together. A store supports one writer at a time.
"""

import copy
import json
import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from backtrail.sources.counted import write_with_row_count
from backtrail.sources.folders import Folder
from backtrail.sources.named import is_namespace
from backtrail.sources.scratch import register_row_count, scratch_scope, shared_folder

log = logging.getLogger(__name__)

_COMMITS_DIR = "_commits"
_PARTITION_COLUMN = "part"


class Snapshot:
    """A store's tables and state as of one commit.

    A table can be partitioned by an expression that yields short, plain strings, such as a date.
    Partitions can be read, replaced and dropped independently.
    """

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict[str, Any]):
        self.spark = spark
        self.folder = folder
        self.manifest = manifest

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self.manifest["version"]

    @property
    def state(self) -> dict[str, Any]:
        """Lightweight job state committed with the tables, such as counts and progress markers."""
        return self.manifest["state"]

    @property
    def _tables(self) -> dict[str, dict]:
        return self.manifest["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def parts(self, table: str) -> list[str]:
        """Return a table's sorted partition values."""
        return sorted(self._tables[table]["parts"])

    def paths(self, table: str, parts: Iterable[str] | None = None) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        partition_dirs = self._tables[table]["parts"]
        selected = partition_dirs if parts is None else parts
        return [
            self.folder.child(name)
            for part in selected
            for name in partition_dirs.get(part, [])
        ]

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if table not in self:
            raise LookupError(f"{self.folder.path} has no committed table {table}")
        entry = self._tables[table]
        return self.spark.read.load(
            self.paths(table, parts), entry["format"], entry["schema"]
        )


class Commit(Snapshot):
    """A pending commit that builds the store's next snapshot."""

    def __init__(self, previous: Snapshot):
        super().__init__(
            previous.spark, previous.folder, copy.deepcopy(previous.manifest)
        )
        self.manifest["version"] += 1
        self.folders_written: list[str] = []

    def put(self, table: str, rows: DataFrame, part: Column | None = None) -> int:
        """Overwrite a table and return the number of rows written."""
        self._tables.pop(table, None)
        return self.append(table, rows, part)

    def keep(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back, so downstream steps need no staged copy."""
        row_count = self.put(table, rows)
        return register_row_count(self.read(table), row_count)

    def put_text(self, name: str, lines_df: DataFrame) -> None:
        """Overwrite a text output. Reading its files in name order preserves the row order."""
        folder = self._new_folder(name)
        lines_df.write.text(self.folder.child(folder))
        self._tables[name] = {"format": "text", "schema": "value string", "parts": {}}
        self._register(name, "", folder)

    def append(self, table: str, rows: DataFrame, part: Column | None = None) -> int:
        """Append to a table, creating it if needed, and return the number of rows written."""
        if table not in self:
            schema = rows.schema.toNullable().toDDL()
            self._tables[table] = {"format": "parquet", "schema": schema, "parts": {}}
        folder = self._new_folder(table)
        if part is None:
            row_count = write_with_row_count(rows, self.folder.child(folder))
            self._register(table, "", folder)
            return row_count
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, part.cast("string")).hint(
            "rebalance", _PARTITION_COLUMN
        )
        row_count = write_with_row_count(
            partitioned_df, self.folder.child(folder), _PARTITION_COLUMN
        )
        for name in self.folder.names(folder):
            if name.startswith(f"{_PARTITION_COLUMN}="):
                self._register(
                    table,
                    name.removeprefix(f"{_PARTITION_COLUMN}="),
                    f"{folder}/{name}",
                )
        return row_count

    def drop_parts(self, table: str, parts: Iterable[str]) -> None:
        """Drop partitions from a table's manifest entry without reading them."""
        for part in parts:
            self._tables[table]["parts"].pop(part, None)

    def drop_newest(self, table: str, part: str, num_folders: int) -> None:
        """Drop a partition's most recently added directories from the manifest."""
        del self._tables[table]["parts"][part][-num_folders:]

    def _new_folder(self, table: str) -> str:
        return f"{table}/v{self.version}-{uuid.uuid4().hex[:12]}"

    def _register(self, table: str, part: str, folder: str) -> None:
        self._tables[table]["parts"].setdefault(part, []).append(folder)
        self.folders_written.append(folder)


class Store(Snapshot):
    """The latest snapshot of an output directory, with support for committing new versions."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        manifest = {"version": 0, "state": {}, "tables": {}}
        if commits := [
            name for name in folder.names(_COMMITS_DIR) if name.endswith(".json")
        ]:
            manifest = json.loads(folder.read_text(f"{_COMMITS_DIR}/{commits[-1]}"))
        super().__init__(spark, folder, manifest)
        self._own_folders: dict[str, int] = {}

    @contextmanager
    def commit(self, **state: Any) -> Iterator[Commit]:
        """Yield a commit whose writes and state are published atomically if the block succeeds."""
        commit = Commit(self)
        commit.state.update(state)
        yield commit
        manifest_path = f"{_COMMITS_DIR}/{commit.version:012d}.json"
        self.folder.create_text(manifest_path, json.dumps(commit.manifest))
        self.manifest = commit.manifest
        log.info(
            "committed version %d of %s: %s", self.version, self.folder.path, self.state
        )

        parts = (
            names
            for entry in self._tables.values()
            for names in entry["parts"].values()
        )
        active_dirs = {name for names in parts for name in names}
        owned_dirs = active_dirs & self._own_folders.keys()
        self._own_folders.update(
            dict.fromkeys([*owned_dirs, *commit.folders_written], self.version)
        )

    def publish(self, table: str, rows: DataFrame, **state: Any) -> DataFrame:
        """Commit a single table and read it back."""
        with self.commit(**state) as commit:
            commit.put(table, rows)
        return self.read(table)

    def reopened(self) -> "Store":
        """Return a freshly loaded store with no in-memory state, as after a job restart."""
        return Store(self.spark, self.folder.path)

    def remove_superseded(self, retained_commits: int = 0) -> None:
        """Delete directories written by this instance that the latest commit no longer references.

        Data from the previous `retained_commits` commits is kept for readers still using it.
        """
        for name, last_used_version in list(self._own_folders.items()):
            if last_used_version < self.version - retained_commits:
                self.folder.remove(name)
                del self._own_folders[name]
                write_dir = name.partition(f"/{_PARTITION_COLUMN}=")[0]
                if not any(
                    entry.startswith(_PARTITION_COLUMN)
                    for entry in self.folder.names(write_dir)
                ):
                    self.folder.remove(write_dir)


@contextmanager
def job_output(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Iterator[Store]:
    """Yield a job's output store and remove the job's staged tables on exit.

    Raises ValueError if the output directory is inside the input directory.
    """
    if out_dir is None:
        out_dir = f"{shared_folder(spark)}/backtrail-output-{uuid.uuid4().hex}"
    elif not is_namespace(data_dir) and Folder(spark, data_dir).contains(
        Folder(spark, out_dir)
    ):
        raise ValueError(f"the target {out_dir} lies inside the input {data_dir}")
    with scratch_scope():
        yield Store(spark, out_dir)
