"""Read and safely overwrite tables in Spark's session catalog.

Spark overwrites a table by deleting its files first, and cannot read it during the write. This
module writes to a new directory and then updates the table location. No file is ever deleted.
"""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from backtrail.sources.scratch import shared_folder

# Prefix that marks a job's `data_dir` as a catalog namespace rather than a directory.
NAMESPACE = "tables:"

_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}")
_REWRITABLE_FORMATS = ("parquet", "orc")


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing from a directory or namespace."""


class TableLayout(NamedTuple):
    """A table's file format, partitioning, bucketing and sort order."""

    provider: str = "parquet"
    partition_columns: Sequence[str] = ()
    bucket_columns: Sequence[str] = ()
    sort_columns: Sequence[str] = ()
    num_buckets: int = 0


def is_namespace(data_dir: str) -> bool:
    """Return whether `data_dir` refers to a catalog namespace."""
    return str(data_dir).startswith(NAMESPACE)


def quoted(name: str) -> str:
    """Validate and quote an optionally qualified table or namespace name for use in SQL."""
    if not _NAME_PATTERN.fullmatch(unquoted_name := name.replace("`", "")):
        raise ValueError(f"not the name of a table or namespace: {name}")
    return ".".join(f"`{part}`" for part in unquoted_name.split("."))


def qualify_table_name(spark: SparkSession, name: str) -> str:
    """Return a table's canonical, fully qualified name. Only its namespace must already exist."""
    namespace, _, table = quoted(name).rpartition(".")
    if namespace and not spark.catalog.databaseExists(namespace):
        raise MissingTableError(f"there is no namespace for the table {name}")
    database = spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase())
    return quoted(f"{database.catalog}.{database.name}.{table}").lower()


def create_namespace(spark: SparkSession, name: str | None = None) -> str:
    """Create a namespace if missing. Without a name, generate one in the shared directory."""
    location = ""
    if name is None:
        name = f"backtrail_{uuid.uuid4().hex}"
        location = f"LOCATION {_sql_string_literal(f'{shared_folder(spark)}/{name}')}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(name)} {location}")
    return name


def read_named_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view from the catalog."""
    if not spark.catalog.tableExists(quoted(name)):
        raise MissingTableError(f"there is no table {name}")
    return spark.table(quoted(name))


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return a table's storage location, or None for a view."""
    if not spark.catalog.tableExists(quoted(name)):
        raise MissingTableError(f"there is no table {name}")
    return _read_table_metadata(spark, name).get("location")


def get_table_layout(spark: SparkSession, name: str) -> TableLayout:
    """Return a table's layout, or the default for a missing table. Requires Parquet or ORC."""
    return _parse_layout(_describe_table(spark, name) or {})


def replace_tables(tables: Mapping[str, tuple[DataFrame, TableLayout]]) -> None:
    """Overwrite each table with a DataFrame, which may read from the tables being replaced.

    All data is written before any target changes. If the schema and layout are unchanged, the
    location is updated, in one step or per partition. Otherwise the table is swapped by renaming;
    a managed table's old files are retained as the table `<name>_before_<token>`.
    """
    token, staged_tables = uuid.uuid4().hex[:12], []
    for raw_name, (df, layout) in tables.items():
        spark = df.sparkSession
        name = qualify_table_name(spark, raw_name)
        namespace, _, table = name.rpartition(".")
        path = f"{spark.catalog.getDatabase(namespace).locationUri}/{table.strip('`')}_{token}"
        _write_table(df, quoted(f"{name}_{token}"), layout, path)
        staged_tables.append((spark, name, path))
    for spark, name, path in staged_tables:
        _promote_staging_table(spark, name, token, path)


def _write_table(df: DataFrame, name: str, layout: TableLayout, path: str) -> None:
    writer = df.write.format(layout.provider).option("path", path)
    if layout.partition_columns:
        writer = writer.partitionBy(*layout.partition_columns)
    if layout.bucket_columns:
        writer = writer.bucketBy(layout.num_buckets, *layout.bucket_columns)
    if layout.sort_columns:
        writer = writer.sortBy(*layout.sort_columns)
    writer.saveAsTable(name)


def _promote_staging_table(
    spark: SparkSession, name: str, token: str, path: str
) -> None:
    """Replace a table with its staging table. Dropping an external table keeps its files."""

    def rename_table(table: str, new_name: str) -> None:
        spark.sql(f"ALTER TABLE {table} RENAME TO {new_name.rpartition('.')[2]}")

    staging_table = quoted(f"{name}_{token}")
    backup_table = quoted(f"{name}_before_{token}")
    old = _describe_table(spark, name)
    new = _describe_table(spark, staging_table)
    if old is None:
        rename_table(staging_table, name)
    elif _parse_columns(old) == _parse_columns(new) and _parse_layout(
        old
    ) == _parse_layout(new):
        if _parse_layout(old).partition_columns:
            _set_partition_locations(spark, name, staging_table, path)
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_string_literal(path)}")
        spark.sql(f"DROP TABLE {staging_table}")
    else:
        rename_table(name, backup_table)
        rename_table(staging_table, name)
        if old["type"] == "EXTERNAL":
            spark.sql(f"DROP TABLE {backup_table}")


def _set_partition_locations(
    spark: SparkSession, name: str, staging_table: str, path: str
) -> None:
    """Point partitions at `path`. Obsolete ones are dropped only once they reference no files."""
    listings = (
        spark.sql(f"SHOW PARTITIONS {table}").collect()
        for table in (name, staging_table)
    )
    old, new = ({partition for (partition,) in listing} for listing in listings)
    for partition in sorted(old | new):
        pairs = (
            map(unquote, segment.split("=", 1)) for segment in partition.split("/")
        )
        spec = ", ".join(
            f"`{column}` = {_sql_string_literal(value)}" for column, value in pairs
        )
        clause = (
            f"PARTITION ({spec}) SET" if partition in old else f"ADD PARTITION ({spec})"
        )
        spark.sql(
            f"ALTER TABLE {name} {clause} LOCATION {_sql_string_literal(f'{path}/{partition}')}"
        )
        if partition not in new:
            spark.sql(f"ALTER TABLE {name} DROP PARTITION ({spec})")


def _read_table_metadata(spark: SparkSession, name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quoted(name)} AS JSON").collect()[0][0]
    )


def _describe_table(spark: SparkSession, name: str) -> dict | None:
    if not spark.catalog.tableExists(quoted(name)):
        return None
    metadata = _read_table_metadata(spark, name)
    if metadata.get("provider", "").lower() not in _REWRITABLE_FORMATS:
        raise ValueError(
            f"{name} is not a Parquet or ORC table, so it cannot be given new rows"
        )
    return metadata


def _parse_columns(metadata: dict) -> list[tuple]:
    return [(column["name"], column["type"]) for column in metadata["columns"]]


def _parse_layout(metadata: dict) -> TableLayout:
    columns = (tuple(metadata.get(field, ())) for field in TableLayout._fields[1:-1])
    provider = metadata.get("provider", "parquet")
    num_buckets = metadata.get("num_buckets", 0)
    return TableLayout(provider.lower(), *columns, int(num_buckets))


def _sql_string_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
