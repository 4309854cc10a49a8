"""Read input tables and conform them to their declared schemas."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from backtrail.settings import task_rows
from backtrail.sources.folders import Folder
from backtrail.sources.footers import inherit_parquet_paths, register_parquet_paths
from backtrail.sources.named import (
    NAMESPACE,
    MissingTableError,
    is_namespace,
    quoted,
    read_named_table,
)
from backtrail.sources.schemas import (
    EXPORT_COLUMN_NAMES,
    LSN_TYPE,
    TABLE_SCHEMAS,
    schema_ddl,
)
from backtrail.sources.store import Store

# Reader options by file format. The data contains paths with backslashes, so CSV must not use
# backslash as its escape character.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {"header": True, "escape": '"', "mode": "FAILFAST"},
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or stores it in a lossy type."""


def conform_to_schema(df: DataFrame, table: str, *extra_cols: str) -> DataFrame:
    """Select and cast a table's declared columns, passing `extra_cols` through unchanged."""
    expected_types = TABLE_SCHEMAS[table]
    input_cols = {name.lower() for name in df.columns}
    if df.dtypes == list(expected_types.items()):
        return df
    for name in (expected_types.keys() & EXPORT_COLUMN_NAMES.keys()) - input_cols:
        df = df.withColumnRenamed(EXPORT_COLUMN_NAMES[name], name)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    if missing_cols := [name for name in expected_types if name not in actual_types]:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing_cols)}")
    for name, dtype in expected_types.items():
        if dtype == LSN_TYPE and isinstance(actual_types[name], FloatType | DoubleType):
            raise SchemaError(
                f"{table}.{name} is floating point and cannot hold 25 digits"
            )
    return df.select(
        *(
            (
                name
                if actual_types[name].simpleString() == dtype
                else df[name].cast(dtype).alias(name)
            )
            for name, dtype in expected_types.items()
        ),
        *extra_cols,
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from `data_dir` and conform it to its declared schema."""
    source_df = read_any_table(spark, data_dir, table)
    return inherit_parquet_paths(source_df, conform_to_schema(source_df, table))


def read_any_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from `data_dir` without enforcing a schema.

    Looks for a file or directory named `<table>.parquet`, `.orc` or `.csv`. `data_dir` may also be
    the output of an upstream job that published the table, or `tables:<namespace>` for the catalog.
    """
    if is_namespace(data_dir):
        return read_named_table(spark, namespace_table_name(data_dir, table))
    folder = Folder(spark, data_dir)
    for file_format, options in FORMAT_OPTIONS.items():
        if folder.exists(name := f"{table}.{file_format}"):
            df = spark.read.load(folder.child(name), file_format, **options)
            return (
                register_parquet_paths(df, [folder.child(name)])
                if file_format == "parquet"
                else df
            )
    if table in (store := Store(spark, data_dir)):
        return register_parquet_paths(store.read(table), store.paths(table))
    raise MissingTableError(f"{data_dir} holds no table {table}")


def namespace_table_name(data_dir: str, table: str) -> str:
    """Qualify a table name with the namespace from `tables:<namespace>`."""
    return f"{data_dir.removeprefix(NAMESPACE)}.{table}"


def read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream existing and new Parquet files from `<table>` or `<table>.parquet`.

    For `tables:<namespace>`, stream the catalog table's existing rows and later appends.
    """
    if is_namespace(data_dir):
        return conform_to_schema(
            spark.readStream.table(quoted(namespace_table_name(data_dir, table))), table
        )
    reader = spark.readStream.schema(schema_ddl(table)).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(f"{data_dir}/{{{table},{table}.parquet}}")


def read_rewrites(spark: SparkSession, data_dir: str) -> Iterator[tuple[str, str]]:
    """Yield the (old, new) pairs of `path_rewrites` in rule order, using keyset pagination."""
    rules_df = read_table(spark, data_dir, "path_rewrites")
    page_size = task_rows(spark)
    page = rules_df.orderBy("rule_id").take(page_size)
    while page:
        yield from ((rule.old_text, rule.new_text) for rule in page)
        remaining_df = rules_df.filter(rules_df["rule_id"] > page[-1].rule_id)
        page = (
            remaining_df.orderBy("rule_id").take(page_size)
            if len(page) == page_size
            else []
        )


def cast_lsns_to_string(df: DataFrame) -> DataFrame:
    """Cast decimal (LSN) columns to strings, as most reporting tools would read them as doubles."""
    lsn_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: df[name].cast("string") for name in lsn_cols})


def scan_counters(
    df: DataFrame, id_col: str = "id", time_col: str = "tick"
) -> DataFrame:
    """Validate that a table has the integer ID and the tick or timestamp required for purging."""
    actual_types = {field.name: field.dataType for field in df.schema}
    if not isinstance(actual_types.get(id_col), IntegralType):
        raise SchemaError(f"the table needs an integer column {id_col}")
    if not isinstance(
        actual_types.get(time_col), IntegralType | TimestampNTZType | TimestampType
    ):
        raise SchemaError(f"the table needs an integer or timestamp column {time_col}")
    return df
