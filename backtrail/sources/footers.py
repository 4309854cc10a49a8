"""Compute table-level aggregates from Parquet footer statistics without scanning rows."""

import logging
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StructType

log = logging.getLogger(__name__)

# Only the DataSource V2 Parquet reader supports aggregate pushdown. Use a separate session to
# avoid changing the caller's configuration.
_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "false",
}

_files: WeakKeyDictionary[DataFrame, tuple[list[str], StructType]] = WeakKeyDictionary()
_pushdown_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def register_parquet_paths(df: DataFrame, paths: list[str]) -> DataFrame:
    """Register `df` as an untransformed read of the given Parquet paths and return it."""
    if paths:
        _files[df] = paths, df.schema
    return df


def inherit_parquet_paths(source_df: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Propagate source paths to `derived_df`, which may only select, rename or widen columns."""
    if source_df in _files:
        _files[derived_df] = _files[source_df]
    return derived_df


def footer_query(df: DataFrame, aggregate: Column) -> DataFrame | None:
    """Build a min, max or count query on the footers, or None if `df` has no registered paths."""
    if df not in _files:
        return None
    if (spark := df.sparkSession) not in _pushdown_sessions:
        session = spark.newSession()
        for key, value in _PUSHDOWN_CONF.items():
            session.conf.set(key, value)
        _pushdown_sessions[spark] = session
    paths, schema = _files[df]
    return _pushdown_sessions[spark].read.schema(schema).parquet(*paths).agg(aggregate)


def row_count(df: DataFrame) -> int:
    """Count the rows of any DataFrame, using footer statistics when available."""
    count = _aggregate_from_footers(df, F.count("*"))
    return df.count() if count is None else count


def get_column_min(df: DataFrame, column: str, upper_bound: int) -> int | None:
    """Return the minimum of an integer column known to contain the value `upper_bound`.

    Without footer statistics, filtering on that value lets a columnar source skip most rows.
    """
    stored_types = {field.name: field.dataType for field in _files.get(df, ((), ()))[1]}
    if isinstance(stored_types.get(column), IntegralType):
        if (min_value := _aggregate_from_footers(df, F.min(column))) is not None:
            return min_value
    return df.filter(col(column) <= upper_bound).agg(F.min(column)).first()[0]


def _aggregate_from_footers(df: DataFrame, aggregate: Column) -> int | None:
    try:
        query = footer_query(df, aggregate)
        return None if query is None else query.collect()[0][0]
    except (PySparkException, Py4JJavaError):
        log.warning("the footers do not tell %s, so rows are read", aggregate)
        return None
