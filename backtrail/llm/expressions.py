"""Helpers for building complex array expressions that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    element_at,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of once per element inside a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. The `inline` generator avoids re-evaluating it."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.drop(*field_names).select("*", inline(array(struct_col)))


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of non-negative integers.

    Entry `i` aggregates the first `i` values. Spark copies an array on every append, so the values
    are scanned in about sqrt(n) chunks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: array_append(acc, merge(element_at(acc, -1), item)),
        )

    def split_into_chunks(items: Column) -> Column:
        chunk_size = sqrt(size(items)).cast("int") + 16
        starts = sequence(lit(1), greatest(size(items), lit(1)), chunk_size)
        return transform(starts, lambda start: F.slice(items, start, chunk_size))

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), merge))
        scanned = zip_with(
            chunks,
            F.slice(scan(totals, lit(0)), 1, size(chunks)),
            lambda chunk, carry: F.slice(scan(chunk, carry), 2, size(chunk)),
        )
        return array_prepend(flatten(scanned), 0)

    return let(let(values, split_into_chunks), scan_chunks)
