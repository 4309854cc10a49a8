"""Join array elements to a small lookup table and rebuild the arrays without a shuffle."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    when,
)
from pyspark.sql.types import StructType

from backtrail.llm.batches import to_list_array

# Elements per exploded row. Sending a row to Python costs far more than an extra join.
_LANES = 12
_ROWS_PER_STEP = 20_000

# The JVM is the bottleneck here, and it only reads results once its writes block. Buffer results
# up to this size so that the connection is rarely full in both directions at once.
_MAX_BUFFERED_RESULT_BYTES = 64 << 20


def join_by_position(
    df: DataFrame,
    keys_col: str,
    lookup_df: DataFrame,
    merge: Callable[..., Column],
    finish: Callable[[pa.ListArray, np.ndarray], pa.Array],
    result_ddl: str,
) -> DataFrame:
    """Look up each element of the array `keys_col` in a key-value table with unique keys.

    `merge` combines consecutive values into a chunk; values are null for missing keys and past the
    end of the array. `finish` takes each row's list of chunks and its element count, and builds the
    column declared by `result_ddl`, which replaces `keys_col`.

    `lookup_df` is broadcast, so its size must be bounded. Broadcasting keeps each row's chunks
    contiguous and in order, so only the first chunk needs to carry the row's other columns.
    """
    [field] = StructType.fromDDL(result_ddl)
    passthrough_schema = df.drop(field.name, keys_col).schema
    offset = col("at")
    lanes = range(_LANES)
    passthrough_cols = [f"column_{i}" for i in range(len(passthrough_schema))]
    n_keys = greatest(size("keys"), lit(0))
    exploded = (
        df.select(
            *(f"`{name.replace('`', '``')}`" for name in passthrough_schema.names),
            keys_col,
        )
        .toDF(*passthrough_cols, "keys")
        .withColumn("at", explode(sequence(lit(0), n_keys, lit(_LANES))))
        .select(
            *(when(offset == 0, col(name)).alias(name) for name in passthrough_cols),
            (n_keys - offset).alias("left"),
            *(get("keys", offset + lane).alias(f"key_{lane}") for lane in lanes),
        )
    )
    for lane in lanes:
        lane_lookup = broadcast(lookup_df.toDF(f"key_{lane}", f"value_{lane}"))
        exploded = exploded.join(lane_lookup, f"key_{lane}", "left")
    chunk = merge(*(f"value_{lane}" for lane in lanes)).alias("chunk")
    schema = StructType([*passthrough_schema, field]).toNullable()

    def reassemble_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for batch in _align_batches_to_rows(batches):
            remaining = batch["left"].to_numpy()
            if np.any((remaining[:-1] >= _LANES) & (np.diff(remaining) != -_LANES)):
                raise RuntimeError("the elements of a row did not arrive together")
            starts = np.flatnonzero(np.append(True, remaining[:-1] < _LANES))
            output = finish(
                to_list_array(batch["chunk"], np.append(starts, len(remaining))),
                remaining[starts],
            )
            columns = batch.select(passthrough_cols).take(starts).columns
            results.append(pa.record_batch([*columns, output], schema.names))
            if sum(result.nbytes for result in results) >= _MAX_BUFFERED_RESULT_BYTES:
                yield from results
                results = []
        yield from results

    return exploded.select(*passthrough_cols, "left", chunk).mapInArrow(
        reassemble_rows, schema
    )


def _align_batches_to_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the input so that no array is split across batches."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        ends = np.flatnonzero(batch["left"].to_numpy() < _LANES)
        if len(ends) and buffered_rows + batch.num_rows >= _ROWS_PER_STEP:
            yield pa.concat_batches([*buffer, batch.slice(0, ends[-1] + 1)])
            buffer = []
            buffered_rows = 0
            batch = batch.slice(ends[-1] + 1)
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffered_rows:
        yield pa.concat_batches(buffer)
