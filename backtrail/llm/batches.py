"""Apply vectorized functions to a text column in size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Results = Mapping[str, Any]

# Intermediate arrays are many times larger than the input text, so split Spark's batches further.
SLICE_BYTES = 2 << 20
_ROW_BYTES = 256


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def with_batch_results(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Results],
    schema: str,
    of: Column | None = None,
) -> DataFrame:
    """Add the columns in `schema`, which `batch_fn` returns by name for each slice of `text`.

    `of` overrides the input column. If it is a struct, its first field must be the string or binary
    value used to size the slices. No other column leaves the JVM.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_schema))

    @arrow_udf(result_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                outputs = batch_fn(batch_slice)
                columns = [
                    pa.array(outputs[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    result = process_batches(text_or_empty() if of is None else of)
    return df.withColumns({name: result[name] for name in result_schema.names})


def sizes_to_offsets(sizes: Any) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within `lists.flatten()`."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_list_array(values: Any, offsets: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array and the value offsets within it."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _iter_slices(batch: pa.Array) -> Iterator[pa.Array]:
    values = batch.field(0) if pa.types.is_struct(batch.type) else batch
    offsets = sizes_to_offsets(
        pc.binary_length(values).fill_null(0).to_numpy() + _ROW_BYTES
    )[:-1]
    slice_starts = np.flatnonzero(np.diff(offsets // SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch[start:end]
