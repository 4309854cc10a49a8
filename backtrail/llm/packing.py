"""Pack documents into as few training sequences as possible, splitting only oversized documents.

The whole corpus is one bin-packing problem. Only the histogram of piece lengths is collected to the
driver, where `packing_plan` solves it. The plan specifies where the n-th piece of each length goes,
so Spark ranks the pieces within each length and joins them to the plan.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from backtrail.llm.batches import (
    Results,
    list_offsets,
    text_or_empty,
    with_batch_results,
)
from backtrail.llm.packing_plan import BinPattern, plan_bins
from backtrail.llm.tokenizer import WordEncoder
from backtrail.scaling.blocks import broadcast_if_small
from backtrail.settings import parallelism
from backtrail.sources.scratch import stage

_ID_BYTES = 4
_SLOTS_SCHEMA = "size long, first long, beyond long, copies long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns only `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32).
    The first piece holds the remainder, so all others are full. A null or empty text produces one
    piece containing `end_id`. Every row is processed, including those with duplicate or null ids.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    encoder = WordEncoder(tokenizer)

    def tokenize_and_split(texts: pa.Array) -> Results:
        encoded = encoder.encode(texts)
        ids = encoded.flatten().to_numpy()
        offsets = list_offsets(encoded)
        pieces = []
        for doc_start, doc_end in zip(offsets, offsets[1:]):
            tokens = np.append(ids[doc_start:doc_end], end_id).astype("<u4")
            ends = range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)
            pieces.append(
                [tokens[max(end - capacity, 0) : end].tobytes() for end in ends]
            )
        return {"pieces": pieces}

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    pieces = with_batch_results(
        texts, tokenize_and_split, "pieces array<binary>"
    ).select(
        "doc_id",
        expr(f"length(pieces[0]) div {_ID_BYTES}").alias("first_length"),
        posexplode_outer("pieces").alias("piece", "ids"),
    )
    start = col("first_length") + (col("piece").cast("long") - 1) * capacity
    length = expr(f"length(ids) div {_ID_BYTES}")
    return pieces.select(
        "doc_id",
        "piece",
        greatest(start, lit(0)).alias("start"),
        length.alias("length"),
        "ids",
    )


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length
    are ordered by a hash of `doc_id` and `piece`, which mixes the sources and does not depend on
    the cluster. Raises `ValueError` if a length is null or outside the range 1 to `capacity`.
    """
    spark = pieces.sparkSession
    pieces = stage(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    slots = spark.createDataFrame(
        list(_iter_slots(plan_bins(histogram, capacity))), _SLOTS_SCHEMA
    )
    in_slot = expr("length = size AND rank >= first AND rank < beyond")
    return (
        _rank_by_length(pieces)
        .join(broadcast(slots), in_slot)
        .select(
            "row.*",
            expr("first_sequence + (rank - first) div copies").alias("sequence_id"),
            expr("first_offset + (rank - first) % copies * size").alias("offset"),
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `ids` and the `doc_ids` and `offsets` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _rank_by_length(pieces: DataFrame) -> DataFrame:
    """Return each `row` with its zero-based `rank` among pieces of the same length.

    Each length is partitioned by hash range to spread it across all tasks.
    """
    sort_key = pmod(xxhash64("doc_id", "piece"), lit(2**31))
    bucket = shiftright(sort_key * parallelism(pieces.sparkSession), 31)
    rows = pieces.select(
        struct("*").alias("row"),
        "length",
        sort_key.alias("turn"),
        bucket.alias("share"),
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - col(
        "count"
    )
    bucket_offsets = (
        rows.groupBy("length", "share").count().withColumn("before", offset)
    )
    bucket_window = Window.partitionBy("length", "share").orderBy(
        "turn", "row.doc_id", "row.piece"
    )
    return rows.join(broadcast_if_small(bucket_offsets), ["length", "share"]).select(
        "row",
        "length",
        (col("before") + row_number().over(bucket_window) - 1).alias("rank"),
    )


def _iter_slots(plan: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first sequence id and first offset for each size in each pattern."""
    sequence_id, next_rank = 0, Counter()
    for bins, contents in plan:
        offset = 0
        for size, copies in contents:
            yield size, next_rank[size], next_rank[
                size
            ] + bins * copies, copies, sequence_id, offset
            next_rank[size] += bins * copies
            offset += size * copies
        sequence_id += bins
