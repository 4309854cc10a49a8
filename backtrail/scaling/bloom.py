"""Bloom filtering to drop non-matching rows before a join's shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from backtrail.settings import task_rows
from backtrail.sources.scratch import ensure_row_bound

# A key sets one bit in each 64-bit word of its block. The false positive rate is about 1 in 1,000
# at 32 keys per block, and about 1 in 3 at 128.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
_MAX_KEYS_PER_BLOCK = 128


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, join_key: str
) -> DataFrame | None:
    """Return the rows of `probe_df` whose join key is in `build_df`, plus some false positives.

    Returns None if `build_df` is too large for a useful false positive rate.

    The filter is a table with one row per block, aggregated on the executors and broadcast. Its
    block count is capped at the task row limit, and it supports over 100 times as many keys.
    The keys are shuffled before aggregation; otherwise every task would emit a full-size filter.
    """
    (build_df, row_bound), max_blocks = ensure_row_bound(build_df), task_rows(
        probe_df.sparkSession
    )
    if row_bound > max_blocks * _MAX_KEYS_PER_BLOCK:
        return None
    num_blocks = min(max(math.ceil(row_bound / _KEYS_PER_BLOCK), 1), max_blocks)
    key_column = col(join_key).cast(probe_df.schema[join_key].dataType)
    block_id = pmod(F.hash(key_column), num_blocks)
    masks = {
        f"_bloom_{word}": _bit_mask(xxhash64(key_column), word)
        for word in range(_WORDS_PER_BLOCK)
    }
    word_aggs = (bit_or(mask).alias(word) for word, mask in masks.items())
    bloom_filter = (
        build_df.select(join_key)
        .repartition(block_id)
        .groupBy(block_id.alias("_bloom_block"))
        .agg(*word_aggs)
    )
    bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    return probe_df.join(
        broadcast(bloom_filter),
        [block_id == col("_bloom_block"), *bit_checks],
        "left_semi",
    )


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
