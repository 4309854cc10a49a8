"""Order statistics on an integer key, without a global sort.

Rows are counted per fixed-width block of the key using map-side aggregation, and only the blocks
that contain a requested rank or limit are examined row by row. If the key is a unique id, block
size is bounded no matter how sparse the ids are.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bitwise_not,
    col,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from backtrail.scaling.blocks import BLOCK
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import join_max_as_of, running_max, running, running_sum
from backtrail.settings import task_rows
from backtrail.sources.scratch import ensure_row_bound, inherit_row_bound, stage

# `cumulative_totals` aggregates in buckets of this width, or per key if a bucket contains a limit.
_KEYS_PER_BUCKET = 1024
# Up to this many limits are inlined in the query plan instead.
_SMALL_LIMIT_COUNT = 1024
_TOTALS_SCHEMA = pa.schema(
    dict.fromkeys(("limit", "rows", "lowest", "highest"), pa.int64())
)


def assign_id_blocks(df: DataFrame, id_col: str) -> DataFrame:
    """Add a `BLOCK` column that groups ids into fixed-width ranges."""
    return df.withColumn(BLOCK, expr(f"`{id_col}` div {task_rows(df.sparkSession)}"))


def ids_at_ranks(df: DataFrame, id_col: str, ranks: Iterable[int]) -> dict[int, int]:
    """Map a small set of 1-based ranks to their ids, omitting out-of-range ranks.

    Uses a top-k query if the lowest ids of all partitions together fit in one task.
    """
    ranks = sorted(set(ranks))
    ids = df.select(id_col).toDF("id")
    rank_array = integer_array(ranks)
    max_rank = max([0, *ranks])
    if max_rank * ids.rdd.getNumPartitions() <= task_rows(df.sparkSession):
        lowest_ids = ids.orderBy("id").limit(max_rank)
        ranked = lowest_ids.withColumn("rank", row_number().over(Window.orderBy("id")))
        matched = ranked.filter(array_contains(rank_array, col("rank")))
    else:
        matched = ids_by_rank(
            df, id_col, df.sparkSession.tvf.explode(rank_array).toDF("rank")
        )
    return dict(matched.select("rank", "id").collect())


def ids_by_rank(df: DataFrame, id_col: str, ranks: DataFrame) -> DataFrame:
    """Like `ids_at_ranks`, but take any number of ranks and return distinct (`rank`, `id`) rows."""
    ids = assign_id_blocks(df.select(id_col), id_col).toDF("id", "block")
    rank_offset = col("before")
    block_stats = ids.groupBy("block").agg(
        F.count("*").alias("rows"), F.min("id").alias("low"), F.max("id").alias("high")
    )
    blocks = running(
        block_stats, [], ["block"], before=running_sum("rows", inclusive=False)
    ).select(
        (rank_offset + 1).alias("rank"),
        struct("before", "block", "low", "high").alias("holder"),
    )
    ranks_with_block = stage(
        join_max_as_of(ranks.select("rank").distinct(), blocks, [], "rank", "holder")
    )
    matched_blocks = inherit_row_bound(
        ranks_with_block, ranks_with_block.select("holder.*").distinct()
    )
    in_id_range = col("id").between(
        *matched_blocks.agg(F.min("low"), F.max("high")).first()
    )
    rank = rank_offset + row_number().over(Window.partitionBy("block").orderBy("id"))
    ranked = lookup_join(ids.filter(in_id_range), matched_blocks, ["block"]).select(
        rank.alias("rank"), "id"
    )
    return lookup_join(ranked, ranks_with_block, ["rank"], "left_semi")


def cumulative_totals(
    df: DataFrame, key: str, id_col: str, limits: DataFrame
) -> DataFrame:
    """Aggregate the rows with `key` <= `limit`, for each distinct `limit`.

    Returns the count (`rows`) and the `lowest` and `highest` id. One scan serves all limits.
    """
    limits, num_limits = ensure_row_bound(limits)
    keyed = df.select(col(key).alias("key"), col(id_col).alias("id")).dropna(
        subset="key"
    )
    if num_limits <= min(_SMALL_LIMIT_COUNT, task_rows(df.sparkSession)):
        sorted_limits = sorted(
            {limit for (limit,) in limits.select("limit").collect()} - {None}
        )
        return inherit_row_bound(limits, _cumulative_totals_small(keyed, sorted_limits))
    limit_buckets = limits.select(
        _key_bucket(col("limit")), lit(True).alias("is_near")
    ).distinct()
    bucketed = lookup_join(
        keyed.select("*", _key_bucket(col("key"))),
        inherit_row_bound(limits, limit_buckets),
        ["band"],
        "left",
    ).select(
        when(col("is_near"), col("key")).otherwise(col("band")).alias("limit"), "id"
    )
    requested_limits = limits.select("limit", lit(True).alias("asked")).dropna()
    partial_totals = (
        bucketed.unionByName(requested_limits, allowMissingColumns=True)
        .groupBy("limit")
        .agg(
            F.count("id").alias("count"),
            F.max(bitwise_not("id")).alias("inverse"),
            F.max("id").alias("id"),
            F.max("asked").alias("asked"),
        )
    )
    id_bounds = {"lowest": running_max("inverse"), "highest": running_max("id")}
    totals = running(
        partial_totals, [], ["limit"], rows=running_sum("count"), **id_bounds
    ).filter("asked")
    lowest_id = bitwise_not("lowest").alias("lowest")
    return inherit_row_bound(
        limits, totals.select("limit", "rows", lowest_id, "highest")
    )


def with_limit_index(df: DataFrame, key: str, limits: list[int]) -> DataFrame:
    """Add `place`, the number of sorted `limits` below each row's key, using binary search."""
    indexed = df.withColumn("place", lit(0))
    limit_array = integer_array(limits)
    for bit in reversed(range(len(limits).bit_length())):
        exceeds_limit = col(key) > get(limit_array, col("place") + (2**bit - 1))
        indexed = indexed.withColumn(
            "place", col("place") + when(exceeds_limit, 2**bit).otherwise(0)
        )
    return indexed


def integer_array(values: list[int]) -> Column:
    """Build an integer array column from a single literal, regardless of the list's length."""
    return from_json(lit(str(values)), "array<bigint>")


def _cumulative_totals_small(keyed: DataFrame, limits: list[int]) -> DataFrame:
    """Group rows by their lowest covering limit (one group per limit) and accumulate on the driver."""
    indexed = with_limit_index(
        keyed.filter(col("key") <= max(limits, default=None)), "key", limits
    )
    partial_totals = indexed.groupBy("place").agg(
        F.count("id"), array(F.min("id"), F.max("id"))
    )
    stats_by_index = {
        index: (count, id_bounds)
        for index, count, id_bounds in partial_totals.collect()
        if count
    }
    totals, running_count, id_bounds = [], 0, []
    for index, limit in enumerate(limits):
        count, group_bounds = stats_by_index.get(index, (0, []))
        running_count, id_bounds = running_count + count, sorted(
            id_bounds[:1] + id_bounds[-1:] + group_bounds
        )
        totals.append(
            dict(
                zip(
                    _TOTALS_SCHEMA.names,
                    (limit, running_count, *id_bounds[:1], *id_bounds[-1:]),
                )
            )
        )
    return keyed.sparkSession.createDataFrame(
        pa.Table.from_pylist(totals, _TOTALS_SCHEMA)
    )


def _key_bucket(key: Column) -> Column:
    return (key - pmod(key, lit(_KEYS_PER_BUCKET))).alias("band")
