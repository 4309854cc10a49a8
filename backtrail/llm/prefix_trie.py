"""Build a trie of shared conversation prefixes and compute the savings from caching each one.

When conversations are sorted by their turns, a node's members form a contiguous interval in which
the longest common prefix (LCP) of adjacent rows is at least the node's depth. Tasks find these
intervals in blocks of bounded size (`trie_block`). Nodes that span blocks, such as the root or a
common greeting, are then aggregated from one row per block, so no task holds all their members.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    isnotnull,
    lag,
    lit,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from backtrail.llm.batches import text_or_empty
from backtrail.llm.trie_block import (
    DIGEST_BYTES,
    PARTIAL_NODE_SCHEMA,
    SUM_COLUMNS,
    node_shares,
)
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import running_max, running, running_sum
from backtrail.settings import parallelism, task_rows
from backtrail.sources.scratch import inherit_row_bound, stage


class Trie(NamedTuple):
    """A trie stored as three tables. Nodes are keyed by `depth` plus `first_rank` or `conv_id`.

    Attributes:
        nodes: One row per node, with the lowest member ID (`conv_id`), the parent's lowest member
            ID (`parent_conv_id`), `n_children`, and the number of members with no further turns
            (`n_ends`). `n_leaves` and `saved_bytes` are subtree totals that include the node
            itself. A node saves the bytes of its last turn's text for all but one of its members.
        members: The zero-based `rank` of each `conv_id`. A node's members are the `n_convs`
            consecutive ranks starting at `first_rank`.
        endings: The members that end at each node, as `end_ids` arrays of bounded size. IDs are
            ascending when read in `chunk` order.
    """

    nodes: DataFrame
    members: DataFrame
    endings: DataFrame


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build a trie from `conv_id`, `turn`, `role` and `text` rows, with the root at depth 0.

    Pass `conversations`, a table of `conv_id`s, to include conversations with no turns. A null role
    or text is treated as empty, and a null `turn` sorts first. Rows with a null `conv_id` and extra
    columns are ignored. Rows are not deduplicated: each counts as a turn, and ties on `turn` are
    broken deterministically by content. With no conversations, the trie has no nodes, not even a
    root. Turns of any length are compared by SHA-256 truncated to 128 bits, so their texts are
    never shuffled.
    """
    ranked = _partition_into_blocks(_build_paths(turns, conversations))
    partial_nodes = stage(
        ranked.groupBy("part", "block").applyInArrow(node_shares, PARTIAL_NODE_SCHEMA)
    )
    interior = partial_nodes.filter("NOT at_edge")
    boundary = stage(partial_nodes.filter("at_edge").drop("end_ids"))

    start_rank = running_max(when(col("opens"), col("first_rank")))
    boundary = running(boundary, ["depth"], ["first_rank"], node_rank=start_rank)
    merged = boundary.groupBy("depth", "node_rank").agg(
        *(F.min(name).alias(name) for name in ("first_rank", "conv_id", "parent_rank")),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
    )
    merged = inherit_row_bound(boundary, merged)
    merged_keys = inherit_row_bound(
        merged, merged.select("depth", "node_rank", "conv_id")
    )
    partial_keys = boundary.select("depth", "node_rank", "first_rank")
    node_lookup = stage(lookup_join(partial_keys, merged_keys, ["depth", "node_rank"]))

    parents = node_lookup.selectExpr(
        "depth + 1 AS depth", "first_rank AS parent_rank", "conv_id AS top"
    )
    nodes = interior.unionByName(merged, allowMissingColumns=True)
    nodes = lookup_join(
        nodes, inherit_row_bound(node_lookup, parents), ["depth", "parent_rank"], "left"
    )
    parent_conv_id = coalesce("top", "parent_conv_id").alias("parent_conv_id")

    chunks = partial_nodes.filter("n_ends > 0").select("depth", "first_rank", "end_ids")
    endings = lookup_join(chunks, node_lookup, ["depth", "first_rank"], "left").select(
        "depth",
        coalesce("node_rank", "first_rank").alias("first_rank"),
        col("first_rank").alias("chunk"),
        "end_ids",
    )
    return Trie(
        nodes.select("conv_id", "depth", parent_conv_id, "first_rank", *SUM_COLUMNS),
        ranked.select("conv_id", "rank"),
        endings,
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation with turn digests (`path`) and text `sizes`, 20 bytes per turn."""
    conv_id = col("conv_id").cast("long").alias("conv_id")
    text = text_or_empty()
    role = coalesce(col("role").cast("string"), lit(""))
    content = concat_ws(":", octet_length(role), role, text)
    digest = unhex(substring(sha2(content, 256), 1, 2 * DIGEST_BYTES))
    turn_struct = struct(
        "turn", digest.alias("digest"), octet_length(text).alias("size")
    )
    hashed_turns = turns.select(conv_id, turn_struct.alias("step"))
    if conversations is not None:
        hashed_turns = hashed_turns.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    path = unhex(array_join(transform("steps.digest", lambda x: F.hex(x)), ""))
    return (
        hashed_turns.filter(isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .select("conv_id", path.alias("path"), col("steps.size").alias("sizes"))
    )


def _partition_into_blocks(paths: DataFrame) -> DataFrame:
    """Range-partition the paths and split each `part` into `block`s with a bounded number of turns.

    The sort key includes `conv_id`, so a heavily duplicated conversation can span partitions. The
    partitions are staged because range boundaries are sampled and must be the same for all readers.
    """
    spark = paths.sparkSession
    sort_keys = ["path", "conv_id"]
    partitioned = paths.repartitionByRange(parallelism(spark), *sort_keys)
    staged = stage(partitioned.withColumn("part", spark_partition_id()))
    partition_stats = staged.groupBy("part").agg(
        count("*").alias("earlier"), F.max("path").alias("last")
    )
    running_aggs = {
        "earlier": running_sum("earlier", False),
        "last": running_max("last", False),
    }
    window = Window.partitionBy("part").orderBy(*sort_keys)
    numbered = staged.repartition(parallelism(spark), "part").withColumns(
        {
            "place": row_number().over(window) - 1,
            "block": floor(F.sum(size("sizes") + 1).over(window) / task_rows(spark)),
        }
    )
    is_block_start = col("block") != lag("block").over(window)
    numbered = numbered.withColumn(
        "before", when(is_block_start, lag("path").over(window))
    )
    previous_path = when(col("place") == 0, col("last")).otherwise(col("before"))
    return lookup_join(
        numbered, running(partition_stats, [], ["part"], **running_aggs), ["part"]
    ).select(
        *staged.columns,
        "block",
        (col("earlier") + col("place")).alias("rank"),
        previous_path.alias("before"),
    )
