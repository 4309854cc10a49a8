"""Resolve the tail of a restore chain: the contiguous log backups after its first log.

A log is the successor of another if it starts where that one ends and both have the same lineage,
which is the `database_backup_lsn` identifying the full backup they are based on.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from backtrail.scaling.graph import Graph, traverse, summarize_segments
from backtrail.scaling.joins import join_many_to_many, lookup_join
from backtrail.settings import task_rows
from backtrail.sources.scratch import (
    ensure_row_bound,
    inherit_row_bound,
    stage,
    mark_as_view,
)

LINEAGE_KEY = ("db", "database_backup_lsn")

# Sentinel one digit longer than any LSN. A log with no lineage can be an anchor but has no successor.
_NO_LINEAGE = Decimal(10**25)


def filter_empty_logs(logs: DataFrame) -> DataFrame:
    """Drop logs whose LSN range is empty, is inverted or has a null bound."""
    return mark_as_view(logs, logs.filter(col("first_lsn") < col("last_lsn")))


def join_log_anchor(logs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the logs that start exactly at a `seed_lsn` of their `db`, regardless of lineage."""
    start_lsns = seeds.select(
        "db", col("seed_lsn").alias("first_lsn"), "seed_lsn"
    ).distinct()
    return lookup_join(
        filter_empty_logs(logs),
        inherit_row_bound(seeds, start_lsns),
        ["db", "first_lsn"],
    )


def join_log_successor(logs: DataFrame) -> DataFrame:
    """Self-join the logs to pair each log with its successors."""
    logs = stage(logs.select(*LINEAGE_KEY, "backup_set_id", "first_lsn", "last_lsn"))
    predecessors = logs.select(
        *LINEAGE_KEY,
        col("last_lsn").alias("link_lsn"),
        col("backup_set_id").alias("prev_set_id"),
    )
    successors = filter_empty_logs(logs).select(
        *LINEAGE_KEY,
        col("first_lsn").alias("link_lsn"),
        col("backup_set_id").alias("next_set_id"),
    )
    pairs = join_many_to_many(
        mark_as_view(logs, predecessors),
        mark_as_view(logs, successors),
        [*LINEAGE_KEY, "link_lsn"],
    )
    return pairs.select("prev_set_id", "next_set_id", "db", "link_lsn")


def filter_later_lineages(logs: DataFrame, bases: DataFrame) -> DataFrame:
    """Prune lineages that start too late to be reachable from any `base_lsn` of their `db`.

    A first log starts at or before its base, and a tail is limited to lineages with a log starting
    where the first log ends. A chain from an old full backup can therefore skip most later logs.
    """
    logs, row_bound = ensure_row_bound(logs)
    if row_bound <= task_rows(logs.sparkSession):
        return logs
    max_base_lsns = inherit_row_bound(
        bases, bases.groupBy("db").agg(F.max("base_lsn").alias("last_base"))
    )
    seed_lsn = when(col("first_lsn") <= col("last_base"), col("last_lsn"))
    lineages = stage(
        lookup_join(logs, max_base_lsns, ["db"], salt_by=["backup_set_id"])
        .groupBy(*LINEAGE_KEY)
        .agg(F.min("first_lsn").alias("begins"), F.max(seed_lsn).alias("seed"))
    )
    max_seed_lsns = lineages.groupBy("db").agg(F.max("seed").alias("last_seed"))
    unreachable = lookup_join(
        lineages, inherit_row_bound(bases, max_seed_lsns), ["db"]
    ).filter(isnull("last_seed") | (col("begins") > col("last_seed")))
    unreachable = inherit_row_bound(lineages, unreachable.select(*LINEAGE_KEY))
    return lookup_join(
        logs, unreachable, LINEAGE_KEY, "left_anti", ["backup_set_id"]
    ).select(*logs.columns)


def log_chain(logs: DataFrame, seeds: DataFrame, one_seed: bool = False) -> DataFrame:
    """Return every log reachable from each `db` and `seed_lsn`, with its depth as `log_level`.

    Anchor logs have level 1. All branches of a fork are traversed, and each log appears once, at
    its minimum depth. Set `one_seed` only if every database has at most one seed.
    """
    logs, _ = ensure_row_bound(logs)
    seeds, _ = ensure_row_bound(seeds)
    lineage_lsn = col("database_backup_lsn")
    edges = filter_empty_logs(logs).withColumns(
        {
            "lineage": coalesce(lineage_lsn, lit(_NO_LINEAGE)),
            "continues_at": when(lineage_lsn.isNotNull(), col("last_lsn")),
        }
    )
    graph = Graph(
        mark_as_view(logs, edges),
        ["db", "lineage"],
        "first_lsn",
        "continues_at",
        rising=True,
    )
    start_nodes = mark_as_view(
        seeds, seeds.select("db", col("seed_lsn").alias("start"))
    )
    reachable = traverse(graph, start_nodes, one_seed)
    return reachable.selectExpr(
        *logs.columns, "start AS seed_lsn", "int(step) AS log_level"
    )


def contract_linear_segments(logs: DataFrame) -> DataFrame:
    """Contract the log graph as `log_chain` does, returning `logs` and `bytes` per linear segment.

    A segment extends from one log to the next as long as no other log in the lineage starts or
    ends within the first log or at the boundary between the two.
    """
    edges = filter_empty_logs(logs).select(
        "backup_set_id",
        *LINEAGE_KEY,
        "first_lsn",
        "last_lsn",
        expr("greatest(backup_size, 0) size"),
    )
    return summarize_segments(
        Graph(edges, LINEAGE_KEY, "first_lsn", "last_lsn", cost="size")
    ).selectExpr(
        "backup_set_id AS first_set_id",
        *LINEAGE_KEY,
        "first_lsn",
        "`end` AS last_lsn",
        "hops AS logs",
        "cost AS bytes",
    )
