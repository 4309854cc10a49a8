"""Select one restore sequence when the backup history allows several."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from backtrail.functions.labels import DIFFERENTIAL, FULL, LOG
from backtrail.operators.catalog import Catalog, filter_backup_type
from backtrail.operators.chain import Chains
from backtrail.operators.roll_forward import build_base_steps, number_log_steps
from backtrail.operators.tail import LINEAGE_KEY, filter_empty_logs
from backtrail.scaling.blocks import coalesce_if_small
from backtrail.scaling.graph import Graph, traverse
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import running_max, running
from backtrail.sources.scratch import (
    ensure_row_bound,
    inherit_row_bound,
    stage,
    mark_as_view,
)

_STEP_COLUMNS = ("db", "step_no", "backup_set_id", "backup_type")


class CheapestPaths(NamedTuple):
    """One summary row per database, and the steps of the corresponding restore sequence."""

    summary: DataFrame
    steps: DataFrame


def select_furthest_branch(chains: Chains) -> DataFrame:
    """Reduce each database's chain to the branch that reaches the highest LSN.

    The branch is traversed backwards, following the one preferred log that ends at each LSN. LSNs
    are negated so that they increase along the path, which lets unbranched segments be contracted.
    """
    preferred = F.min(struct("log_level", "backup_set_id", "first_lsn")).alias("log")
    by_last_lsn = chains.tails.groupBy(*LINEAGE_KEY, "last_lsn").agg(preferred)
    in_edges = coalesce_if_small(
        stage(by_last_lsn.select(*LINEAGE_KEY, "last_lsn", "log.*"))
    )
    last_log = min_by(
        struct("database_backup_lsn", "log_level", "backup_set_id", "first_lsn"),
        struct(-col("last_lsn"), "log_level", "backup_set_id"),
    )
    branch_ends = (
        in_edges.groupBy("db").agg(last_log.alias("log")).select("db", "log.*")
    )
    last_logs, _ = ensure_row_bound(
        inherit_row_bound(in_edges, branch_ends.withColumn("start", -col("first_lsn")))
    )
    reverse_edges = mark_as_view(
        in_edges, in_edges.selectExpr("*", "-last_lsn AS high", "-first_lsn AS low")
    )
    ancestors = traverse(
        Graph(reverse_edges, LINEAGE_KEY, "high", "low", rising=True),
        last_logs,
        one_start=True,
    )

    tail_cols = ["db", "backup_set_id", (col("log_level") + 1).alias("step")]
    first_logs = chains.first_logs.select(
        "db", "first_log.backup_set_id", lit(1).alias("step")
    )
    logs = first_logs.union(last_logs.select(*tail_cols)).union(
        ancestors.select(*tail_cols)
    )
    id_cols = (
        col(f"{name}.backup_set_id").alias(f"{name}_set_id")
        for name in ("full", "diff")
    )
    return _build_restore_steps(
        mark_as_view(chains.bases, chains.bases.select("db", *id_cols)), logs
    )


def find_cheapest_paths(catalog: Catalog) -> CheapestPaths:
    """Find each database's sequence with the highest end LSN, then the fewest bytes and backups.

    One backward search from the highest reachable LSN computes the cost of every starting point.
    """
    backups = stage(
        catalog.usable()
        .filter(col("last_lsn").isNotNull())
        .select(
            *LINEAGE_KEY,
            "backup_set_id",
            "backup_type",
            "first_lsn",
            "last_lsn",
            "checkpoint_lsn",
            greatest("backup_size", lit(0)).alias("bytes"),
        )
    )
    bases = stage(_compute_base_costs(backups))
    logs = filter_empty_logs(filter_backup_type(backups, LOG))
    points = _build_scan_points(logs, bases)
    paths_to_end = _find_paths_to_end(
        _build_edges(logs, points), _find_furthest_ends(points)
    )
    candidate = struct(
        (col("bytes") + col("bytes_to_end")).alias("total_bytes"),
        (col("backups") + col("logs_to_end")).alias("backups"),
        "full_set_id",
        "diff_set_id",
        "start",
        "end_lsn",
    )
    best = stage(
        lookup_join(
            bases.withColumn("from_lsn", col("start")), paths_to_end, ["db", "from_lsn"]
        )
        .groupBy("db")
        .agg(F.min(candidate).alias("choice"))
        .select("db", "choice.*")
    )
    path = traverse(
        Graph(paths_to_end, ["db"], "from_lsn", "to_lsn", hops="logs"), best
    )
    return CheapestPaths(
        best.select("db", "end_lsn", "total_bytes", "backups", "full_set_id"),
        _build_restore_steps(
            best, path.filter(col("logs") == 1).select("db", "step", "backup_set_id")
        ),
    )


def _build_restore_steps(bases: DataFrame, logs: DataFrame) -> DataFrame:
    log_steps = number_log_steps(lookup_join(logs, bases, ["db"]))
    return (
        build_base_steps(bases)
        .select(*_STEP_COLUMNS)
        .union(log_steps.select(*_STEP_COLUMNS))
    )


def _compute_base_costs(backups: DataFrame) -> DataFrame:
    """Compute the cost of each full alone and each differential with its cheapest matching full."""
    fulls = filter_backup_type(backups, FULL).withColumnRenamed(
        "backup_set_id", "full_set_id"
    )
    cheapest_fulls = fulls.groupBy(
        "db", col("checkpoint_lsn").alias("database_backup_lsn")
    ).agg(F.min(struct("bytes", "full_set_id")).alias("full"))
    diffs = filter_backup_type(backups, DIFFERENTIAL)
    start = col("last_lsn").alias("start")
    with_diff = lookup_join(
        diffs, inherit_row_bound(backups, cheapest_fulls), LINEAGE_KEY
    ).select(
        "db",
        start,
        (col("bytes") + col("full.bytes")).alias("bytes"),
        lit(2).alias("backups"),
        "full.full_set_id",
        col("backup_set_id").alias("diff_set_id"),
    )
    full_only = fulls.select(
        "db", start, "bytes", lit(1).alias("backups"), "full_set_id"
    )
    return with_diff.unionByName(full_only, allowMissingColumns=True)


def _build_scan_points(logs: DataFrame, bases: DataFrame) -> DataFrame:
    """Return each log boundary and base LSN with its predecessor and the highest log end so far."""
    points = (
        logs.withColumn("lsn", explode(array("first_lsn", "last_lsn")))
        .select("db", "lsn", "last_lsn")
        .unionByName(
            bases.select("db", col("start").alias("lsn"), "start"),
            allowMissingColumns=True,
        )
        .groupBy("db", "lsn")
        .agg(F.max("last_lsn").alias("reach"), F.max("start").alias("base"))
    )
    return running(
        points,
        ["db"],
        ["lsn"],
        previous=running_max("lsn", inclusive=False),
        earlier_reach=running_max("reach", inclusive=False),
        last_base=running_max("base"),
    )


def _find_furthest_ends(points: DataFrame) -> DataFrame:
    """Find where log coverage ends from each database's highest base; no lower base gets further."""
    terminal_points = points.filter(
        col("last_base").isNotNull()
        & (greatest("lsn", "reach", "earlier_reach") == col("lsn"))
    )
    end_lsn = max_by("lsn", struct("last_base", -col("lsn")))
    return stage(terminal_points.groupBy("db").agg(end_lsn.alias("start")))


def _build_edges(logs: DataFrame, points: DataFrame) -> DataFrame:
    """Build an edge per log, plus a zero-cost edge from each LSN inside a log to the previous LSN.

    The zero-cost edges represent every pair of an LSN and a log that contains it, in linear space.
    """
    log_edges = logs.select(
        "db", "first_lsn", "last_lsn", "bytes", lit(1), "backup_set_id"
    )
    zero_cost_edges = points.filter(col("earlier_reach") > col("lsn")).select(
        "db", "lsn", "previous", lit(0).alias("bytes"), lit(0).alias("logs"), lit(None)
    )
    edges = log_edges.union(zero_cost_edges)
    return edges.toDF("db", "from_lsn", "to_lsn", "bytes", "logs", "backup_set_id")


def _find_paths_to_end(edges: DataFrame, ends: DataFrame) -> DataFrame:
    """Return the minimum cost and the next edge for every LSN that can reach the end LSN."""
    reverse_paths = traverse(
        Graph(edges, ["db"], "to_lsn", "from_lsn", cost="bytes", hops="logs"), ends
    )
    end_nodes = ends.withColumn("from_lsn", col("start"))
    candidate = struct(
        zeroifnull(col("cost_before") + col("bytes")).alias("bytes_to_end"),
        zeroifnull(col("hops_before") + col("logs")).alias("logs_to_end"),
        "backup_set_id",
        "to_lsn",
        "logs",
    )
    return stage(
        reverse_paths.unionByName(end_nodes, allowMissingColumns=True)
        .groupBy("db", col("start").alias("end_lsn"), "from_lsn")
        .agg(F.min(candidate).alias("best"))
        .select("db", "end_lsn", "from_lsn", "best.*")
    )
