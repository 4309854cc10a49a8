"""Detect gaps, overlaps and contiguous runs across the entire log backup history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from backtrail.operators.bases import lowest_id_tiebreaker
from backtrail.operators.tail import LINEAGE_KEY, filter_empty_logs
from backtrail.scaling.graph import Graph, connected_components
from backtrail.scaling.intervals import merge_intervals
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import running_max, running, running_sum
from backtrail.sources.scratch import inherit_row_bound, stage, mark_as_view

_INTERVAL_COLUMNS = ("db", "first_lsn", "last_lsn")


def find_gaps(logs: DataFrame) -> DataFrame:
    """Return the uncovered LSN ranges between logs, with the ids of the logs on either side."""
    scanned = running(
        filter_empty_logs(logs).select(*_INTERVAL_COLUMNS, "backup_set_id"),
        ["db"],
        ["first_lsn", "backup_set_id"],
        before=running_max(struct("last_lsn", lowest_id_tiebreaker()), inclusive=False),
    )
    return scanned.filter(col("first_lsn") > col("before.last_lsn")).select(
        "db",
        col("before.last_lsn").alias("gap_start_lsn"),
        col("first_lsn").alias("gap_end_lsn"),
        bitwise_not("before.inverse_id").alias("before_set_id"),
        col("backup_set_id").alias("after_set_id"),
    )


def count_discarded_logs(gaps: DataFrame, discarded: DataFrame) -> DataFrame:
    """Add `discarded_logs`: the number that start before a gap's end and end after its start.

    This is the number of logs started before the gap ends minus the number ended by its start. The
    formula does not hold for an inverted log, which can only count toward the gap it starts in.
    """
    intervals = gaps.select(
        "db",
        col("gap_start_lsn").alias("first_lsn"),
        col("gap_end_lsn").alias("last_lsn"),
        struct(*gaps.drop("db").columns).alias("gap"),
    ).unionByName(
        discarded.select(*_INTERVAL_COLUMNS, "backup_set_id").dropna(),
        allowMissingColumns=True,
    )

    is_gap = col("gap").isNotNull()
    is_start = col("opens")
    is_inverted = col("first_lsn") > col("last_lsn")
    # Tie-break order at the same LSN: gap ends, log ends, gap starts, log starts.
    scanned = running(
        _explode_endpoints(intervals),
        ["db"],
        [_endpoint_lsn(), is_start, is_gap != is_start],
        started=running_sum((~is_gap & ~is_inverted & is_start).cast("int")),
        ended=running_sum((~is_gap & ~is_inverted & ~is_start).cast("int")),
        last_gap=running_max("gap"),
    )
    overlaps_gap = (col("first_lsn") < col("last_gap.gap_end_lsn")) & (
        col("last_lsn") > col("last_gap.gap_start_lsn")
    )
    count_delta = (
        when(~is_gap, 1).when(is_start, -col("ended")).otherwise(col("started"))
    )
    return (
        scanned.filter(is_gap | (is_inverted & is_start & overlaps_gap))
        .groupBy("db", "last_gap")
        .agg(F.sum(count_delta).alias("discarded_logs"))
        .select("db", "last_gap.*", "discarded_logs")
    )


def covered_stretches(intervals: DataFrame, *totals: Column) -> DataFrame:
    """Merge adjacent, overlapping or nested intervals. The output can be passed back in as input."""
    is_disjoint = col("first_lsn") > col("reach")
    return merge_intervals(
        intervals, ["db"], "first_lsn", "last_lsn", is_disjoint, *totals
    )


def find_gaps_between_ranges(covered_ranges: DataFrame) -> DataFrame:
    """Return the gaps between each database's consecutive covered LSN ranges."""
    previous_end = running_max("last_lsn", inclusive=False)
    return (
        running(covered_ranges, ["db"], ["first_lsn"], gap_start_lsn=previous_end)
        .filter(col("gap_start_lsn").isNotNull())
        .select("db", "gap_start_lsn", col("first_lsn").alias("gap_end_lsn"))
    )


def find_overlaps(logs: DataFrame) -> DataFrame:
    """Count the duplicates, forks and other overlaps of each log that overlaps another.

    A log overlaps those that start before it ends, minus those that have ended by its start, so
    a single sweep-line scan counts them without enumerating pairs.
    """
    is_start = col("opens")
    scanned = running(
        _explode_endpoints(
            filter_empty_logs(logs).select(*_INTERVAL_COLUMNS, "backup_set_id")
        ),
        ["db"],
        [_endpoint_lsn(), is_start],
        started=running_sum(is_start.cast("int")),
        ended=running_sum((~is_start).cast("int")),
    )
    overlap_count = F.sum(when(is_start, -col("ended")).otherwise(col("started")))
    overlapping = stage(
        scanned.groupBy("backup_set_id", *_INTERVAL_COLUMNS)
        .agg(overlap_count.alias("met"))
        .filter(col("met") > 1)
    )
    with_counts = overlapping
    for name, keys in (
        ("same_start", ("db", "first_lsn")),
        ("same_interval", _INTERVAL_COLUMNS),
    ):
        group_counts = overlapping.groupBy(*keys).agg(count("*").alias(name))
        with_counts = lookup_join(
            with_counts, inherit_row_bound(overlapping, group_counts), keys
        )
    return with_counts.select(
        "backup_set_id",
        "db",
        (col("same_interval") - 1).alias("duplicates"),
        (col("same_start") - col("same_interval")).alias("forks"),
        (col("met") - col("same_start")).alias("other_overlaps"),
    )


def find_contiguous_runs(logs: DataFrame) -> DataFrame:
    """Return one row per connected component of contiguous logs, including forks."""
    logs = stage(
        filter_empty_logs(logs).select(
            *LINEAGE_KEY, "backup_set_id", "first_lsn", "last_lsn", "backup_finish_date"
        )
    )
    edges = inherit_row_bound(logs, _add_link_endpoints(logs))
    connected = connected_components(
        Graph(edges, LINEAGE_KEY, "one_end", "other_end", rising=True)
    )
    isolated = edges.filter(isnull("database_backup_lsn") | isnull("one_end"))
    return (
        connected.unionByName(isolated, allowMissingColumns=True)
        .groupBy(
            *LINEAGE_KEY, "component", when(isnull("component"), col("backup_set_id"))
        )
        .agg(
            F.min("backup_set_id").alias("run_id"),
            count("*").alias("logs"),
            F.min("first_lsn").alias("first_lsn"),
            F.max("last_lsn").alias("last_lsn"),
            F.min("backup_finish_date").alias("first_finish"),
            F.max("backup_finish_date").alias("last_finish"),
        )
        .select(
            "run_id",
            "db",
            "logs",
            "first_lsn",
            "last_lsn",
            "first_finish",
            "last_finish",
        )
    )


def _add_link_endpoints(logs: DataFrame) -> DataFrame:
    """Add `one_end` and `other_end`, the LSNs that can connect a log to other logs.

    Logs that share only a start LSN, or only an end LSN, are not contiguous. Such an LSN is
    replaced by the log's opposite endpoint, and both are null if neither endpoint is usable.
    """
    unlinkable = stage(
        _explode_endpoints(logs)
        .groupBy(*LINEAGE_KEY, _endpoint_lsn().alias("lsn"))
        .agg(((count("*") > 1) & (F.min("opens") == F.max("opens"))).alias("loose"))
        .filter("loose")
    )
    flagged, endpoints = logs, []
    for lsn_column in ("first_lsn", "last_lsn"):
        flags = unlinkable.withColumnsRenamed(
            {"lsn": lsn_column, "loose": f"{lsn_column}_loose"}
        )
        flagged = lookup_join(
            flagged, mark_as_view(unlinkable, flags), [*LINEAGE_KEY, lsn_column], "left"
        )
        endpoints.append(when(isnull(f"{lsn_column}_loose"), col(lsn_column)))
    src = coalesce(*endpoints)
    dst = coalesce(*reversed(endpoints))
    return flagged.select(*logs.columns, src.alias("one_end"), dst.alias("other_end"))


def _explode_endpoints(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("opens", explode(lit([True, False])))


def _endpoint_lsn() -> Column:
    return when(col("opens"), col("first_lsn")).otherwise(col("last_lsn"))
