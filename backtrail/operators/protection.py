"""Per-database protection metrics: restore chain coverage and data loss exposure."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from backtrail.functions.labels import CHAIN_TYPES, LOG
from backtrail.functions.times import (
    timestamp_literal,
    seconds_between,
    whole_seconds_between,
)
from backtrail.operators.catalog import Catalog, filter_backup_type
from backtrail.operators.chain import FULL_STAGE, Chains
from backtrail.operators.log_health import covered_stretches
from backtrail.operators.tail import LINEAGE_KEY, filter_empty_logs
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import join_max_as_of, running_max, running
from backtrail.sources.scratch import inherit_row_bound, stage, mark_as_view


def summarize_chains(files: DataFrame) -> DataFrame:
    """Aggregate chain files into each database's chain size and latest recovery point."""
    backups = files.groupBy(
        "db",
        "backup_set_id",
        "backup_type",
        "log_level",
        "last_lsn",
        "backup_finish_date",
        "backup_size",
    ).count()
    return backups.groupBy("db").agg(
        count("*").alias("backups"),
        count_if(col("backup_type") == LOG).alias("logs"),
        F.sum("count").alias("files"),
        coalesce(F.max("log_level"), lit(0)).alias("tail_depth"),
        F.max("last_lsn").alias("end_lsn"),
        F.max("backup_finish_date").alias("recoverable_until"),
        coalesce(F.sum("backup_size"), lit(0)).alias("restore_bytes"),
    )


def classify_stop_reasons(chains: Chains, databases: DataFrame) -> DataFrame:
    """Classify why each database's chain ends and count the unreachable logs past its end."""
    chain_ends = stage(
        chains.backups.groupBy("db").agg(
            F.max("last_lsn").alias("end_lsn"),
            bool_and(isnotnull("last_lsn")).alias("end_known"),
        )
    )
    unreachable_logs = (
        lookup_join(filter_empty_logs(chains.logs), chain_ends, ["db"])
        .filter(col("end_known") & (col("last_lsn") > col("end_lsn")))
        .groupBy("db")
        .agg(
            count("*").alias("stranded"),
            bool_or(col("first_lsn") == col("end_lsn")).alias("adjoins"),
            F.min(struct("first_lsn", "backup_set_id")).alias("next"),
        )
    )
    reason = (
        when(isnull("end_known"), "no_full")
        .when(~col("end_known"), "unknown_end")
        .when(isnull("stranded"), "complete")
        .when(col("adjoins"), "lineage_change")
        .when(col("next.first_lsn") < col("end_lsn"), "overlap")
        .otherwise("gap")
    )
    return (
        databases.join(chain_ends, "db", "left")
        .join(unreachable_logs, "db", "left")
        .select(
            "db",
            reason.alias("reason"),
            when(col("end_known"), coalesce("stranded", lit(0))).alias("stranded_logs"),
            col("next.backup_set_id").alias("next_set_id"),
        )
    )


def compute_data_loss_exposure(
    planned: DataFrame, targets: DataFrame, now: datetime
) -> DataFrame:
    """Compute each registered database's data loss if its `planned` backups were restored now."""
    recovery_points = planned.groupBy("db").agg(
        F.max("backup_finish_date").alias("recoverable_until")
    )
    exposure_seconds = whole_seconds_between(
        col("recoverable_until"), timestamp_literal(now)
    )
    status = (
        when(isnull("recoverable_until"), "unprotected")
        .when(isnull("rpo_minutes"), "no_target")
        .when(exposure_seconds > col("rpo_minutes").cast("long") * 60, "breach")
        .otherwise("ok")
    )
    return targets.join(recovery_points, "db", "left").withColumns(
        {"exposure_seconds": exposure_seconds, "status": status}
    )


def find_rpo_violations(
    usable: DataFrame, targets: DataFrame, now: datetime
) -> DataFrame:
    """Return the periods without a backup that exceed a database's RPO target."""
    targets = stage(targets.dropna())
    finish_time = col("backup_finish_date")
    period_ends = (
        usable.filter(finish_time < timestamp_literal(now))
        .select("db", finish_time.alias("lapse_end"))
        .distinct()
        .union(targets.select("db", timestamp_literal(now)))
    )
    start = col("lapse_start")
    end = col("lapse_end")
    periods = running(
        lookup_join(period_ends, targets, ["db"]),
        ["db"],
        ["lapse_end"],
        lapse_start=running_max("lapse_end", inclusive=False),
    )
    exceeds_rpo = seconds_between(start, end) > col("rpo_minutes").cast("long") * 60
    return periods.filter(exceeds_rpo).select(
        "db",
        start,
        end,
        whole_seconds_between(start, end).alias("lapse_seconds"),
        (end == timestamp_literal(now)).alias("ongoing"),
    )


def find_recoverable_periods(catalog: Catalog) -> DataFrame:
    """Return a recovery window for each contiguous log range in which a restorable backup ends.

    The window runs from the finish time of the first such full or differential to that of the
    range's last log.
    """
    finish_time = col("backup_finish_date")
    backups = stage(
        catalog.usable().select(
            *LINEAGE_KEY,
            "backup_type",
            "first_lsn",
            "last_lsn",
            "checkpoint_lsn",
            finish_time
        )
    )
    fulls, diffs, logs = (
        mark_as_view(backups, filter_backup_type(backups, t)) for t in CHAIN_TYPES
    )
    checkpoints = fulls.select("db", col("checkpoint_lsn").alias("database_backup_lsn"))
    restorable_diffs = lookup_join(
        diffs,
        inherit_row_bound(fulls, checkpoints.distinct()),
        LINEAGE_KEY,
        "left_semi",
    )
    bases = (
        fulls.union(restorable_diffs)
        .groupBy("db", col("last_lsn").alias("lsn"), finish_time)
        .count()
    )

    last_finish_time = F.max(finish_time).alias("backup_finish_date")
    covered_ranges = covered_stretches(filter_empty_logs(logs), last_finish_time)
    range_struct = struct(
        "first_lsn", "last_lsn", finish_time.alias("window_end")
    ).alias("stretch")
    range_starts = covered_ranges.select(
        "db", col("first_lsn").alias("lsn"), range_struct
    )
    return (
        join_max_as_of(bases.dropna(), range_starts, ["db"], "lsn", "stretch")
        .filter(
            (col("lsn") < col("stretch.last_lsn"))
            & (finish_time <= col("stretch.window_end"))
        )
        .groupBy("db", "stretch.first_lsn", "stretch.last_lsn", "stretch.window_end")
        .agg(
            F.min(finish_time).alias("window_start"),
            F.sum("count").alias("starting_points"),
        )
        .select(
            "db",
            "window_start",
            "window_end",
            "first_lsn",
            "last_lsn",
            "starting_points",
        )
    )


def compute_restore_test_coverage(
    catalog: Catalog, planned: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each database's count of restore-tested `planned` backups and its last recovery time."""
    restore_stats = history.groupBy("backup_set_id").agg(
        count("*").alias("restores"),
        F.max(when(col("with_recovery"), col("restore_date"))).alias("recovered_at"),
    )
    recoveries = (
        catalog.backups.filter(col("db").isNotNull())
        .join(restore_stats, "backup_set_id", "left")
        .groupBy("db")
        .agg(F.max("recovered_at").alias("last_recovered_at"))
    )
    is_full_tested = when(col("stage") == FULL_STAGE, isnotnull("restores"))
    coverage = (
        planned.join(restore_stats, "backup_set_id", "left")
        .groupBy("db")
        .agg(
            count("*").alias("planned_backups"),
            count("restores").alias("tested_backups"),
            bool_or(is_full_tested).alias("full_tested"),
        )
    )
    return coverage.join(recoveries, "db", "right").fillna(
        0, ["planned_backups", "tested_backups"]
    )
