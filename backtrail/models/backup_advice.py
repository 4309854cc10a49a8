"""Recommend backup intervals for each database from its measured size and change rate.

Every database is evaluated against a small fixed set of candidate schedules. Among those that meet
its recovery point objective (RPO), the recommendation minimizes the product of worst-case restore
time and storage, so that halving either counts equally.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    inline,
    isnotnull,
    lit,
    ln,
    max_by,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from backtrail.functions.labels import DIFFERENTIAL, FULL, LOG
from backtrail.functions.times import MIN_RETENTION_DAYS, whole_seconds_between
from backtrail.operators.bases import recency
from backtrail.operators.catalog import filter_backup_type
from backtrail.operators.tail import LINEAGE_KEY
from backtrail.scaling.joins import lookup_join
from backtrail.sources.scratch import stage

# Candidate schedules: (hours between fulls, hours between differentials), and minutes between logs.
DATA_SCHEDULES = (
    (24, None),
    (24, 6),
    (24, 12),
    (72, None),
    (72, 6),
    (72, 12),
    (72, 24),
    (168, None),
    (168, 6),
    (168, 12),
    (168, 24),
)
LOG_MINUTES = (1, 2, 5, 10, 15, 30, 60, 120, 240, 360, 720)

# Backups run this many times per RPO period, so that one missed run does not breach the RPO.
RUNS_PER_TARGET = 2
# Defaults for values missing from the inventory or the history.
DEFAULT_RPO_MINUTES = 1_440
DEFAULT_HOURLY_CHANGE = 0.001
DEFAULT_BYTES_PER_SECOND = 100e6


def build_workload_profiles(usable_backups: DataFrame) -> DataFrame:
    """Return the size and the log and differential bytes per hour of each database with a full.

    A missing rate falls back to the other rate, then to an estimate from the fleet median.
    """
    finish = col("backup_finish_date")
    size = col("backup_size")
    sized_backups = stage(
        usable_backups.filter(finish.isNotNull() & (size > 0)).select(
            *LINEAGE_KEY, "backup_set_id", "backup_type", "checkpoint_lsn", finish, size
        )
    )
    fulls = filter_backup_type(sized_backups, FULL)
    bases = fulls.groupBy("db", col("checkpoint_lsn").alias("database_backup_lsn")).agg(
        F.min(finish).alias("base_finish")
    )
    age_hours = _hours_between(col("base_finish"), finish)
    diff_rates = (
        lookup_join(filter_backup_type(sized_backups, DIFFERENTIAL), bases, LINEAGE_KEY)
        .filter(age_hours > 0)
        .groupBy("db")
        .agg((F.sum(size) / F.sum(age_hours)).alias("diff_rate"))
    )
    log_hours = try_divide(_hours_between(F.min(finish), F.max(finish)), count("*") - 1)
    log_rates = (
        filter_backup_type(sized_backups, LOG)
        .groupBy("db")
        .agg(
            try_divide(avg(size), log_hours).alias("log_rate"),
            F.round(log_hours * 60, 1).alias("current_log_minutes"),
        )
    )
    profiles = stage(
        fulls.groupBy("db")
        .agg(max_by(size, recency()).alias("full_bytes"))
        .join(diff_rates, "db", "left")
        .join(log_rates, "db", "left")
    )
    change_rate = coalesce("log_rate", "diff_rate") / col("full_bytes")
    median = (
        profiles.agg(percentile_approx(change_rate, 0.5)).first()[0]
        or DEFAULT_HOURLY_CHANGE
    )
    fallback_rate = col("full_bytes") * median
    return profiles.withColumns(
        {
            "log_rate": coalesce("log_rate", "diff_rate", fallback_rate),
            "diff_rate": coalesce("diff_rate", "log_rate", fallback_rate),
        }
    )


def recommend_schedules(
    profiles: DataFrame, targets: DataFrame, curves: DataFrame
) -> DataFrame:
    """Return the best schedule and its estimated cost for each profiled or registered database.

    A registered database without a usable full has no cost estimate and gets the first candidate
    schedule that meets its RPO.
    """
    curves_by_type = {curve.backup_type: curve for curve in curves.collect()}
    max_minutes = coalesce("rpo_minutes", lit(DEFAULT_RPO_MINUTES)) / RUNS_PER_TARGET
    log_interval = array_max(
        F.filter(lit(list(LOG_MINUTES)), lambda x: x <= max_minutes)
    )
    schedules = array(
        *(
            struct(
                lit(full).alias("full_hours"), lit(diff).cast("int").alias("diff_hours")
            )
            for full, diff in DATA_SCHEDULES
        )
    )
    data_minutes = coalesce("diff_hours", "full_hours") * 60
    candidates = (
        profiles.join(targets, "db", "full")
        .select("*", inline(schedules))
        .withColumn(
            "log_minutes",
            when(
                data_minutes > max_minutes, coalesce(log_interval, lit(LOG_MINUTES[0]))
            ),
        )
        .withColumns(
            {
                "seconds": _worst_case_restore_seconds(curves_by_type),
                "bytes": _retained_bytes(),
            }
        )
    )
    loss_minutes = coalesce("log_minutes", data_minutes)
    recommendation = struct(
        col("full_hours").alias("full_interval_hours"),
        col("diff_hours").alias("diff_interval_hours"),
        col("log_minutes").alias("log_interval_minutes"),
        loss_minutes.alias("worst_loss_minutes"),
        (loss_minutes <= col("rpo_minutes")).alias("meets_target"),
        ceil("seconds").alias("worst_restore_seconds"),
        ceil("bytes").alias("retained_bytes"),
    )
    sort_key = struct(col("seconds") * col("bytes"), "full_hours", "diff_hours")
    group_cols = ["db", "rpo_minutes", "full_bytes", "current_log_minutes"]
    best = candidates.groupBy(*group_cols).agg(
        min_by(recommendation, sort_key).alias("advice")
    )
    return best.select(*group_cols, "advice.*")


def _worst_case_restore_seconds(curves_by_type: Mapping[str, Row]) -> Column:
    """Estimate restore time just before the next full: the largest differential and most logs."""

    def estimate_seconds(backup_type: str, size: Column) -> Column:
        curve = curves_by_type.get(backup_type)
        if curve is None or curve.slope is None:
            return size / DEFAULT_BYTES_PER_SECOND
        return exp(ln(size) * curve.slope + curve.intercept)

    log_count = coalesce("diff_hours", "full_hours") * 60 / col("log_minutes")
    log_size = col("log_rate") * col("log_minutes") / 60
    return (
        estimate_seconds(FULL, col("full_bytes"))
        + zeroifnull(
            estimate_seconds(
                DIFFERENTIAL,
                _estimate_diff_bytes(col("full_hours") - col("diff_hours")),
            )
        )
        + zeroifnull(log_count * estimate_seconds(LOG, log_size))
    )


def _retained_bytes() -> Column:
    """Estimate the size of all backups in the retention period and the preceding backup cycle."""
    cycle_hours = col("full_hours")
    diff_bytes = (cycle_hours / col("diff_hours") - 1) * _estimate_diff_bytes(
        cycle_hours / 2
    )
    log_bytes = when(isnotnull("log_minutes"), col("log_rate") * cycle_hours)
    bytes_per_cycle = col("full_bytes") + zeroifnull(diff_bytes) + zeroifnull(log_bytes)
    return bytes_per_cycle * (MIN_RETENTION_DAYS * 24 / cycle_hours + 1)


def _estimate_diff_bytes(age_hours: Column) -> Column:
    diff_bytes = col("diff_rate") * age_hours
    return when(diff_bytes > col("full_bytes"), col("full_bytes")).otherwise(diff_bytes)


def _hours_between(start: Column, end: Column) -> Column:
    return whole_seconds_between(start, end) / 3_600
