"""Backup workload metrics per server: volume, durations and busy windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    percentile_approx,
    when,
)

from backtrail.functions.names import normalize_name
from backtrail.functions.times import seconds_between, whole_seconds_between
from backtrail.operators.catalog import Catalog
from backtrail.scaling.intervals import merge_intervals

# The rank error of an approximate quantile is at most the inverse of this.
QUANTILE_ACCURACY = 2_000

# An inactivity gap of at least this length ends a server's busy window.
QUIET_SECONDS = 600


def rollup_backup_volume(catalog: Catalog) -> DataFrame:
    """Roll up backup counts and stored bytes by server and day, by server, and overall."""
    size = coalesce("compressed_backup_size", lit(0))
    measures = {
        "backups": count("*"),
        "stored_bytes": F.sum(size),
        "usable_backups": count_if("usable"),
        "usable_bytes": F.sum(when(col("usable"), size).otherwise(0)),
    }
    daily_totals = catalog.flagged.groupBy(
        normalize_name("server_name").alias("server"),
        col("backup_finish_date").cast("date").alias("finish_day"),
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    grain = (
        when(grouping("server") == 1, "all")
        .when(grouping("finish_day") == 1, "server")
        .otherwise("day")
    )
    return (
        daily_totals.rollup("server", "finish_day")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .select("grain", "server", "finish_day", *measures)
    )


def filter_timed_backups(backups: DataFrame) -> DataFrame:
    """Keep backups with a non-null `server` and a finish time at or after their start time."""
    return backups.withColumn("server", normalize_name("server_name")).filter(
        col("server").isNotNull()
        & (col("backup_finish_date") >= col("backup_start_date"))
    )


def compute_duration_quantiles(backups: DataFrame) -> DataFrame:
    """Compute p50, p95 and p99 durations per server and backup type using mergeable sketches."""
    seconds = whole_seconds_between(col("backup_start_date"), col("backup_finish_date"))
    probabilities = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    quantiles = percentile_approx(
        seconds, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        filter_timed_backups(backups)
        .groupBy("server", "backup_type")
        .agg(
            count("*").alias("backups"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def to_backup_windows(backups: DataFrame) -> DataFrame:
    """Convert each timed backup to its own busy window, as input for `merge_windows`."""
    return filter_timed_backups(backups).select(
        "server",
        col("backup_start_date").alias("window_start"),
        col("backup_finish_date").alias("window_end"),
        lit(1).cast("long").alias("backups"),
        coalesce("backup_size", lit(0)).alias("total_bytes"),
    )


def merge_windows(windows: DataFrame) -> DataFrame:
    """Merge each server's windows that overlap or are less than `QUIET_SECONDS` apart."""
    return merge_intervals(
        windows,
        ["server"],
        "window_start",
        "window_end",
        seconds_between(col("reach"), col("window_start")) >= QUIET_SECONDS,
        F.sum("backups").alias("backups"),
        F.sum("total_bytes").alias("total_bytes"),
    )
