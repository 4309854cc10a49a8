"""Read-only jobs that estimate the size and side effects of a purge."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from backtrail.functions.times import UNIX_SECONDS, TickScale, retention_cutoff_literal
from backtrail.operators import counters, purge_calls
from backtrail.operators.purge import (
    TableLayout,
    filter_expired,
    filter_id_range,
    find_id_range,
)
from backtrail.plans.defaults import SNAPSHOT_TIME
from backtrail.sources.tables import read_table


def purge_dry_run(
    spark: SparkSession, data_dir: str, clock: TickScale = UNIX_SECONDS
) -> DataFrame:
    """Preview the effective cutoff, id range and row counts of each purge request in isolation."""
    requests = read_table(spark, data_dir, "purge_requests")
    return purge_calls.preview_calls(
        _readings(spark, data_dir), requests, clock
    ).select(
        "purge_id",
        "cutoff",
        "cutoff_tick",
        "expired_rows",
        "begin_id",
        "end_id",
        "range_rows",
        "would_delete",
    )


def purge_backlog_by_day(
    spark: SparkSession, data_dir: str, clock: TickScale = UNIX_SECONDS
) -> DataFrame:
    """Count the rows and default-size batches to purge for each possible cutoff day."""
    return purge_calls.compute_daily_backlog(_readings(spark, data_dir), clock)


def purge_unexpired_rows(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Return the unexpired readings that a purge by id range would delete."""
    return counters.find_unexpired_in_range(_readings(spark, data_dir), now, clock)


def counter_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far id order deviates from time order, to check if an id range purge is safe."""
    return counters.compute_lateness(_readings(spark, data_dir))


def approx_purge_slices(
    spark: SparkSession,
    data_dir: str,
    slices: int = 16,
    now: datetime = SNAPSHOT_TIME,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Split the purge id range into roughly equal slices, one per maintenance window."""
    readings = _readings(spark, data_dir)
    in_range = filter_id_range(
        readings, find_id_range(readings, None, now, TableLayout(clock=clock))
    )
    return counters.compute_slice_bounds(in_range, slices)


def approx_expired_value_quantiles(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Estimate value quantiles of each database's expired readings, as a pre-purge baseline."""
    expired = filter_expired(
        _readings(spark, data_dir),
        retention_cutoff_literal(now),
        TableLayout(clock=clock),
    )
    return counters.compute_value_quantiles(expired)


def approx_series_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series per day and per retention period."""
    return counters.estimate_series_per_day(_readings(spark, data_dir))


def approx_heavy_databases(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find heavy-hitter databases in the counter table, as candidates for shorter retention."""
    return counters.find_heavy_hitters(_readings(spark, data_dir), min_percent)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_samples")
