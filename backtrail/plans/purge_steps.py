"""Jobs that expose each intermediate step of a purge, to debug which rows it deletes and why."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from backtrail.functions.times import (
    datetime_to_tick,
    retention_cutoff_literal,
    timestamp_literal,
    retention_cutoff,
)
from backtrail.operators import purge
from backtrail.plans.defaults import SNAPSHOT_TIME
from backtrail.sources.tables import read_table, scan_counters


def counter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the counter table and validate that it has the id and time needed for purging."""
    return scan_counters(read_table(spark, data_dir, "counter_samples"))


def backup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each backup's finish time to counter table ticks, for comparison with readings."""
    tick = datetime_to_tick(col("backup_finish_date")).alias("finish_tick")
    return read_table(spark, data_dir, "backup_sets").select("backup_set_id", tick)


def cutoffs_at_backups(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the purge cutoff for each backup's finish time, after enforcing minimum retention."""
    cutoff = retention_cutoff(col("backup_finish_date"), timestamp_literal(now)).alias(
        "cutoff"
    )
    return read_table(spark, data_dir, "backup_sets").select("backup_set_id", cutoff)


def expired_readings(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the readings that are older than the retention period."""
    return purge.filter_expired(
        counter_readings(spark, data_dir), retention_cutoff_literal(now)
    )


def range_bounds(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the minimum and maximum id of the purge range."""
    bounds = purge.find_id_range(counter_readings(spark, data_dir), None, now)._asdict()
    return spark.range(1).select(
        [lit(bounds[name]).cast("long").alias(name) for name in bounds]
    )


def highest_expired_id(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the last id of the purge range, skipping files that hold only recent readings."""
    return expired_readings(spark, data_dir, now).agg(F.max("id").alias("end_id"))


def readings_in_range(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return all readings in the purge range, including unexpired ones."""
    counters = counter_readings(spark, data_dir)
    return purge.filter_id_range(counters, purge.find_id_range(counters, None, now))


def readings_by_batch(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = purge.DEFAULT_BATCH_SIZE,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return each reading in the purge range with its batch number."""
    return purge.assign_purge_batches(
        readings_in_range(spark, data_dir, now), batch_size
    )


def next_batch(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = purge.DEFAULT_BATCH_SIZE,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return the readings the next batch would delete, which have the lowest ids in the range."""
    return purge.purge(
        counter_readings(spark, data_dir), batch_size=batch_size, now=now
    ).deleted


def readings_after_range(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the readings that would remain after purging the entire range."""
    return _purge_full_range(spark, data_dir, now).survivors


def range_size(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the `records_deleted` count that purging the entire range would report."""
    return _purge_full_range(spark, data_dir, now).summary


def _purge_full_range(
    spark: SparkSession, data_dir: str, now: datetime
) -> purge.PurgeResult:
    return purge.purge(
        counter_readings(spark, data_dir), None, purge.UNTIL_EMPTY, now=now
    )
