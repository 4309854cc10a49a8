"""Reports on backup coverage and restore dependencies across the fleet."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from backtrail.operators import activity, horizon, protection, storage
from backtrail.operators.catalog import Catalog
from backtrail.operators.chain import get_current_bases, build_current_chains
from backtrail.operators.inventory import get_rpo_targets
from backtrail.operators.plan import get_chain_files, get_planned_files
from backtrail.plans.defaults import SNAPSHOT_TIME
from backtrail.sources.tables import cast_lsns_to_string, read_table


def chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the recovery point and restore size of each database's plan."""
    return cast_lsns_to_string(
        protection.summarize_chains(get_chain_files(Catalog.read(spark, data_dir)))
    )


def live_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List usable backups from each database's current full onward, to keep on fast storage."""
    catalog = Catalog.read(spark, data_dir)
    backups = horizon.live_backups(catalog.usable(), get_current_bases(catalog))
    output_columns = [
        "db",
        "backup_set_id",
        "backup_type",
        "backup_size",
        "horizon AS horizon_lsn",
    ]
    return cast_lsns_to_string(backups.selectExpr(*output_columns))


def recovery_point_report(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare each registered database's potential data loss at `now` with its RPO target."""
    targets = get_rpo_targets(read_table(spark, data_dir, "database_inventory"))
    return protection.compute_data_loss_exposure(
        build_current_chains(Catalog.read(spark, data_dir)).backups, targets, now
    )


def recovery_point_lapses(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return every period in which a database went without a backup for longer than its RPO."""
    targets = get_rpo_targets(read_table(spark, data_dir, "database_inventory"))
    return protection.find_rpo_violations(
        Catalog.read(spark, data_dir).usable(), targets, now
    )


def restore_test_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each plan has ever been restored and its database's last recovery time."""
    catalog = Catalog.read(spark, data_dir)
    history = read_table(spark, data_dir, "restore_history")
    return protection.compute_restore_test_coverage(
        catalog, build_current_chains(catalog).backups, history
    )


def storage_host_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plans that use each storage host and those that would break if it failed."""
    return storage.compute_host_exposure(get_chain_files(Catalog.read(spark, data_dir)))


def tape_recall_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tapes needed to restore the fleet and how many databases depend on each."""
    return storage.find_required_tapes(get_planned_files(Catalog.read(spark, data_dir)))


def backup_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up backup counts and bytes by server and day, with subtotals and the usable share."""
    return activity.rollup_backup_volume(Catalog.read(spark, data_dir))


def approx_backup_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case backup durations per server and backup type."""
    return activity.compute_duration_quantiles(Catalog.read(spark, data_dir).usable())
