"""Audit jobs that detect problems before they cause a restore to fail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from backtrail.functions.labels import LOG
from backtrail.operators import log_health, validation
from backtrail.operators.catalog import Catalog, scan_backup_sets
from backtrail.operators.chain import build_current_chains
from backtrail.operators.overwrites import find_overwritten_files
from backtrail.operators.plan import get_planned_files
from backtrail.operators.protection import classify_stop_reasons
from backtrail.operators.restore_audit import audit_restores
from backtrail.operators.storage import find_missing_files
from backtrail.operators.tail import join_log_successor, contract_linear_segments
from backtrail.sources.store import job_output
from backtrail.sources.tables import cast_lsns_to_string, read_table


def catalog_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the catalog and return one row per backup and failed check.

    Publishes valid rows as `clean` and invalid rows, with their problems, as `quarantine`.
    """
    backup_sets = read_table(spark, data_dir, "backup_sets")
    media = read_table(spark, data_dir, "backup_media")
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        clean, quarantine = validation.validate_backups(backup_sets, media)
        commit.put("clean", clean)
        commit.put("quarantine", quarantine)
        return commit.read("quarantine").select(
            "backup_set_id", explode("problems").alias("problem"), "database_name"
        )


def chain_stop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each database's chain ends, since a broken chain otherwise ends silently."""
    catalog = Catalog.read(spark, data_dir)
    return classify_stop_reasons(build_current_chains(catalog), catalog.databases)


def log_successor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every log in the history with its successors in the same lineage."""
    return cast_lsns_to_string(
        join_log_successor(Catalog.read(spark, data_dir).usable(LOG))
    )


def log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find LSN ranges that no usable log covers and count the discarded logs overlapping each."""
    catalog = Catalog.read(spark, data_dir)
    gaps = log_health.find_gaps(catalog.usable(LOG))
    return cast_lsns_to_string(
        log_health.count_discarded_logs(gaps, catalog.discarded(LOG))
    )


def log_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, forked or overlapping logs, which make a restore sequence ambiguous."""
    return log_health.find_overlaps(Catalog.read(spark, data_dir).usable(LOG))


def unbroken_log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the log history into contiguous runs, with the LSN and time range of each."""
    return cast_lsns_to_string(
        log_health.find_contiguous_runs(Catalog.read(spark, data_dir).usable(LOG))
    )


def log_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each log history as linear segments to show where it forks or breaks."""
    return cast_lsns_to_string(
        contract_linear_segments(Catalog.read(spark, data_dir).usable(LOG))
    )


def incomplete_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find otherwise usable backups with a missing stripe, flagging those used by a plan."""
    catalog = Catalog.read(spark, data_dir)
    return validation.find_incomplete_backups(
        catalog, build_current_chains(catalog).backups
    )


def orphan_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differentials that cannot be restored because their base is missing or unusable."""
    return validation.find_orphan_differentials(Catalog.read(spark, data_dir))


def plan_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned disk files that are missing or empty in the storage scan."""
    scan = read_table(spark, data_dir, "storage_files")
    return find_missing_files(get_planned_files(Catalog.read(spark, data_dir)), scan)


def full_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually large or small full backups, so a restore can start from an earlier one."""
    return validation.find_size_outliers(
        validation.get_fulls_with_size(Catalog.read(spark, data_dir))
    )


def overwritten_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files overwritten by a later backup, flagging those still used by a plan."""
    catalog = Catalog.read(spark, data_dir)
    return find_overwritten_files(catalog, build_current_chains(catalog).backups)


def restore_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each recorded restore for an unbroken sequence from a full backup; explain failures."""
    backups = scan_backup_sets(read_table(spark, data_dir, "backup_sets"))
    return audit_restores(read_table(spark, data_dir, "restore_history"), backups)
