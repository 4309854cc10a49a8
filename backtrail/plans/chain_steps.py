"""Expose each restore planning step as a table, to debug where a backup is filtered out."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from backtrail.functions.labels import (
    CHAIN_TYPES,
    DIFFERENTIAL,
    FULL,
    LOG,
    label_device_type,
    label_restore_type,
)
from backtrail.functions.statements import script_recovery
from backtrail.operators import bases, plan, tail
from backtrail.operators.catalog import (
    FILE_KEY,
    Catalog,
    filter_backup_type,
    filter_copy_only,
)
from backtrail.operators.chain import build_current_chains
from backtrail.operators.inventory import get_rpo_targets
from backtrail.operators.scripts import render_step_statement
from backtrail.operators.storage import relocate_media
from backtrail.plans.defaults import MAX_FULL_DATE
from backtrail.sources.tables import cast_lsns_to_string, read_rewrites, read_table

_BACKUP_COLUMNS = ("backup_set_id", "db", "backup_type")


def backup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planner's input: every backup with its `db` and normalized type."""
    return cast_lsns_to_string(Catalog.read(spark, data_dir).backups)


def media_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file and device in the catalog, using the declared schema."""
    return read_table(spark, data_dir, "backup_media")


def registered_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backups of databases in the inventory, matched by normalized name."""
    registered_dbs = get_rpo_targets(read_table(spark, data_dir, "database_inventory"))
    return (
        Catalog.read(spark, data_dir)
        .only(registered_dbs)
        .backups.select(*_BACKUP_COLUMNS)
    )


def scheduled_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backups explicitly marked as not copy-only."""
    return filter_copy_only(Catalog.read(spark, data_dir).backups).select(
        *_BACKUP_COLUMNS
    )


def whole_database_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full, differential and log backups, excluding partial and unknown types."""
    return filter_backup_type(
        Catalog.read(spark, data_dir).backups, *CHAIN_TYPES
    ).select(*_BACKUP_COLUMNS)


def kept_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the media rows that reference a real file or device."""
    return Catalog.read(spark, data_dir).kept_media


def restore_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every backup with its restore statement type."""
    label = label_restore_type(col("backup_type")).alias("restore_type")
    return Catalog.read(spark, data_dir).backups.select(*_BACKUP_COLUMNS, label)


def device_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every media row with its device type label."""
    label = label_device_type(col("device_type"))
    return media_families(spark, data_dir).withColumn("device_label", label)


def rewritten_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview every media row's path after applying `path_rewrites`, without writing anything."""
    relocated = relocate_media(
        media_families(spark, data_dir), read_rewrites(spark, data_dir)
    )
    return relocated.drop("rules_applied")


def backup_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stripes of all backups, including unusable ones."""
    catalog = Catalog.read(spark, data_dir)
    stripes = catalog.join_backup_media(catalog.backups, catalog.media)
    return stripes.select(*FILE_KEY, "db", "physical_device_name")


def candidate_fulls(
    spark: SparkSession, data_dir: str, max_full_date: date | None = MAX_FULL_DATE
) -> DataFrame:
    """Return the usable full backups that started on or before `max_full_date`."""
    fulls = bases.filter_max_full_date(
        Catalog.read(spark, data_dir).usable(FULL), max_full_date
    )
    return fulls.select("db", "backup_set_id", "backup_start_date")


def latest_fulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's latest usable full backup, which starts its plan."""
    return _select_chosen_backup(
        bases.get_latest_full(Catalog.read(spark, data_dir).usable(FULL)), "full"
    )


def full_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each latest full backup's checkpoint LSN, which its differentials must reference."""
    fulls = bases.get_latest_full(Catalog.read(spark, data_dir).usable(FULL))
    return cast_lsns_to_string(
        bases.add_full_checkpoint_lsn(fulls).select("db", "checkpoint_lsn")
    )


def matching_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all usable differentials based on their database's latest full backup."""
    catalog = Catalog.read(spark, data_dir)
    fulls = bases.get_latest_full(catalog.usable(FULL))
    diffs = bases.join_diff_to_full(catalog.usable(DIFFERENTIAL), fulls)
    return diffs.select("db", "backup_set_id", "backup_finish_date")


def latest_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differential selected for each plan, if any."""
    return _select_chosen_backup(_load_full_diff_pairs(spark, data_dir), "diff")


def base_lsns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSN each database is restored to before any log is applied."""
    return cast_lsns_to_string(
        bases.add_base_lsn(_load_full_diff_pairs(spark, data_dir)).select(
            "db", "base_lsn"
        )
    )


def covering_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate first logs: those that contain their database's base LSN."""
    candidates = bases.filter_covering_logs(
        build_current_chains(Catalog.read(spark, data_dir)).logs
    )
    return cast_lsns_to_string(candidates.select("db", "backup_set_id", "base_lsn"))


def first_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first log of each plan, if any."""
    return _select_chosen_backup(
        build_current_chains(Catalog.read(spark, data_dir)).first_logs, "first_log"
    )


def seed_lsns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end LSN of each first log, where the tail must start."""
    seeds = build_current_chains(Catalog.read(spark, data_dir)).seeds
    return cast_lsns_to_string(seeds.select("db", "seed_lsn"))


def advancing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable logs with `first_lsn < last_lsn`, which are eligible for a tail."""
    logs = tail.filter_empty_logs(Catalog.read(spark, data_dir).usable(LOG))
    return cast_lsns_to_string(
        logs.select("db", "backup_set_id", "first_lsn", "last_lsn")
    )


def anchor_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs that start exactly where a first log ends."""
    chains = build_current_chains(Catalog.read(spark, data_dir))
    return tail.join_log_anchor(chains.logs, chains.seeds).select("db", "backup_set_id")


def tail_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs in each chain's tail, with their LSN ranges."""
    tails = build_current_chains(Catalog.read(spark, data_dir)).tails
    return cast_lsns_to_string(
        tails.select("db", "backup_set_id", "first_lsn", "last_lsn")
    )


def tail_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth of every log in a tail; branches of a fork share the same levels."""
    tails = build_current_chains(Catalog.read(spark, data_dir)).tails
    return tails.select("db", "backup_set_id", "log_level")


def chain_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every backup in each chain, with the planning stage that selected it."""
    backups = build_current_chains(Catalog.read(spark, data_dir)).backups
    return backups.select(*_BACKUP_COLUMNS, "stage")


def file_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every planned file in its chain."""
    return plan.get_planned_files(Catalog.read(spark, data_dir)).select(
        "db", "bak_id", *FILE_KEY
    )


def stripe_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every planned file among those with the same stripe number."""
    files = plan.get_planned_files(Catalog.read(spark, data_dir))
    return files.select("db", "restore_order", *FILE_KEY)


def plan_in_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the current plans in chain order, without writing anything."""
    return plan.sort_plan(plan.restore_plan(Catalog.read(spark, data_dir)))


def plan_in_script_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current plans sorted by `restore_order`, which shows where stripe counts vary."""
    return plan.sort_plan(
        plan.restore_plan(Catalog.read(spark, data_dir)), "restore_order"
    )


def database_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restore statement for each planned full or differential backup file."""
    return _build_statements(spark, data_dir, "Database")


def log_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restore statement for each planned log file."""
    return _build_statements(spark, data_dir, "Log")


def recovery_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery statement that brings each database in the catalog online."""
    databases = Catalog.read(spark, data_dir).databases
    return databases.withColumn("statement", script_recovery(col("db")))


def _load_full_diff_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return bases.get_latest_full_and_diff(
        Catalog.read(spark, data_dir).usable(FULL, DIFFERENTIAL)
    )


def _select_chosen_backup(df: DataFrame, backup_column: str) -> DataFrame:
    with_backup = df.filter(isnotnull(backup_column))
    return with_backup.select(
        "db", f"{backup_column}.backup_set_id", f"{backup_column}.backup_finish_date"
    )


def _build_statements(
    spark: SparkSession, data_dir: str, restore_type: str
) -> DataFrame:
    plan_df = plan.restore_plan(Catalog.read(spark, data_dir))
    return plan_df.filter(col("restore_type") == restore_type).select(
        "db", "bak_id", render_step_statement(col("db")).alias("statement")
    )
