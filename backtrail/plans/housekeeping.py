"""Catalog and storage maintenance jobs. They list backup files but never delete them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backtrail.operators import obsolete, storage
from backtrail.operators.relocation import compute_rule_usage
from backtrail.plans.defaults import SNAPSHOT_TIME
from backtrail.sources.scratch import stage
from backtrail.sources.store import job_output
from backtrail.sources.tables import read_rewrites, read_table


def obsolete_backups(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the backups that are not needed for any restore within the retention period."""
    flagged = obsolete.mark_obsolete(*_read_catalog_tables(spark, data_dir), now)
    return flagged.filter("obsolete").select(
        "backup_set_id", "db", "anchor_set_id", "media_set_id", "backup_size"
    )


def deletable_backup_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Publish a `deletion_manifest` of the storage files that contain only obsolete backups."""
    storage_files = read_table(spark, data_dir, "storage_files")
    with job_output(spark, data_dir, out_dir) as store:
        deletable = obsolete.find_deletable_files(
            *_read_catalog_tables(spark, data_dir), storage_files, now
        )
        return store.publish("deletion_manifest", deletable)


def catalog_history_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Remove obsolete backups and their media from the catalog.

    Both tables are published in one commit, whose state records the number of rows deleted from
    each. Returns the remaining usage of each media set.
    """
    tables = _read_catalog_tables(spark, data_dir)
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        trimmed = obsolete.trim_catalog(*tables, now)
        for name, original, retained in zip(trimmed._fields, tables, trimmed):
            commit.state[f"{name}_deleted"] = original.count() - commit.put(
                name, retained
            )
        return obsolete.count_media_set_usage(
            commit.read("backup_sets"), commit.read("backup_media")
        )


def orphan_storage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage files that are not in the catalog and so cannot be used by any plan."""
    storage_files = read_table(spark, data_dir, "storage_files")
    return storage.find_orphan_files(
        storage_files, read_table(spark, data_dir, "backup_media")
    )


def relocated_media_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish `backup_media` with paths rewritten after a migration and return the changes."""
    media = read_table(spark, data_dir, "backup_media")
    old_path = col("physical_device_name")
    new_path = col("new_path")
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        relocated = stage(storage.relocate_media(media, read_rewrites(spark, data_dir)))
        updated = relocated.withColumn("physical_device_name", new_path).select(
            media.columns
        )
        changes = relocated.filter(old_path != new_path).select(
            *storage.MEDIA_KEY, old_path.alias("old_path"), new_path, "rules_applied"
        )
        commit.put("backup_media", updated)
        commit.put("changes", changes)
        return commit.read("changes")


def _read_catalog_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "backup_sets"), read_table(
        spark, data_dir, "backup_media"
    )


def rewrite_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths each rule rewrites, to find unused or shadowed rules before a migration."""
    paths = read_table(spark, data_dir, "backup_media").select("physical_device_name")
    rules = read_table(spark, data_dir, "path_rewrites")
    return compute_rule_usage(paths, rules, read_rewrites(spark, data_dir))
