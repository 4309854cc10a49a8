"""Backup retention: identify backups that no restore within the retention period can need."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, lit

from backtrail.functions.labels import FULL
from backtrail.functions.names import normalize_name
from backtrail.functions.times import retention_cutoff_literal
from backtrail.operators.bases import get_latest_full
from backtrail.operators.catalog import Catalog
from backtrail.operators.storage import get_stored_paths
from backtrail.scaling.joins import lookup_join


class TrimmedCatalog(NamedTuple):
    """Both catalog tables, with their original columns."""

    backup_sets: DataFrame
    backup_media: DataFrame


def mark_obsolete(
    backup_sets: DataFrame, backup_media: DataFrame, now: datetime
) -> DataFrame:
    """Add `db`, `anchor_set_id` and an `obsolete` flag to `backup_sets`.

    A database's anchor is its latest usable full backup finished by the retention cutoff.
    A backup is obsolete only if it precedes the anchor in both finish time and LSN.
    """
    finish_time = col("backup_finish_date")
    fulls = Catalog.of(backup_sets, backup_media).usable(FULL)
    anchor_candidates = fulls.filter(finish_time <= retention_cutoff_literal(now))
    anchors = get_latest_full(anchor_candidates).select(
        "db",
        col("full.backup_set_id").alias("anchor_set_id"),
        col("full.backup_finish_date").alias("anchor_finish"),
        col("full.first_lsn").alias("anchor_lsn"),
    )
    precedes_anchor = (finish_time < col("anchor_finish")) & (
        col("last_lsn") < col("anchor_lsn")
    )
    normalized = backup_sets.withColumn("db", normalize_name("database_name"))
    return lookup_join(
        normalized, anchors, ["db"], "left", salt_by=["backup_set_id"]
    ).select(
        *normalized.columns,
        "anchor_set_id",
        coalesce(precedes_anchor, lit(False)).alias("obsolete")
    )


def find_deletable_files(
    backup_sets: DataFrame, backup_media: DataFrame, scan: DataFrame, now: datetime
) -> DataFrame:
    """Return the stored paths that contain one or more backups, all of them obsolete."""
    path_usage = (
        Catalog.of(backup_sets, backup_media)
        .join_backup_media(mark_obsolete(backup_sets, backup_media, now), backup_media)
        .select(
            normalize_name("physical_device_name").alias("path"),
            "backup_set_id",
            "obsolete",
        )
        .distinct()
        .groupBy("path")
        .agg(count("*").alias("backups"), bool_and("obsolete").alias("deletable"))
    )
    return (
        path_usage.filter("deletable")
        .join(get_stored_paths(scan), "path")
        .select("path", "backups", "size_bytes")
    )


def trim_catalog(
    backup_sets: DataFrame, backup_media: DataFrame, now: datetime
) -> TrimmedCatalog:
    """Remove obsolete backups, and the media sets used only by them, from the catalog."""
    flagged = mark_obsolete(backup_sets, backup_media, now)
    unused_media_sets = (
        flagged.groupBy("media_set_id")
        .agg(bool_and("obsolete").alias("unused"))
        .filter("unused")
    )
    return TrimmedCatalog(
        flagged.filter(~col("obsolete")).select(*backup_sets.columns),
        backup_media.join(unused_media_sets, "media_set_id", "left_anti"),
    )


def count_media_set_usage(backup_sets: DataFrame, backup_media: DataFrame) -> DataFrame:
    """Count the backups and files of each media set found in either table."""
    references = backup_sets.select("media_set_id", lit(True).alias("is_backup")).union(
        backup_media.select("media_set_id", lit(False))
    )
    return references.groupBy("media_set_id").agg(
        count_if("is_backup").alias("backups_left"),
        count_if(~col("is_backup")).alias("files_left"),
    )
