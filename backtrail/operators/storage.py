"""Reconcile the catalog with storage scans and report the storage that restore plans depend on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from backtrail.functions.labels import DISK_CODES, FULL, TAPE_CODES
from backtrail.functions.names import normalize_name
from backtrail.functions.paths import Rewrites, extract_storage_host
from backtrail.operators.bases import CHAIN_INPUT_COLUMNS
from backtrail.operators.catalog import Catalog
from backtrail.operators.relocation import relocate
from backtrail.scaling.joins import lookup_join
from backtrail.sources.scratch import stage

MEDIA_KEY = ("media_set_id", "family_sequence_number", "mirror")


def get_stored_paths(scan: DataFrame) -> DataFrame:
    """Aggregate a storage scan by `path`. A file is `empty` only if all its rows have size 0."""
    return scan.groupBy(normalize_name("file_path").alias("path")).agg(
        count("*").alias("sightings"),
        F.max("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
        bool_and(col("size_bytes").eqNullSafe(0)).alias("empty"),
    )


def find_missing_files(files: DataFrame, scan: DataFrame) -> DataFrame:
    """Return the numbered chain files on disk devices that are missing or empty in the scan."""
    disk_files = files.filter(_is_on_disk()).select(
        "db",
        "bak_id",
        "backup_set_id",
        col("physical_device_name").alias("physical_file_name"),
        _normalized_path(),
    )
    problem = when(isnull("empty"), "missing").when(col("empty"), "empty")
    return (
        lookup_join(
            disk_files, get_stored_paths(scan).select("path", "empty"), ["path"], "left"
        )
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .drop("path", "empty")
    )


def build_verified_catalog(
    catalog: Catalog, scan: DataFrame, trusted: Column | bool = False
) -> Catalog:
    """Restrict the catalog to files present in storage and backups with all stripes present.

    Only disks are scanned, so files on other devices are assumed to exist, as are media rows
    matching `trusted`.
    """
    non_empty_paths = (
        get_stored_paths(scan).filter(~col("empty")).select("path", "empty")
    )
    available_media = stage(
        lookup_join(
            catalog.kept_media.select("*", _normalized_path()),
            non_empty_paths,
            ["path"],
            "left",
        )
        .filter(~_is_on_disk() | isnotnull("empty") | trusted)
        .drop("path", "empty")
    )
    expected_stripes = (
        col("last_family_number").cast("int") - col("first_family_number") + 1
    )
    complete_backups = (
        catalog.join_backup_media(catalog.regular, available_media)
        .groupBy(*CHAIN_INPUT_COLUMNS)
        .agg(count_distinct("family_sequence_number").alias("found"))
        .filter(col("found") == expected_stripes)
        .drop("found")
    )
    return Catalog(stage(complete_backups), available_media, all_usable=True)


def find_orphan_files(scan: DataFrame, media: DataFrame) -> DataFrame:
    """Return the stored paths that no media row references."""
    catalog_paths = media.select(_normalized_path()).distinct()
    return get_stored_paths(scan).drop("empty").join(catalog_paths, "path", "left_anti")


def compute_host_exposure(files: DataFrame) -> DataFrame:
    """Count each storage host's chain files, its databases and the chains its loss would break."""
    host = col("host")
    stripes = (
        files.withColumn("host", extract_storage_host(col("physical_device_name")))
        .groupBy("db", "backup_set_id", "family_sequence_number")
        .agg(
            collect_list(host).alias("mirror_hosts"),
            ((count(host) == count("*")) & (F.min(host) == F.max(host))).alias(
                "one_place"
            ),
        )
    )
    return (
        stripes.withColumn("host", explode("mirror_hosts"))
        .groupBy("host", "db")
        .agg(count("*").alias("files"), bool_or("one_place").alias("broken"))
        .groupBy("host")
        .agg(
            F.sum("files").alias("files"),
            count("*").alias("dbs_using"),
            count_if("broken").alias("dbs_broken"),
        )
    )


def find_required_tapes(files: DataFrame) -> DataFrame:
    """Aggregate numbered chain files by tape into usage counts and the earliest chain position."""
    return (
        files.filter(col("device_type").isin(*TAPE_CODES))
        .groupBy(*MEDIA_KEY)
        .agg(
            count("*").alias("backups"),
            count_if(col("backup_type") == FULL).alias("fulls"),
            count_distinct("db").alias("dbs"),
            F.min("bak_id").alias("first_needed"),
        )
    )


def relocate_media(media: DataFrame, rewrites: Rewrites) -> DataFrame:
    """Add the rewritten `new_path` and a `rules_applied` count to every media row."""
    with_new_path = media.withColumn("new_path", col("physical_device_name"))
    return relocate(with_new_path, "new_path", rewrites, count_as="rules_applied")


def _is_on_disk() -> Column:
    return coalesce(col("device_type").isin(*DISK_CODES), lit(False))


def _normalized_path() -> Column:
    return normalize_name("physical_device_name").alias("path")
