"""Data quality checks for catalog defects that silently drop backups or produce incorrect chains."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    rtrim,
    sequence,
    shiftright,
    sort_array,
    when,
)

from backtrail.functions.labels import DIFFERENTIAL, FULL, normalize_backup_type
from backtrail.operators.catalog import Catalog, filter_backup_type
from backtrail.operators.tail import LINEAGE_KEY
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import running_row_number, running
from backtrail.sources.scratch import stage

# Number of preceding full backups in the rolling median size. At least two are required.
SIZE_WINDOW_ROWS = 5


class ValidationResult(NamedTuple):
    """The valid rows of `backup_sets`, and the quarantined rows with their list of `problems`."""

    clean: DataFrame
    quarantine: DataFrame


def validate_backups(backup_sets: DataFrame, media: DataFrame) -> ValidationResult:
    """Split backups into valid and quarantined rows. Only the checked columns are shuffled."""
    join_key = ["backup_set_id"]
    checked = backup_sets.select(
        *join_key, _failed_checks(Catalog.of(backup_sets, media)).alias("problems")
    )
    invalid = stage(checked.filter(F.size("problems") > 0))
    valid = lookup_join(backup_sets, invalid, join_key, "left_anti")
    return ValidationResult(valid, lookup_join(backup_sets, invalid, join_key))


def _failed_checks(catalog: Catalog) -> Column:
    def any_null(*columns: str) -> Column:
        return greatest(*(isnull(column) for column in columns))

    named_media = catalog.media.filter(isnotnull("physical_device_name"))
    checks = {
        "no_name": coalesce(rtrim("database_name"), lit("")) == "",
        "bad_type": normalize_backup_type("backup_type").isNull(),
        "no_copy_flag": isnull("is_copy_only"),
        "no_lsn": any_null(
            "first_lsn", "last_lsn", "database_backup_lsn", "checkpoint_lsn"
        ),
        "inverted_lsn": col("first_lsn") > col("last_lsn"),
        "no_date": any_null("backup_start_date", "backup_finish_date"),
        "finish_before_start": col("backup_finish_date") < col("backup_start_date"),
        "no_file": ~catalog.has_file(named_media),
    }
    return array_compact(array(*(when(check, name) for name, check in checks.items())))


def find_incomplete_backups(catalog: Catalog, planned_backups: DataFrame) -> DataFrame:
    """Return usable backups with a missing stripe, flagging those in `planned_backups`."""
    first_family = col("first_family_number").cast("int")
    last_family = col("last_family_number").cast("int")
    striped_files = catalog.files(catalog.regular.filter(first_family < last_family))
    backups = striped_files.groupBy(
        "backup_set_id", "db", "first_family_number", "last_family_number"
    ).agg(collect_set(col("family_sequence_number").cast("int")).alias("found"))
    in_plan = planned_backups.select("backup_set_id", lit(True).alias("in_plan"))
    return (
        backups.filter(F.size("found") <= last_family - first_family)
        .join(in_plan, "backup_set_id", "left")
        .select(
            "backup_set_id",
            "db",
            (last_family - first_family + 1).alias("families_expected"),
            F.size("found").alias("families_found"),
            array_min(array_except(sequence(first_family, last_family), "found")).alias(
                "first_missing_family"
            ),
            col("in_plan").isNotNull().alias("in_plan"),
        )
    )


def find_orphan_differentials(catalog: Catalog) -> DataFrame:
    """Return usable differentials that have no usable base full backup, with the reason."""
    bases = (
        filter_backup_type(catalog.flagged, FULL)
        .groupBy("db", col("checkpoint_lsn").alias("database_backup_lsn"))
        .agg(
            F.min("backup_set_id").alias("base_set_id"),
            bool_or("usable").alias("restorable"),
        )
    )
    diffs = catalog.usable(DIFFERENTIAL).select(
        *LINEAGE_KEY, "backup_set_id", "backup_size"
    )
    reason = (
        when(isnull("database_backup_lsn"), "no_pointer")
        .when(isnull("base_set_id"), "base_missing")
        .otherwise("base_unusable")
    )
    return (
        lookup_join(diffs, bases, LINEAGE_KEY, "left")
        .filter(~coalesce("restorable", lit(False)))
        .select(
            "backup_set_id", "db", reason.alias("reason"), "base_set_id", "backup_size"
        )
    )


def get_fulls_with_size(catalog: Catalog) -> DataFrame:
    """Return the usable full backups that have a finish time and a positive size."""
    return (
        catalog.usable(FULL)
        .filter(col("backup_finish_date").isNotNull() & (col("backup_size") > 0))
        .select("db", "backup_set_id", "backup_finish_date", "backup_size")
    )


def find_size_outliers(fulls: DataFrame) -> DataFrame:
    """Return full backups below half or above twice the rolling median size of preceding ones.

    Each backup is exploded into the few windows it belongs to, which keeps every group small.
    """
    order_by = ["backup_finish_date", "backup_set_id"]
    exploded = running(
        fulls, ["db"], order_by, position=running_row_number()
    ).withColumn("distance", explode(sequence(lit(0), lit(SIZE_WINDOW_ROWS))))
    is_current = col("distance") == 0
    size = col("backup_size")
    windows = exploded.groupBy("db", col("position") + col("distance")).agg(
        F.max(when(is_current, col("backup_set_id"))).alias("backup_set_id"),
        F.max(when(is_current, size)).alias("backup_size"),
        sort_array(collect_list(when(~is_current, size))).alias("earlier"),
    )
    count = F.size("earlier")
    decimal_type = "decimal(20,0)"
    lower, upper = (
        get("earlier", shiftright(n, 1)).cast(decimal_type) for n in (count - 1, count)
    )
    median = (lower + upper) / 2
    direction = when(size.cast(decimal_type) * 2 < median, "shrunk").when(
        size > median * 2, "grown"
    )
    return windows.filter((count >= 2) & direction.isNotNull()).select(
        "backup_set_id",
        "db",
        "backup_size",
        median.cast("double").alias("usual_size"),
        direction.alias("direction"),
    )
