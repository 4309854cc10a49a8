"""Validate restore history against the backup chain rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from backtrail.functions.labels import CHAIN_TYPES, DIFFERENTIAL, FULL, LOG
from backtrail.functions.names import normalize_name
from backtrail.operators.catalog import filter_backup_type
from backtrail.scaling.joins import salted_join
from backtrail.scaling.running import running_max, running

_BACKUP_ATTRIBUTES = (
    "db",
    "backup_type",
    "first_lsn",
    "last_lsn",
    "checkpoint_lsn",
    "database_backup_lsn",
)


def audit_restores(history: DataFrame, backups: DataFrame) -> DataFrame:
    """Assign a `verdict` to each restore, in `restore_id` order per non-null `destination`.

    The verdict is `unknown` if the catalog has no matching full, differential or log backup, and
    `full` for a full backup. Any other restore is `not_waiting` unless the previous one ran without
    recovery. In that case it is `linked` if it continues the previous backup, otherwise `unlinked`.
    `base_restore_id` is the full restore that starts an unbroken sequence of links of any length.
    """
    chain_backups = filter_backup_type(backups, *CHAIN_TYPES).filter(isnotnull("db"))
    destination = normalize_name("destination_name").alias("destination")
    normalized_history = history.select(
        "restore_id", destination, "backup_set_id", "with_recovery"
    )
    restores = salted_join(
        normalized_history.filter(isnotnull("destination")),
        chain_backups.select("backup_set_id", *_BACKUP_ATTRIBUTES),
        ["backup_set_id"],
        "left",
    )
    partition_cols = ["destination"]
    order_cols = ["restore_id"]
    previous_agg = running_max(
        struct("restore_id", "with_recovery", *_BACKUP_ATTRIBUTES), inclusive=False
    )
    with_previous = running(restores, partition_cols, order_cols, previous=previous_agg)

    backup_type = col("backup_type")
    previous = col("previous")
    follows_base_full = (previous["backup_type"] == FULL) & (
        previous["checkpoint_lsn"] == col("database_backup_lsn")
    )
    covers_previous_lsn = previous["last_lsn"].between(
        col("first_lsn"), col("last_lsn")
    )
    continues_chain = ((backup_type == DIFFERENTIAL) & follows_base_full) | (
        (backup_type == LOG) & covers_previous_lsn
    )
    verdict = (
        when(backup_type.isNull(), "unknown")
        .when(backup_type == FULL, "full")
        .when(~previous["with_recovery"].eqNullSafe(False), "not_waiting")
        .when((previous["db"] == col("db")) & continues_chain, "linked")
        .otherwise("unlinked")
    )
    base_restore_id = when(verdict == "full", col("restore_id")).alias(
        "base_restore_id"
    )
    sequence_start = when(verdict != "linked", struct("restore_id", base_restore_id))
    return running(
        with_previous, partition_cols, order_cols, origin=running_max(sequence_start)
    ).select(
        "restore_id",
        *partition_cols,
        "backup_set_id",
        verdict.alias("verdict"),
        "origin.base_restore_id"
    )
