"""Select the start of a restore: a full backup, its differential and the first log after them.

A selected backup is stored as one struct of `BACKUP_COLUMNS`. Every selection is an aggregation, so
each task shuffles only its best candidate, regardless of how many backups a database has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    isnotnull,
    max_by,
    struct,
    when,
)

from backtrail.functions.labels import DIFFERENTIAL, FULL
from backtrail.scaling.intervals import min_covering_value
from backtrail.scaling.joins import lookup_join
from backtrail.sources.scratch import ensure_row_bound, inherit_row_bound, mark_as_view

BACKUP_COLUMNS = (
    "backup_set_id",
    "media_set_id",
    "backup_type",
    "first_family_number",
    "last_family_number",
    "first_lsn",
    "last_lsn",
    "database_backup_lsn",
    "checkpoint_lsn",
    "backup_finish_date",
    "backup_size",
)
CHAIN_INPUT_COLUMNS = ("db", *BACKUP_COLUMNS, "is_copy_only", "backup_start_date")


def backup_struct() -> Column:
    """Return the current row's `BACKUP_COLUMNS` as a struct."""
    return expr(f"struct({', '.join(BACKUP_COLUMNS)})")


def lowest_id_tiebreaker() -> Column:
    """Return a key that is greatest for the lowest id. Unlike negation, NOT cannot overflow."""
    return bitwise_not("backup_set_id").alias("inverse_id")


def recency() -> Column:
    """Return a key that is greatest for the latest finish, then the lowest id. Nulls sort first."""
    return struct("backup_finish_date", lowest_id_tiebreaker())


def filter_max_full_date(
    fulls: DataFrame, max_full_date: date | None = None
) -> DataFrame:
    """Keep fulls started on or before `max_full_date`. Null start dates are always excluded."""
    return fulls.filter(_started_by(max_full_date))


def get_latest_full(fulls: DataFrame, max_full_date: date | None = None) -> DataFrame:
    """Return the last `full` to finish per `db`, among those started by `max_full_date`."""
    candidates = filter_max_full_date(fulls, max_full_date)
    return candidates.groupBy("db").agg(
        max_by(backup_struct(), recency()).alias("full")
    )


def add_full_checkpoint_lsn(fulls: DataFrame) -> DataFrame:
    """Add each `full`'s `checkpoint_lsn`, the join key for its differentials."""
    return fulls.withColumn("checkpoint_lsn", col("full.checkpoint_lsn"))


def get_latest_diff(diffs: DataFrame) -> DataFrame:
    """Return the last `diff` to finish per `db` and referenced `checkpoint_lsn`."""
    return diffs.groupBy("db", col("database_backup_lsn").alias("checkpoint_lsn")).agg(
        max_by(backup_struct(), recency()).alias("diff")
    )


def join_diff_to_full(diffs: DataFrame, fulls: DataFrame) -> DataFrame:
    """Keep the differentials based on one of `fulls`, which has columns `db` and `full`."""
    full_keys = fulls.select(
        "db", col("full.checkpoint_lsn").alias("database_backup_lsn")
    )
    join_keys = full_keys.columns
    return lookup_join(
        diffs,
        mark_as_view(fulls, full_keys),
        join_keys,
        "left_semi",
        salt_by=["backup_set_id"],
    )


def with_latest_diff(fulls: DataFrame, diffs: DataFrame) -> DataFrame:
    """Add the latest `diff` for each `full`, or null if it has none."""
    (fulls, _), join_keys = ensure_row_bound(fulls), ["db", "checkpoint_lsn"]
    latest = inherit_row_bound(fulls, get_latest_diff(join_diff_to_full(diffs, fulls)))
    joined = lookup_join(
        add_full_checkpoint_lsn(fulls), latest, join_keys, "left"
    ).drop("checkpoint_lsn")
    return inherit_row_bound(fulls, joined)


def get_latest_full_and_diff(
    backups: DataFrame, max_full_date: date | None = None
) -> DataFrame:
    """Compute `get_latest_full` and `with_latest_diff` in one pass over fulls and differentials."""
    backup_type = col("backup_type")
    checkpoint_lsn = when(backup_type == FULL, col("checkpoint_lsn")).otherwise(
        col("database_backup_lsn")
    )

    def get_latest_backup(condition: Column) -> Column:
        return max_by(backup_struct(), when(condition, recency()))

    pairs = backups.groupBy("db", checkpoint_lsn).agg(
        get_latest_backup((backup_type == FULL) & _started_by(max_full_date)).alias(
            "full"
        ),
        get_latest_backup(
            (backup_type == DIFFERENTIAL) & checkpoint_lsn.isNotNull()
        ).alias("diff"),
    )
    return (
        pairs.filter(isnotnull("full"))
        .select("db", "full", "diff", "full.backup_finish_date", "full.backup_set_id")
        .groupBy("db")
        .agg(max_by(struct("full", "diff"), recency()).alias("pair"))
        .select("db", "pair.*")
    )


def add_base_lsn(pairs: DataFrame) -> DataFrame:
    """Add `base_lsn`, the last LSN after restoring the `full` and its `diff`, if any."""
    return pairs.withColumn("base_lsn", coalesce("diff", "full")["last_lsn"])


def filter_logs_from_base(logs: DataFrame, bases: DataFrame) -> DataFrame:
    """Join logs to their database's single `base_lsn` and keep those that end at or after it."""
    return (
        lookup_join(logs, bases, ["db"], salt_by=["backup_set_id"])
        .filter(col("last_lsn") >= col("base_lsn"))
        .selectExpr("db", *BACKUP_COLUMNS, "base_lsn")
    )


def filter_covering_logs(candidate_logs: DataFrame) -> DataFrame:
    """Keep the `filter_logs_from_base` rows whose inclusive LSN range contains `base_lsn`."""
    return candidate_logs.filter(
        col("base_lsn").between(col("first_lsn"), col("last_lsn"))
    )


def first_log(candidate_logs: DataFrame) -> DataFrame:
    """Return `base_lsn` and `first_log`, the covering log that finished first, for each `db`."""
    return (
        filter_covering_logs(candidate_logs.filter(isnotnull("db")))
        .groupBy("db")
        .agg(
            F.min("base_lsn").alias("base_lsn"),
            F.min(_finish_order_struct())["backup"].alias("first_log"),
        )
    )


def get_first_log_per_base(logs: DataFrame, bases: DataFrame) -> DataFrame:
    """Find `first_log` for any number of bases per database, avoiding a many-to-many join."""
    covering_logs = min_covering_value(
        mark_as_view(bases, bases.select("db", col("base_lsn").alias("point"))),
        logs.select(
            "db",
            col("first_lsn").alias("low"),
            col("last_lsn").alias("high"),
            _finish_order_struct().alias("value"),
        ),
        ["db"],
    )
    return covering_logs.select(
        "db", col("point").alias("base_lsn"), col("value.backup").alias("first_log")
    )


def _started_by(max_date: date | None) -> Column:
    start = col("backup_start_date")
    return start.isNotNull() if max_date is None else start.cast("date") <= max_date


def _finish_order_struct() -> Column:
    return struct(
        "backup_finish_date", "backup_set_id", backup_struct().alias("backup")
    )
