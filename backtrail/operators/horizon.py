"""Prune backup history to the backups that the current restore chains can still use.

A database's `horizon` is the lower of two LSNs: the checkpoint of its full backup and the base LSN.
Its live backups are that full, the differentials based at or after the horizon, and the logs that
end at or after it. They produce the same chain as the complete history. This still holds when
backups are added, unless the new backups lower the horizon.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from backtrail.functions.labels import DIFFERENTIAL, FULL, LOG
from backtrail.operators.bases import get_latest_full_and_diff, add_base_lsn
from backtrail.operators.catalog import filter_backup_type
from backtrail.scaling.joins import lookup_join
from backtrail.sources.scratch import (
    ensure_row_bound,
    stage,
    stage_with_subsets,
    mark_as_view,
)


def live_backups(usable: DataFrame, bases: DataFrame) -> DataFrame:
    """Filter usable backups to the live ones and add their `horizon`, given one base per `db`.

    A database without a base has no live backups. If its horizon is null, only its full is live.
    """
    with_horizon = lookup_join(
        usable, _compute_horizons(bases), ["db"], salt_by=["backup_set_id"]
    )
    return with_horizon.filter(_is_live()).drop("full_set_id")


def merge_new_backups(
    live: DataFrame,
    new_backups: DataFrame,
    load_history: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge previous `live_backups` with new usable backups into a set sufficient for planning.

    `load_history` returns all earlier usable backups for a DataFrame of `db` values. It is called
    only for databases that get their first horizon or a lower one, and skipped if there are none.
    The result is read several times, so the required new and historical rows are staged.
    """
    combined = live.unionByName(new_backups, allowMissingColumns=True)
    bases = add_base_lsn(
        get_latest_full_and_diff(filter_backup_type(combined, FULL, DIFFERENTIAL))
    )
    previous_horizons = live.groupBy("db").agg(F.min("horizon").alias("kept_from"))
    needs_backfill = _is_before_retained_range(col("horizon"))
    horizons, backfill_dbs = stage_with_subsets(
        _compute_horizons(bases).join(previous_horizons, "db", "left"), needs_backfill
    )
    # A historical differential can lower the horizon again, so a backfilled database needs all its
    # new backups and all previously pruned ones.
    with_horizon = lookup_join(new_backups, horizons, ["db"], salt_by=["backup_set_id"])
    added = with_horizon.filter(_is_live() | needs_backfill).select(
        *new_backups.columns
    )
    if ensure_row_bound(backfill_dbs)[1]:
        history = lookup_join(
            load_history(backfill_dbs), backfill_dbs, ["db"], salt_by=["backup_set_id"]
        )
        added = added.union(
            history.filter(_is_before_retained_range(_max_live_horizon())).select(
                *new_backups.columns
            )
        )
    return live.select(*new_backups.columns).union(stage(added))


def _compute_horizons(bases: DataFrame) -> DataFrame:
    horizons = bases.selectExpr(
        "db",
        "`full`.backup_set_id AS full_set_id",
        "least(`full`.checkpoint_lsn, base_lsn) AS horizon",
    )
    return mark_as_view(bases, horizons)


def _max_live_horizon() -> Column:
    """Return the highest horizon at which a differential or log is live, or null for a full."""
    backup_type = col("backup_type")
    database_backup_lsn = col("database_backup_lsn")
    return when(backup_type == LOG, col("last_lsn")).when(
        backup_type == DIFFERENTIAL, database_backup_lsn
    )


def _is_live() -> Column:
    return (col("backup_set_id") == col("full_set_id")) | (
        _max_live_horizon() >= col("horizon")
    )


def _is_before_retained_range(lsn: Column) -> Column:
    return lsn.isNotNull() & (isnull("kept_from") | (lsn < col("kept_from")))
