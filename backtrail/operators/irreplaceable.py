"""Find single points of failure: backups whose loss would lower a database's recoverable LSN.

A restore sequence starts from a full, or a full and its differential, then applies logs to the end
of their contiguous LSN range. A higher start LSN never yields a lower end LSN. The only candidates
are therefore the backups needed for the highest start, and the logs that are the sole coverage of
some LSN between that start and its end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from backtrail.functions.labels import DIFFERENTIAL, FULL, LOG
from backtrail.operators.catalog import Catalog, filter_backup_type
from backtrail.operators.log_health import covered_stretches
from backtrail.operators.tail import LINEAGE_KEY, filter_empty_logs
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import join_max_as_of, running, running_sum
from backtrail.sources.scratch import inherit_row_bound, stage, mark_as_view

_COLUMNS = ("backup_set_id", "db", "backup_type", "end_lsn", "end_lsn_without")


def find_irreplaceable_backups(catalog: Catalog) -> DataFrame:
    """Return each irreplaceable backup with its database's `end_lsn` and nullable `end_lsn_without`."""
    lsn_columns = ["first_lsn", "last_lsn", "checkpoint_lsn"]
    usable = catalog.usable().filter(isnotnull("last_lsn"))
    backups = stage(
        usable.select(*LINEAGE_KEY, "backup_set_id", "backup_type", *lsn_columns)
    )
    logs = filter_empty_logs(mark_as_view(backups, filter_backup_type(backups, LOG)))
    covered_ranges = covered_stretches(logs).select(
        "db", col("first_lsn").alias("start"), col("last_lsn").alias("covered_to")
    )
    scenarios = stage(
        join_max_as_of(
            _get_highest_start_lsns(backups),
            covered_ranges,
            ["db"],
            "start",
            "covered_to",
        ).withColumn("end_lsn_without", greatest("start", "covered_to"))
    )
    baseline = scenarios.filter(isnull("backup_set_id"))
    recovery_ranges = mark_as_view(
        scenarios,
        baseline.select("db", "start", col("end_lsn_without").alias("end_lsn")),
    )
    bases = lookup_join(scenarios.drop("start"), recovery_ranges, ["db"])
    irreplaceable_bases = bases.filter(
        ~col("end_lsn_without").eqNullSafe(col("end_lsn"))
    )
    return irreplaceable_bases.select(*_COLUMNS).union(
        _find_sole_covering_logs(logs, recovery_ranges).select(*_COLUMNS)
    )


def _get_highest_start_lsns(backups: DataFrame) -> DataFrame:
    """Return the highest `start` per `db`, both overall and with each of its dependencies removed."""
    starts = _get_start_dependencies(backups)
    highest = starts.groupBy("db").agg(
        F.max(struct("start", "needs"))["needs"].alias("losses")
    )
    loss_scenarios = concat("losses", array(lit(None)))
    needs_lost_backup = coalesce(array_contains("needs", col("lost")), lit(False))
    return (
        lookup_join(starts, inherit_row_bound(backups, highest), ["db"])
        .withColumn("lost", explode(loss_scenarios))
        .groupBy("db", "lost.backup_set_id", "lost.backup_type")
        .agg(F.max(when(~needs_lost_backup, col("start"))).alias("start"))
    )


def _get_start_dependencies(backups: DataFrame) -> DataFrame:
    """Return each `start` LSN with the backups it depends on in `needs`.

    A differential depends on its full unless another full has the same checkpoint LSN.
    """

    def build_backup_ref(id_column: str, backup_type: str) -> Column:
        return struct(
            col(id_column).alias("backup_set_id"), lit(backup_type).alias("backup_type")
        )

    fulls = filter_backup_type(backups, FULL)
    start = col("last_lsn").alias("start")
    checkpoints = fulls.groupBy(
        "db", col("checkpoint_lsn").alias("database_backup_lsn")
    ).agg(count("*").alias("fulls"), F.min("backup_set_id").alias("full_set_id"))
    diffs = filter_backup_type(backups, DIFFERENTIAL)
    diff = build_backup_ref("backup_set_id", DIFFERENTIAL)
    full = build_backup_ref("full_set_id", FULL)
    dependencies = when(col("fulls") == 1, array(diff, full)).otherwise(array(diff))
    diff_starts = lookup_join(
        diffs, inherit_row_bound(backups, checkpoints), LINEAGE_KEY
    ).select("db", start, dependencies)
    full_starts = fulls.select(
        "db", start, array(build_backup_ref("backup_set_id", FULL)).alias("needs")
    )
    return full_starts.union(diff_starts)


def _find_sole_covering_logs(logs: DataFrame, recovery_ranges: DataFrame) -> DataFrame:
    """Find logs that are the sole coverage of some LSN in the recovery range.

    A sweep-line scan counts the open logs at each LSN. Where only one is open, the running sum of
    ids equals its id.
    """
    logs_in_range = lookup_join(logs, recovery_ranges, ["db"]).filter(
        "last_lsn > start AND first_lsn < end_lsn"
    )
    lsn = when(col("change") > 0, greatest("first_lsn", "start")).otherwise(
        col("last_lsn")
    )
    deltas = (
        logs_in_range.withColumn("change", explode(lit([1, -1])))
        .groupBy("db", "end_lsn", lsn.alias("lsn"))
        .agg(
            F.sum("change").alias("logs"),
            F.sum(col("change") * col("backup_set_id").cast("decimal(20,0)")).alias(
                "ids"
            ),
        )
    )
    return (
        running(
            deltas,
            ["db"],
            ["lsn"],
            open_logs=running_sum("logs"),
            open_ids=running_sum("ids"),
        )
        .filter("open_logs = 1")
        .groupBy(col("open_ids").cast("long").alias("backup_set_id"), "db", "end_lsn")
        .agg(F.min("lsn").alias("end_lsn_without"))
        .withColumn("backup_type", lit(LOG))
    )
