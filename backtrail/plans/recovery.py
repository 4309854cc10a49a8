"""Alternatives to the current restore plan: point-in-time, fallback and lowest-cost restores."""

from pyspark.sql import DataFrame, SparkSession

from backtrail.functions.labels import FULL
from backtrail.operators import branches, roll_forward, scripts
from backtrail.operators.bases import filter_max_full_date, backup_struct
from backtrail.operators.catalog import Catalog
from backtrail.operators.chain import build_chains_from_fulls, build_current_chains
from backtrail.operators.irreplaceable import find_irreplaceable_backups
from backtrail.operators.protection import find_recoverable_periods
from backtrail.operators.reach import compute_chain_reach, list_differential_candidates
from backtrail.operators.requests import deduplicate_calls
from backtrail.sources.script_files import write_script
from backtrail.sources.store import job_output
from backtrail.sources.tables import cast_lsns_to_string, read_table


def point_in_time_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backups to restore for each request that specifies a point in time."""
    requests = deduplicate_calls(read_table(spark, data_dir, "restore_requests"))
    steps = roll_forward.build_point_in_time_steps(
        Catalog.read(spark, data_dir), requests
    )
    return steps.drop("db", "stop_at")


def point_in_time_script(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate point-in-time restore scripts, including recovery only if the target is reached."""
    catalog = Catalog.read(spark, data_dir)
    requests = deduplicate_calls(read_table(spark, data_dir, "restore_requests"))
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        steps = roll_forward.build_point_in_time_steps(catalog, requests)
        return write_script(
            commit, scripts.build_point_in_time_script(catalog, steps), "request_id"
        )


def recovery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's point-in-time recovery windows."""
    return cast_lsns_to_string(find_recoverable_periods(Catalog.read(spark, data_dir)))


def fallback_restore_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fallback chain for each database, in case its latest full backup is unreadable."""
    return roll_forward.build_fallback_steps(Catalog.read(spark, data_dir))


def standby_catchup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending log backups for each standby database, in restore order."""
    history = read_table(spark, data_dir, "restore_history")
    return roll_forward.build_standby_steps(Catalog.read(spark, data_dir), history)


def standby_catchup_script(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate the statements that bring each standby database up to date without recovering it."""
    catalog = Catalog.read(spark, data_dir)
    history = read_table(spark, data_dir, "restore_history")
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        steps = roll_forward.build_standby_steps(catalog, history)
        return write_script(
            commit, scripts.build_standby_script(catalog, steps), "destination"
        )


def single_branch_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each plan to a single restorable sequence, without dead-end forks or duplicates."""
    return branches.select_furthest_branch(
        build_current_chains(Catalog.read(spark, data_dir))
    )


def restore_reach_per_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the furthest recovery point reachable from each full backup in the history."""
    catalog = Catalog.read(spark, data_dir)
    full_backups = filter_max_full_date(catalog.usable(FULL)).select(
        "db", backup_struct().alias("full")
    )
    return cast_lsns_to_string(
        compute_chain_reach(build_chains_from_fulls(catalog, full_backups))
    )


def differential_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each selected full backup's differentials with their recovery point and restore size."""
    return cast_lsns_to_string(
        list_differential_candidates(Catalog.read(spark, data_dir))
    )


def irreplaceable_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backups that are single points of failure for their database's latest recovery point."""
    return cast_lsns_to_string(
        find_irreplaceable_backups(Catalog.read(spark, data_dir))
    )


def cheapest_restore_path(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the backup sequence that reaches the furthest recovery point with the fewest bytes.

    Publishes a `summary` and the `steps` of one optimal sequence per database.
    """
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        paths = branches.find_cheapest_paths(Catalog.read(spark, data_dir))
        commit.put("steps", paths.steps)
        commit.put("summary", cast_lsns_to_string(paths.summary))
        return commit.read("summary")
