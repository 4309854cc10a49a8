"""Streaming jobs for catalog changes and restore calls, which may be duplicated or out of order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by
from pyspark.sql.streaming import DataStreamWriter

from backtrail.functions.paths import Rewrites
from backtrail.operators import feed, requests
from backtrail.operators.catalog import Catalog
from backtrail.operators.scripts import PLAN_MODES, SCRIPT_MODES
from backtrail.scaling.joins import lookup_join
from backtrail.sources.scratch import ensure_row_bound, stage
from backtrail.sources.store import Commit, Store
from backtrail.sources.upsert import Upsert
from backtrail.streaming.sink import commit_each_batch

LATEST_CHANGES = "latest_changes"
QUARANTINE = "quarantine"
ANSWERED_CALLS = "answered_calls"
RESTORE_POINTS = "restore_points"
PLANNED_FULLS = "planned_fulls"
PLANS = "plans"
SCRIPTS = "scripts"


def maintain_changes(catalog_feed: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each backup's latest accepted change and add each rejected one to `quarantine` once.

    Deletes are kept as tombstones, so an older upsert that arrives late cannot recreate a backup.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        changes = stage(feed.decode_changes(batch_df))
        accepted = feed.filter_accepted_changes(changes)
        rejected = feed.filter_rejected_changes(changes)
        backup_upsert = Upsert(commit, accepted, ["backup_set_id"])
        backup_upsert.merge(LATEST_CHANGES, accepted, feed.latest_per_backup)
        Upsert(commit, rejected, ["change_id"]).insert_new(QUARANTINE, rejected)

    return commit_each_batch(catalog_feed, store, process_batch)


def answer_calls(
    restore_requests: DataFrame,
    store: Store,
    catalog: Catalog,
    rewrites: Callable[[], Rewrites],
) -> DataStreamWriter:
    """Append the plan and script for each restore call on its first delivery.

    The catalog's `restore_points` are computed once and stored, unless the catalog is sharded by
    database. A full backup is planned when a call first resolves to it, and its plan is cached in
    `planned_fulls`. The catalog must therefore not change during the lifetime of a store.
    """

    def get_restore_points(calls: DataFrame, commit: Commit) -> DataFrame:
        if catalog.sharded is not None:
            return requests.restore_points(catalog.named(calls))
        if RESTORE_POINTS not in commit:
            commit.put(RESTORE_POINTS, requests.restore_points(catalog))
        return lookup_join(commit.read(RESTORE_POINTS), calls, ["db"], "left_semi")

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        new_calls = Upsert(commit, batch_df, ["request_id"]).insert_new(
            ANSWERED_CALLS, batch_df.distinct()
        )
        has_output = col("output_mode").isin(*PLAN_MODES, *SCRIPT_MODES)
        pending_calls = stage(requests.deduplicate_calls(new_calls).filter(has_output))
        points = stage(get_restore_points(pending_calls, commit))
        calls = stage(requests.assign_fulls_to_calls(pending_calls, points))

        full_upsert = Upsert(commit, calls, ["full_set_id"])
        new_fulls = full_upsert.unknown(
            PLANNED_FULLS, calls.select("full_set_id").dropna().distinct()
        )
        new_fulls, row_bound = ensure_row_bound(new_fulls)
        if row_bound or PLANNED_FULLS not in commit:
            full_upsert.append(
                PLANNED_FULLS, requests.build_plans_per_full(catalog, points, new_fulls)
            )
        plans = stage(full_upsert.read(PLANNED_FULLS))
        commit.append(PLANS, requests.join_plans_to_calls(calls, plans))
        commit.append(
            SCRIPTS, requests.build_scripts_for_calls(calls, plans, rewrites())
        )

    return commit_each_batch(restore_requests, store, process_batch)


def summarize_answered_calls(store: Store) -> DataFrame:
    """Return each answered call's plan row count, script statement count and last plan file."""
    plan_stats = (
        store.read(PLANS)
        .groupBy("request_id")
        .agg(
            count("*").alias("plan_rows"),
            max_by("physical_file_name", "bak_id").alias("last_file_name"),
        )
    )
    script_stats = (
        store.read(SCRIPTS).groupBy("request_id").agg(count("*").alias("statements"))
    )
    return (
        store.read(ANSWERED_CALLS)
        .join(plan_stats, "request_id", "left")
        .join(script_stats, "request_id", "left")
        .fillna(0, ["plan_rows", "statements"])
        .select("request_id", "plan_rows", "statements", "last_file_name")
    )
