"""Streaming jobs that process all available input, then return the table they maintain.

With a `landing_dir`, a job ingests the files that have arrived under `<landing_dir>/<table>`
since its last run on the same `out_dir`. Without one, it reads the table's files directly from
`data_dir`. Either may be `tables:<namespace>`, to stream appends from named tables. To run
continuously, start the writers in `backtrail.streaming` with a trigger.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from backtrail.operators.catalog import Catalog
from backtrail.operators.durable_purge import LIVE_TABLE
from backtrail.operators.feed import DELETE
from backtrail.plans.changes import OUTPUT_FIELDS
from backtrail.sources.named import is_namespace, get_table_location
from backtrail.sources.store import Store, job_output
from backtrail.sources.tables import (
    cast_lsns_to_string,
    namespace_table_name,
    read_rewrites,
    read_stream,
    read_table,
)
from backtrail.streaming import backups, counters, messages


def stream_usable_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Join backups to their files as both arrive on separate streams."""
    tables = ["backup_sets", "backup_media"]
    store = _run_available_now(
        spark, data_dir, out_dir, landing_dir, tables, backups.match_files
    )
    return store.read(backups.USABLE_FILES)


def stream_restore_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update each database's restore plan as backups are recorded."""
    build_writer = partial(
        backups.maintain_plans, media=read_table(spark, data_dir, "backup_media")
    )
    store = _run_available_now(
        spark, data_dir, out_dir, landing_dir, ["backup_sets"], build_writer
    )
    return store.read(backups.PLAN)


def stream_log_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Open an alert for each log chain gap, and retract it when late-arriving logs fill the gap."""
    build_writer = partial(
        backups.maintain_gap_alerts, media=read_table(spark, data_dir, "backup_media")
    )
    store = _run_available_now(
        spark, data_dir, out_dir, landing_dir, ["backup_sets"], build_writer
    )
    return cast_lsns_to_string(store.read(backups.ALERTS))


def stream_backup_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Track each server's backup windows to find idle periods for purges and restore drills."""
    build_writer = backups.maintain_windows
    store = _run_available_now(
        spark, data_dir, out_dir, landing_dir, ["backup_sets"], build_writer
    )
    return store.read(backups.WINDOWS)


def stream_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert each changed backup's latest state, handling duplicate and out-of-order events."""
    build_writer = messages.maintain_changes
    store = _run_available_now(
        spark, data_dir, out_dir, landing_dir, ["catalog_feed"], build_writer
    )
    is_deleted = (col("status") == DELETE).alias("deleted")
    latest_changes = store.read(messages.LATEST_CHANGES)
    return cast_lsns_to_string(
        latest_changes.select(
            "backup_set_id", "change_id", is_deleted, "media_set_id", *OUTPUT_FIELDS
        )
    )


def stream_restore_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Process each incoming restore request once and return the size of each response."""
    catalog = Catalog.read(spark, data_dir)
    load_rewrites = partial(read_rewrites, spark, data_dir)
    build_writer = partial(
        messages.answer_calls, catalog=catalog, rewrites=load_rewrites
    )
    store = _run_available_now(
        spark, data_dir, out_dir, landing_dir, ["restore_requests"], build_writer
    )
    return messages.summarize_answered_calls(store)


def stream_counter_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Apply a rolling retention period to counter samples as they stream in."""
    build_writer = counters.retain_recent
    return _run_available_now(
        spark, data_dir, out_dir, landing_dir, ["counter_samples"], build_writer
    ).read(LIVE_TABLE)


def stream_counter_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain daily counter summaries per database, so that raw samples can be purged later."""
    build_writer = counters.summarize_daily
    store = _run_available_now(
        spark, data_dir, out_dir, landing_dir, ["counter_samples"], build_writer
    )
    metric_columns = ["samples", "last_id", "mean_value", "max_value"]
    return store.read(counters.DAILY_SUMMARIES).select(
        *counters.DAILY_KEY, *metric_columns
    )


def _run_available_now(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    landing_dir: str | None,
    tables: Sequence[str],
    build_writer: Callable[..., DataStreamWriter],
) -> Store:
    source = landing_dir or data_dir
    with job_output(spark, data_dir, out_dir) as store:
        if is_namespace(source):
            _pin_source_locations(
                store, [namespace_table_name(source, table) for table in tables]
            )
        streams = [read_stream(spark, source, table) for table in tables]
        build_writer(*streams, store).trigger(
            availableNow=True
        ).start().awaitTermination()
        return store


def _pin_source_locations(store: Store, table_names: Sequence[str]) -> None:
    """Record the source table locations on the first run and raise if they later change.

    A stream tracks progress by file, so it would ingest a rewritten table a second time.
    """
    locations = [get_table_location(store.spark, name) for name in table_names]
    if None in locations:
        raise ValueError(
            f"a stream cannot follow the view {table_names[locations.index(None)]}"
        )
    if "locations" not in store.state:
        with store.commit(locations=locations):
            pass
    if store.state["locations"] != locations:
        raise ValueError(
            f"{' or '.join(table_names)} has been rewritten; follow it into a new store"
        )
