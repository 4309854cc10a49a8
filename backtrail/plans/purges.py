"""Retention purge jobs for the counter table.

Jobs never modify their input. Each publishes the retained rows as `counter_samples` and stores
`records_deleted` in the commit state. `clock` defines how the table's ticks are interpreted;
the minimum retention period only protects recent rows if it is set correctly.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from backtrail.functions.times import UNIX_SECONDS, TickScale, retention_cutoff_literal
from backtrail.operators import durable_purge
from backtrail.operators.counters import (
    SERIES_KEY,
    deduplicate_readings,
    mark_expired_by_policy,
    build_policy_report,
    add_db_and_sample_day,
)
from backtrail.operators.durable_purge import (
    ARCHIVE_TABLE,
    LEDGER_TABLE,
    LIVE_TABLE,
    SUMMARIES_TABLE,
)
from backtrail.operators.inventory import get_retention_policies
from backtrail.operators.purge import (
    COUNTERS_LAYOUT,
    DEFAULT_BATCH_SIZE,
    DEFAULT_ITERATIONS,
    UNTIL_EMPTY,
    TableLayout,
    purge,
)
from backtrail.operators.purge_calls import apply_calls
from backtrail.plans.defaults import (
    BACKLOG_END,
    BATCHED_PURGE_END,
    FIRST_ROLLUP_END,
    SNAPSHOT_TIME,
)
from backtrail.sources.folders import Folder
from backtrail.sources.footers import row_count
from backtrail.sources.named import is_namespace
from backtrail.sources.store import Commit, job_output
from backtrail.sources.tables import read_any_table, read_table


def counter_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end: datetime | None = None,
    max_iterations: int = DEFAULT_ITERATIONS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    now: datetime = SNAPSHOT_TIME,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Purge up to `max_iterations` batches, enforcing minimum retention; return deleted rows."""
    counters = read_table(spark, data_dir, LIVE_TABLE)
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        result = purge(
            counters, end, max_iterations, batch_size, now, TableLayout(clock=clock)
        )
        _write_retained_rows(commit, counters, result.survivors)
        return result.deleted


def counter_purge_drain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end: datetime | None = BACKLOG_END,
    now: datetime = SNAPSHOT_TIME,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Purge the entire backlog up to a cutoff in one call and return the retained rows."""
    counters = read_table(spark, data_dir, LIVE_TABLE)
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        result = purge(
            counters, end, UNTIL_EMPTY, now=now, layout=TableLayout(clock=clock)
        )
        _write_retained_rows(commit, counters, result.survivors)
        return commit.read(LIVE_TABLE)


def table_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = LIVE_TABLE,
    layout: TableLayout = COUNTERS_LAYOUT,
    end: datetime | None = None,
    max_iterations: int = DEFAULT_ITERATIONS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Purge any table with an integer id and a tick or timestamp column, and return a report.

    Enforces minimum retention. Publishes the retained rows under the input table's name and the
    report as `purges`.
    """
    tables = {table: (read_any_table(spark, data_dir, table), layout)}
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        report = durable_purge.purge_tables(
            commit, tables, end, max_iterations, batch_size, now
        )
        commit.put("purges", report)
        return commit.read("purges")


def counter_purge_in_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end: datetime | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_batches: int = UNTIL_EMPTY,
    now: datetime = SNAPSHOT_TIME,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Start or resume a batched purge, run up to `max_batches` batches and return its ledger.

    The first run pins the input, id range and batches; later runs on the same `out_dir` use only
    `max_batches`. The run that completes the purge publishes the retained rows.
    """
    counters = read_table(spark, data_dir, LIVE_TABLE)
    source = data_dir if is_namespace(data_dir) else Folder(spark, data_dir).path
    with job_output(spark, data_dir, out_dir) as store:
        durable_purge.schedule_batches(
            counters, source, store, end, batch_size, now, clock
        )
        durable_purge.commit_batches(store, max_batches)
        durable_purge.publish_remaining(counters, store)
        return store.read(LEDGER_TABLE)


def counter_purge_resumed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end: datetime | None = BATCHED_PURGE_END,
    batch_size: int = DEFAULT_BATCH_SIZE,
    now: datetime = SNAPSHOT_TIME,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Run one batch of a purge, then resume and complete it using only the persisted state."""
    with job_output(spark, data_dir, out_dir) as store:
        out_dir = store.folder.path
    counter_purge_in_batches(spark, data_dir, out_dir, end, batch_size, 1, now, clock)
    return counter_purge_in_batches(spark, data_dir, out_dir)


def counter_purge_call_sequence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Apply `purge_requests` sequentially and return their persisted `outcomes`.

    A rerun starts from the previously retained rows and applies only requests with no outcome yet.
    """
    counters = read_table(spark, data_dir, LIVE_TABLE)
    requests = read_table(spark, data_dir, "purge_requests")
    with job_output(spark, data_dir, out_dir) as store:
        if "outcomes" in store:
            counters = store.read(LIVE_TABLE)
            requests = requests.join(store.read("outcomes"), "purge_id", "left_anti")
        if "outcomes" not in store or not requests.isEmpty():
            result = apply_calls(counters, requests, clock)
            with store.commit() as commit:
                commit.append("outcomes", result.outcomes)
                _write_retained_rows(commit, counters, result.survivors)
        return store.read("outcomes")


def counter_purge_by_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Purge a day-partitioned working copy strictly by time and return a per-day summary.

    The first run creates the copy. Partitions without expired readings are not rewritten.
    """
    with job_output(spark, data_dir, out_dir) as store:
        if LIVE_TABLE not in store:
            with store.commit() as commit:
                counters = read_table(spark, data_dir, LIVE_TABLE)
                commit.put(
                    LIVE_TABLE, counters, durable_purge.reading_day_partition(clock)
                )
        cutoff_tick = (
            spark.range(1).select(clock.tick(retention_cutoff_literal(now))).first()[0]
        )
        with store.commit() as commit:
            deleted_by_day = durable_purge.expire_daily_partitions(
                commit, LIVE_TABLE, cutoff_tick, clock
            )
            commit.state["records_deleted"] = sum(deleted_by_day.values())
            commit.put(
                "days",
                durable_purge.summarize_partition_changes(
                    deleted_by_day, commit.read(LIVE_TABLE), clock
                ),
            )
        store.remove_superseded()
        return store.read("days")


def counter_purge_by_policy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Purge readings by each database's retention policy, enforcing minimum retention."""
    counters = read_table(spark, data_dir, LIVE_TABLE)
    policies = get_retention_policies(read_table(spark, data_dir, "database_inventory"))
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        flagged = mark_expired_by_policy(counters, policies, now, clock)
        _write_retained_rows(
            commit, counters, flagged.filter(~col("expired")).select(counters.columns)
        )
        commit.put("databases", build_policy_report(flagged))
        return commit.read("databases")


def counter_archive_and_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end: datetime | None = None,
    now: datetime = SNAPSHOT_TIME,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Move the purge range to a day-partitioned `archive` and return a per-day summary.

    After archiving, the job restarts from the persisted state. It detects the existing archive
    and verifies it before publishing the retained rows.
    """
    counters = read_table(spark, data_dir, LIVE_TABLE)
    with job_output(spark, data_dir, out_dir) as store:
        durable_purge.archive_range(counters, store, end, now, clock)
        reopened_store = store.reopened()
        durable_purge.archive_and_remove(counters, reopened_store, end, now, clock)
    return (
        add_db_and_sample_day(reopened_store.read(ARCHIVE_TABLE), clock)
        .groupBy("sample_day")
        .agg(
            count("*").alias("rows_archived"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def counter_rollup_and_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_end: datetime | None = FIRST_ROLLUP_END,
    now: datetime = SNAPSHOT_TIME,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Purge up to `first_end`, then up to the retention cutoff.

    The deleted rows are rolled up into daily `summaries`.
    """
    counters = read_table(spark, data_dir, LIVE_TABLE)
    with job_output(spark, data_dir, out_dir) as store:
        for end in (first_end, None):
            durable_purge.summarize_and_purge(counters, store, end, now, clock)
    return store.read(SUMMARIES_TABLE).select(
        *SERIES_KEY, "sample_day", "samples", "min_value", "max_value", "mean_value"
    )


def counter_resend_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate resent readings and return each superseded reading with its replacement."""
    counters = read_table(spark, data_dir, LIVE_TABLE)
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        result = deduplicate_readings(counters)
        commit.put(LIVE_TABLE, result.survivors)
        commit.state["records_deleted"] = commit.put("replaced", result.replaced)
        return commit.read("replaced")


def _write_retained_rows(
    commit: Commit, counters: DataFrame, retained: DataFrame
) -> None:
    commit.state["records_deleted"] = row_count(counters) - commit.put(
        LIVE_TABLE, retained
    )
