"""Resumable purges that checkpoint their progress in a store.

Each step is idempotent: it reads the store's latest commit and is a no-op if already complete.
"""

from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64, zeroifnull

from backtrail.functions.times import UNIX_SECONDS, TickScale, retention_cutoff_literal
from backtrail.operators.counters import (
    SERIES_KEY,
    merge_summaries,
    to_reading_summaries,
)
from backtrail.operators.purge import (
    UNTIL_EMPTY,
    IdRange,
    TableLayout,
    has_tick_timestamps,
    filter_id_range,
    find_id_range,
    find_last_deleted_id,
    purge,
    assign_purge_batches,
    filter_retained_rows,
)
from backtrail.sources.store import Commit, Store

LIVE_TABLE = "counter_samples"
SCHEDULE_TABLE = "schedule"
LEDGER_TABLE = "ledger"
ARCHIVE_TABLE = "archive"
SUMMARIES_TABLE = "summaries"

UNDATED_PARTITION = "undated"


def day_partition(day: Column) -> Column:
    """Return the daily partition name for a date, or `UNDATED_PARTITION` if it is null."""
    return coalesce(day.cast("string"), lit(UNDATED_PARTITION))


def reading_day_partition(clock: TickScale = UNIX_SECONDS) -> Column:
    """Return the daily partition name for a reading, derived from its tick."""
    return day_partition(clock.day(col("tick")))


def purge_tables(
    commit: Commit,
    tables: Mapping[str, tuple[DataFrame, TableLayout]],
    end: datetime | None,
    max_iterations: int,
    batch_size: int,
    now: datetime,
) -> DataFrame:
    """Run one purge on each table, using its own column layout and tick scale.

    Write the retained rows under the table's name and return a report with one row per table.
    """
    cutoff = retention_cutoff_literal(now, end)
    reports = []
    for name, (df, layout) in tables.items():
        result = purge(df, end, max_iterations, batch_size, now, layout)
        retained_count = commit.put(name, result.survivors)
        metrics = {
            "cutoff_tick": (
                layout.clock.tick(cutoff) if has_tick_timestamps(df, layout) else None
            ),
            **result.bounds._asdict(),
            "records_deleted": df.count() - retained_count,
            "rows_left": retained_count,
            "first_id_left": F.min(layout.id_col),
        }
        metric_cols = (
            lit(value).cast("long").alias(metric) for metric, value in metrics.items()
        )
        name_col = lit(name).alias("table_name")
        reports.append(
            commit.read(name).agg(name_col, cutoff.alias("cutoff"), *metric_cols)
        )
    return reduce(DataFrame.union, reports)


def schedule_batches(
    counters: DataFrame,
    source: str,
    store: Store,
    end: datetime | None,
    batch_size: int,
    now: datetime,
    clock: TickScale = UNIX_SECONDS,
) -> None:
    """Persist the purge's id range and each batch's id bounds, unless already scheduled.

    `source` identifies the table. Ids are table-specific, so a different source raises ValueError.
    """
    if store.state.get("source", source) != source:
        raise ValueError(
            f"this purge was started on {store.state['source']}, not on {source}"
        )
    if SCHEDULE_TABLE in store:
        return
    bounds = find_id_range(counters, end, now, TableLayout(clock=clock))
    batches = (
        assign_purge_batches(filter_id_range(counters, bounds).select("id"), batch_size)
        .groupBy("batch_no")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("rows_deleted"),
            ((col("batch_no") - 1) * batch_size + count("*")).alias("records_deleted"),
        )
    )
    progress = {"batches_done": 0, "deleted_through": None, "records_deleted": 0}
    with store.commit(source=source, **bounds._asdict(), **progress) as commit:
        commit.state["batches"] = commit.put(SCHEDULE_TABLE, batches)
        commit.put(LEDGER_TABLE, commit.read(SCHEDULE_TABLE, parts=[]))


def commit_batches(store: Store, max_batches: int = UNTIL_EMPTY) -> None:
    """Delete up to `max_batches` pending batches and append their ledger rows in one commit.

    This is a logical delete: it advances the `deleted_through` watermark, which `get_remaining_rows`
    applies immediately. The table itself is rewritten only once, by `publish_remaining`.
    """
    batches_done = store.state["batches_done"]
    last_batch_no = min(batches_done + max_batches, store.state["batches"])
    if last_batch_no <= batches_done:
        return
    entries = store.read(SCHEDULE_TABLE).filter(
        col("batch_no").between(batches_done + 1, last_batch_no)
    )
    last_batch = entries.filter(col("batch_no") == last_batch_no).first()
    with store.commit(
        batches_done=last_batch_no,
        deleted_through=last_batch.last_id,
        records_deleted=last_batch.records_deleted,
    ) as commit:
        commit.append(LEDGER_TABLE, entries)


def get_remaining_rows(counters: DataFrame, store: Store) -> DataFrame:
    """Return the rows that remain after the batches committed so far."""
    return filter_retained_rows(counters, store.state["deleted_through"])


def publish_remaining(counters: DataFrame, store: Store) -> None:
    """Publish the retained rows once the last batch is committed."""
    if (
        LIVE_TABLE not in store
        and store.state["batches_done"] == store.state["batches"]
    ):
        store.publish(LIVE_TABLE, get_remaining_rows(counters, store))


def archive_range(
    counters: DataFrame,
    store: Store,
    end: datetime | None,
    now: datetime,
    clock: TickScale = UNIX_SECONDS,
) -> None:
    """Copy the purge's entire id range to an archive partitioned by day, unless already archived."""
    if ARCHIVE_TABLE not in store:
        bounds = find_id_range(counters, end, now, TableLayout(clock=clock))
        with store.commit(**bounds._asdict()) as commit:
            commit.put(
                ARCHIVE_TABLE,
                filter_id_range(counters, bounds),
                reading_day_partition(clock),
            )


def archive_and_remove(
    counters: DataFrame,
    store: Store,
    end: datetime | None,
    now: datetime,
    clock: TickScale = UNIX_SECONDS,
) -> None:
    """Archive the id range, verify that the archive matches it, then publish the retained rows."""
    archive_range(counters, store, end, now, clock)
    if LIVE_TABLE in store:
        return
    bounds = IdRange(store.state["begin_id"], store.state["end_id"])
    expected = _fingerprint(filter_id_range(counters, bounds))
    if _fingerprint(store.read(ARCHIVE_TABLE)) != expected:
        raise RuntimeError(
            "the archive does not match the rows to remove; nothing was removed"
        )
    retained_rows = filter_retained_rows(
        counters, find_last_deleted_id(counters, bounds, UNTIL_EMPTY)
    )
    store.publish(LIVE_TABLE, retained_rows, records_deleted=expected.rows)


def summarize_and_purge(
    counters: DataFrame,
    store: Store,
    end: datetime | None,
    now: datetime,
    clock: TickScale = UNIX_SECONDS,
) -> None:
    """Purge the entire id range and merge its rows into the daily summaries in one commit.

    Use the store's live table if it exists. A rerun with the same `end` and `now` is a no-op.
    """
    run_key = f"{end} at {now}"
    completed_runs = store.state.get("calls", [])
    if run_key in completed_runs:
        return
    live_rows = store.read(LIVE_TABLE) if LIVE_TABLE in store else counters
    result = purge(
        live_rows, end, UNTIL_EMPTY, now=now, layout=TableLayout(clock=clock)
    )
    deleted_by_day = dict(
        result.deleted.groupBy(reading_day_partition(clock)).count().collect()
    )
    total_deleted = store.state.get("records_deleted", 0) + sum(deleted_by_day.values())
    with store.commit(
        calls=[*completed_runs, run_key], records_deleted=total_deleted
    ) as commit:
        summaries = to_reading_summaries(result.deleted, clock)
        if SUMMARIES_TABLE in commit:
            existing_summaries = commit.read(SUMMARIES_TABLE, deleted_by_day)
            summaries = summaries.unionByName(
                existing_summaries.select(*summaries.columns)
            )
            commit.drop_parts(SUMMARIES_TABLE, deleted_by_day)
        merged = merge_summaries(summaries, [*SERIES_KEY, "sample_day"])
        commit.append(SUMMARIES_TABLE, merged, day_partition(col("sample_day")))
        commit.put(LIVE_TABLE, result.survivors)


def expire_daily_partitions(
    commit: Commit, table: str, last_expired_tick: int, clock: TickScale = UNIX_SECONDS
) -> dict[str, int]:
    """Delete expired rows from a table partitioned by day and return deleted counts per partition.

    Earlier partitions are dropped entirely, at most one is rewritten, and later ones are not read.
    """
    cutoff_day = clock.time(last_expired_tick).date()
    partition_col = reading_day_partition(clock)
    dated_partitions = (
        part for part in commit.parts(table) if part != UNDATED_PARTITION
    )
    candidates = commit.read(
        table,
        [part for part in dated_partitions if date.fromisoformat(part) <= cutoff_day],
    )
    is_expired = col("tick") <= last_expired_tick
    deleted_by_day = dict(
        candidates.filter(is_expired).groupBy(partition_col).count().collect()
    )
    retained_rows = commit.read(table, [str(cutoff_day)]).filter(~is_expired)
    commit.drop_parts(table, deleted_by_day)
    if str(cutoff_day) in deleted_by_day:
        commit.append(table, retained_rows, partition_col)
    return deleted_by_day


def summarize_partition_changes(
    deleted_by_day: Mapping[str, int], retained_rows: DataFrame, clock: TickScale
) -> DataFrame:
    """Report the deleted and retained row counts and the purge outcome for each daily partition."""
    counts = [
        (date.fromisoformat(day), row_count)
        for day, row_count in deleted_by_day.items()
    ]
    deleted_counts = retained_rows.sparkSession.createDataFrame(
        counts, "sample_day date, rows_deleted long"
    )
    rows_deleted = zeroifnull("rows_deleted")
    rows_left = zeroifnull("count")
    outcome = (
        when(rows_deleted == 0, "untouched")
        .when(rows_left == 0, "dropped")
        .otherwise("rewritten")
    )
    retained_counts = retained_rows.groupBy(
        clock.day(col("tick")).alias("sample_day")
    ).count()
    return retained_counts.join(deleted_counts, "sample_day", "full").select(
        "sample_day",
        rows_deleted.alias("rows_deleted"),
        rows_left.alias("rows_left"),
        outcome.alias("outcome"),
    )


def _fingerprint(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of the rows."""
    digest = F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    return df.agg(count("*").alias("rows"), digest.alias("digest")).first()
