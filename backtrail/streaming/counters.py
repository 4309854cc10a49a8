"""Streaming jobs that maintain tables from counter readings, including arbitrarily late ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from backtrail.functions.times import DAY_SECONDS, MIN_RETENTION_DAYS
from backtrail.operators.counters import merge_summaries, to_reading_summaries
from backtrail.operators.durable_purge import (
    LIVE_TABLE,
    day_partition,
    expire_daily_partitions,
    reading_day_partition,
)
from backtrail.sources.scratch import inherit_row_bound
from backtrail.sources.store import Commit, Store
from backtrail.sources.upsert import Upsert
from backtrail.streaming.sink import commit_each_batch

DAILY_SUMMARIES = "daily_summaries"
DAILY_KEY = ("sample_day", "db", "counter_name")


def retain_recent(counter_samples: DataFrame, store: Store) -> DataStreamWriter:
    """Retain readings within the retention period of the maximum tick seen, partitioned by day.

    The store's state tracks that tick as `clock`, along with the cumulative `records_deleted`.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        max_tick = greatest(F.max("tick"), lit(commit.state.get("clock")))
        num_input, clock = batch_df.agg(count("*"), max_tick).first()
        num_deleted = commit.state.get("records_deleted", 0)
        if clock is not None:
            cutoff_tick = clock - MIN_RETENTION_DAYS * DAY_SECONDS
            batch_df = batch_df.filter(isnull("tick") | (col("tick") > cutoff_tick))
            if LIVE_TABLE in commit:
                num_deleted += sum(
                    expire_daily_partitions(commit, LIVE_TABLE, cutoff_tick).values()
                )
        num_retained = commit.append(LIVE_TABLE, batch_df, reading_day_partition())
        commit.state.update(
            clock=clock, records_deleted=num_deleted + num_input - num_retained
        )

    return commit_each_batch(counter_samples, store, process_batch)


def summarize_daily(counter_samples: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain a summary per day, database and counter. Each batch rewrites only affected days."""
    merge_daily = partial(merge_summaries, by=DAILY_KEY)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        summaries = inherit_row_bound(
            batch_df, merge_daily(to_reading_summaries(batch_df))
        )
        day_upsert = Upsert(
            commit, summaries, ["sample_day"], day_partition(col("sample_day"))
        )
        day_upsert.merge(DAILY_SUMMARIES, summaries, merge_daily)

    return commit_each_batch(
        counter_samples.filter(isnotnull("tick")), store, process_batch
    )
