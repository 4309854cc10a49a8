"""Aggregations and cleanup operations that support purging the counter table."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    isnull,
    lit,
    max_by,
    percentile_approx,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from backtrail.functions.names import normalize_name
from backtrail.functions.times import (
    DAY_SECONDS,
    MIN_RETENTION_DAYS,
    UNIX_SECONDS,
    TickScale,
    retention_cutoff_literal,
    timestamp_literal,
    whole_seconds_between,
)
from backtrail.operators.activity import QUANTILE_ACCURACY
from backtrail.operators.purge import TableLayout, filter_id_range, find_id_range
from backtrail.scaling.ids import assign_id_blocks, ids_at_ranks, integer_array
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import running_max, running_in_blocks
from backtrail.sources.scratch import stage

SERIES_KEY = ("db", "object_name", "counter_name")

# A reading is late if it lags the maximum tick of the preceding readings by more than this.
LATE_SECONDS = 60

# HyperLogLog sketches use 2**14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14


class DeduplicationResult(NamedTuple):
    """The duplicates superseded by a later resend, and the deduplicated table."""

    replaced: DataFrame
    survivors: DataFrame


def add_db_and_sample_day(
    counters: DataFrame, clock: TickScale = UNIX_SECONDS
) -> DataFrame:
    """Add each reading's `db` and `sample_day`."""
    return counters.withColumns(
        {"db": normalize_name("database_name"), "sample_day": clock.day(col("tick"))}
    )


def finite_value() -> Column:
    """Return `counter_value`, or null if it is infinite or NaN."""
    value = col("counter_value")
    return when(F.abs(value) < float("inf"), value)


def find_unexpired_in_range(
    counters: DataFrame, now: datetime, clock: TickScale = UNIX_SECONDS
) -> DataFrame:
    """Return unexpired rows that an id range purge would delete, with a `seconds_early` column."""
    seconds_early = (
        col("tick") - clock.tick(retention_cutoff_literal(now))
    ) * clock.tick_seconds
    in_range = filter_id_range(
        counters, find_id_range(counters, None, now, TableLayout(clock=clock))
    )
    return in_range.filter(isnull("tick") | (seconds_early > 0)).withColumn(
        "seconds_early", seconds_early
    )


def mark_expired_by_policy(
    counters: DataFrame,
    policies: DataFrame,
    now: datetime,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Add `db`, its effective `retention_days` and an `expired` flag to each reading."""
    readings = counters.withColumn("db", normalize_name("database_name"))
    retention_days = greatest("retention_days", lit(MIN_RETENTION_DAYS))
    elapsed = whole_seconds_between(
        timestamp_literal(clock.epoch), timestamp_literal(now)
    )
    cutoff_tick = floor(
        (elapsed - retention_days.cast("long") * DAY_SECONDS) / clock.tick_seconds
    )
    return lookup_join(readings, policies, ["db"], "left", salt_by=["id"]).select(
        *readings.columns,
        retention_days.alias("retention_days"),
        coalesce(col("tick") <= cutoff_tick, lit(False)).alias("expired"),
    )


def build_policy_report(flagged_readings: DataFrame) -> DataFrame:
    """Summarize the expired and retained rows from `mark_expired_by_policy` per database."""
    is_retained = ~col("expired")
    return flagged_readings.groupBy("db", "retention_days").agg(
        count_if("expired").alias("rows_deleted"),
        count_if(is_retained).alias("rows_left"),
        F.min(when(is_retained, col("tick"))).alias("oldest_tick_left"),
    )


def deduplicate_readings(counters: DataFrame) -> DeduplicationResult:
    """Deduplicate readings by series and tick, keeping the row with the highest id."""
    dedup_keys = [*SERIES_KEY, "tick"]
    readings = (
        add_db_and_sample_day(counters)
        .select(*dedup_keys, "id", "counter_value")
        .dropna(subset=dedup_keys)
    )
    duplicate_groups = (
        readings.groupBy(*dedup_keys)
        .agg(
            count("*").alias("copies"),
            F.max("id").alias("kept_id"),
            max_by("counter_value", "id").alias("kept_value"),
        )
        .filter(col("copies") > 1)
    )
    value_changed = ~col("counter_value").eqNullSafe(col("kept_value"))
    replaced = stage(
        lookup_join(readings, duplicate_groups, dedup_keys)
        .filter(col("id") != col("kept_id"))
        .select("id", "kept_id", value_changed.alias("value_changed"))
    )
    return DeduplicationResult(
        replaced, lookup_join(counters, replaced, ["id"], "left_anti")
    )


def compute_lateness(counters: DataFrame) -> DataFrame:
    """Compute lateness per database, measured against the running maximum tick in id order."""
    readings = (
        add_db_and_sample_day(counters)
        .select("id", "tick", "db")
        .filter(isnotnull("tick"))
    )
    with_max_tick = running_in_blocks(
        assign_id_blocks(readings, "id"), [], ["id"], clock=running_max("tick")
    )
    lag = col("clock") - col("tick")
    return with_max_tick.groupBy("db").agg(
        count("*").alias("samples"),
        count_if(lag > LATE_SECONDS).alias("late_rows"),
        count_if(lag > DAY_SECONDS).alias("day_late_rows"),
        F.max(lag).alias("max_lag_seconds"),
    )


def to_reading_summaries(
    counters: DataFrame, clock: TickScale = UNIX_SECONDS
) -> DataFrame:
    """Convert each reading to a single-sample partial aggregate for `merge_summaries`."""
    value = finite_value()
    return add_db_and_sample_day(counters, clock).select(
        *SERIES_KEY,
        "sample_day",
        lit(1).alias("samples"),
        col("id").alias("last_id"),
        value.alias("min_value"),
        value.alias("max_value"),
        value.alias("value_sum"),
        value.isNotNull().cast("int").alias("value_count"),
    )


def merge_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge summaries per group and compute `mean_value`. The result can be merged again."""
    return summaries.groupBy(*by).agg(
        F.sum("samples").alias("samples"),
        F.max("last_id").alias("last_id"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("value_sum").alias("value_sum"),
        F.sum("value_count").alias("value_count"),
        try_divide(F.sum("value_sum"), F.sum("value_count")).alias("mean_value"),
    )


def compute_value_quantiles(counters: DataFrame) -> DataFrame:
    """Compute the approximate median and p95 of finite values per database and counter."""
    quantiles = percentile_approx("counter_value", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        add_db_and_sample_day(counters.filter(finite_value().isNotNull()))
        .groupBy("db", "counter_name")
        .agg(
            count("*").alias("samples"),
            quantiles[0].alias("p50_value"),
            quantiles[1].alias("p95_value"),
        )
    )


def estimate_series_per_day(counters: DataFrame) -> DataFrame:
    """Estimate distinct series per day and over the retention period ending on that day.

    Only one sketch per task and day is shuffled, and the window processes one row per day.
    """
    daily_sketches = (
        add_db_and_sample_day(counters)
        .dropna(subset=[*SERIES_KEY, "sample_day"])
        .groupBy("sample_day")
        .agg(
            count("*").alias("samples"),
            hll_sketch_agg(xxhash64(*SERIES_KEY), SKETCH_BITS).alias("sketch"),
        )
    )
    retention_window = Window.orderBy(unix_date("sample_day")).rangeBetween(
        1 - MIN_RETENTION_DAYS, 0
    )
    sketches = collect_list("sketch").over(retention_window)
    merged_sketch = aggregate(
        "sketches", col("sketch"), lambda acc, sketch: hll_union(acc, sketch)
    )
    return daily_sketches.withColumn("sketches", sketches).select(
        "sample_day",
        "samples",
        hll_sketch_estimate("sketch").alias("day_series"),
        hll_sketch_estimate(merged_sketch).alias("retained_series"),
    )


def compute_slice_bounds(in_range: DataFrame, num_slices: int) -> DataFrame:
    """Split an id range into slices of near-equal row count and return each `upper_id`."""
    if num_slices < 1:
        raise ValueError(f"there must be at least one slice: {num_slices}")
    row_count = in_range.count()
    ranks = (
        [
            -(-slice_no * row_count // num_slices)
            for slice_no in range(1, num_slices + 1)
        ]
        if row_count
        else []
    )
    id_by_rank = ids_at_ranks(in_range, "id", ranks)
    bounds = in_range.sparkSession.tvf.posexplode(
        integer_array([id_by_rank[rank] for rank in ranks])
    )
    return bounds.select(
        (col("pos") + 1).alias("slice_no"),
        col("col").alias("upper_id"),
        lit(row_count).cast("long").alias("range_rows"),
    )


def find_heavy_hitters(counters: DataFrame, min_percent: float) -> DataFrame:
    """Return databases that hold at least `min_percent` of the readings with a non-null `db`.

    Counts are aggregated map-side, so exact counting shuffles about as little data as a sketch.
    """
    db_counts = stage(
        add_db_and_sample_day(counters).dropna(subset=["db"]).groupBy("db").count()
    )
    total_rows = db_counts.agg(F.sum("count")).scalar()
    return db_counts.select(
        "db", col("count").alias("estimated_rows"), total_rows.alias("total_rows")
    ).filter(col("estimated_rows") * 100 >= col("total_rows") * min_percent)
