"""Tests for purge edge cases and the state persisted across interruptions and reruns."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, collect_list, expr

from backtrail.functions.times import EPOCH, TickScale
from backtrail.operators import durable_purge
from backtrail.operators.durable_purge import ARCHIVE_TABLE, LIVE_TABLE, SUMMARIES_TABLE
from backtrail.operators.purge import TableLayout, purge, assign_purge_batches
from backtrail.operators.purge_calls import apply_calls, preview_calls
from backtrail.plans import purge_planning, purges
from backtrail.plans.defaults import SNAPSHOT_TIME
from backtrail.sources.schemas import schema_ddl
from backtrail.sources.store import Store
from backtrail.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.fleet import arrow_table, write_tables

LAST_EXPIRED_TICK = 1_705_406_400
SIX_ROWS = {n: n for n in range(1, 7)}


def make_counter_rows(ticks):
    return [
        {"id": row_id, "tick": tick, "counter_name": "size_kb"}
        for row_id, tick in ticks.items()
    ]


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


@pytest.fixture(scope="module")
def all_ids(fleet):
    return sorted(row["id"] for row in fleet.tables[LIVE_TABLE])


@pytest.mark.parametrize(
    ("ticks", "cutoff", "batch_size", "iterations", "deleted"),
    [
        pytest.param(SIX_ROWS, 5, 2, 2, [1, 2, 3, 4], id="budget runs out"),
        pytest.param(SIX_ROWS, 5, 2, 9, [1, 2, 3, 4, 5], id="range runs out"),
        pytest.param(
            {1: 1, 2: 9, 3: None, 4: 2, 5: 9}, 2, 9, 1, [1, 2, 3, 4], id="unexpired"
        ),
        pytest.param({1: 1, 2: 9}, 1, 9, 1, [], id="single row"),
        pytest.param({1: 5, 2: 6}, 1, 9, 1, [], id="nothing expired"),
        pytest.param(SIX_ROWS, 5, 9, 0, [], id="no iterations"),
        pytest.param(SIX_ROWS, 5, 0, 9, [], id="empty batches"),
        pytest.param({10: 1, 20: 2, 35: 3, 70: 9}, 3, 2, 1, [10, 20], id="sparse ids"),
    ],
)
def test_purge(table, ticks, cutoff, batch_size, iterations, deleted):
    end_time = EPOCH + timedelta(seconds=cutoff)
    result = purge(
        table(LIVE_TABLE, make_counter_rows(ticks)),
        end_time,
        iterations,
        batch_size,
        SNAPSHOT_TIME,
    )
    assert ids(result.deleted) == deleted
    assert ids(result.survivors) == [
        row_id for row_id in ticks if row_id not in deleted
    ]


def test_rejects_negative_batch_size(table):
    with pytest.raises(ValueError, match="negative"):
        purge(table(LIVE_TABLE, []), batch_size=-1)


def test_purge_supports_custom_id_and_timestamp_columns(spark):
    events_df = spark.range(30).select(
        col("id").alias("event no"),
        expr("TIMESTAMP_NTZ '2024-01-01 12:00:00' + make_dt_interval(id)").alias("at"),
    )
    result = purge(events_df, now=SNAPSHOT_TIME, layout=TableLayout("event no", "at"))
    assert collect_sorted_rows(result.summary) == [(16,)]


def test_retention_guard_applies_with_custom_tick_scale(spark, tmp_path):
    tick_scale = TickScale(datetime(2000, 1, 1), 60)
    cutoff_tick = 12_645_360
    assert tick_scale.time(cutoff_tick) == SNAPSHOT_TIME - timedelta(days=16)
    ticks = {
        1: cutoff_tick - 1440,
        2: cutoff_tick,
        3: cutoff_tick + 1,
        4: cutoff_tick + 9999,
    }
    purge_request = {"purge_id": 1, "run_at": SNAPSHOT_TIME}
    data_dir = write_tables(
        tmp_path / "in",
        counter_samples=make_counter_rows(ticks),
        purge_requests=[purge_request],
    )
    for variant in ("drain", "in_batches", "call_sequence", "by_time", "by_policy"):
        out_dir = str(tmp_path / variant)
        getattr(purges, f"counter_purge_{variant}")(
            spark, data_dir, out_dir, clock=tick_scale
        )
        assert ids(Store(spark, out_dir).read(LIVE_TABLE)) == (
            [*ticks] if variant == "drain" else [3, 4]
        )
    archived_df = purges.counter_archive_and_purge(spark, data_dir, clock=tick_scale)
    assert [str(day) for (day,) in collect_sorted_rows(archived_df, "sample_day")] == [
        "2024-01-15",
        "2024-01-16",
    ]
    preview_df = purge_planning.purge_dry_run(spark, data_dir, tick_scale)
    assert collect_sorted_rows(preview_df, "cutoff_tick", "would_delete") == [
        (cutoff_tick, 2)
    ]
    with pytest.raises(ValueError, match="positive"):
        TickScale(tick_seconds=0)


def test_preview_scales_to_many_requests(spark, table):
    requests_df = spark.range(150_000).selectExpr(
        "id AS purge_id",
        "TIMESTAMP_NTZ '2024-02-01' AS run_at",
        "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, id) AS end_datetime",
        "1 AS max_iterations",
        "400 AS batch_size",
    )
    previews_df = preview_calls(
        table(LIVE_TABLE, make_counter_rows({n: 200 * n for n in range(1, 501)})),
        requests_df,
    )
    expected_expr = "if(purge_id < 400, 0, least(purge_id div 200, 400))"
    assert previews_df.filter(f"would_delete = {expected_expr}").count() == 150_000


def test_batches_are_assigned_in_id_order_regardless_of_gaps(table):
    counters_df = table(
        LIVE_TABLE, make_counter_rows(dict.fromkeys([-5, 1, 2, 10**9, 10**12], 0))
    )
    batches_df = assign_purge_batches(counters_df, batch_size=2, max_iterations=2)
    assert collect_sorted_rows(batches_df, "id", "batch_no") == [
        (-5, 1),
        (1, 1),
        (2, 2),
        (10**9, 2),
    ]


def test_purge_output_can_be_input_to_next_purge(spark, fleet_dir, tmp_path, all_ids):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    assert (
        ids(purges.counter_purge(spark, fleet_dir, first_dir, batch_size=5))
        == all_ids[:5]
    )
    assert (
        ids(purges.counter_purge(spark, first_dir, second_dir, batch_size=3))
        == all_ids[5:8]
    )
    store = Store(spark, second_dir)
    assert (ids(store.read(LIVE_TABLE)), store.state["records_deleted"]) == (
        all_ids[8:],
        3,
    )


def test_batched_purge_resumes_with_original_id_range(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in", counter_samples=make_counter_rows(SIX_ROWS | {7: 2**31 - 1})
    )
    counters_df = read_table(spark, data_dir, LIVE_TABLE)
    end_time = EPOCH + timedelta(seconds=5)
    partial_df = purges.counter_purge_in_batches(
        spark, data_dir, out_dir, end_time, 2, max_batches=2
    )
    assert collect_sorted_rows(partial_df) == [(1, 1, 2, 2, 2), (2, 3, 4, 2, 4)]
    store = Store(spark, out_dir)
    assert LIVE_TABLE not in store
    assert ids(durable_purge.get_remaining_rows(counters_df, store)) == [5, 6, 7]

    with pytest.raises(ValueError, match="was started on"):
        purges.counter_purge_in_batches(
            spark, write_tables(tmp_path / "other"), out_dir
        )
    completed_df = purges.counter_purge_in_batches(
        spark, data_dir, out_dir, now=datetime(2099, 1, 1)
    )
    assert collect_sorted_rows(completed_df) == [
        *collect_sorted_rows(partial_df),
        (3, 5, 5, 1, 5),
    ]
    store = store.reopened()
    assert ids(store.read(LIVE_TABLE)) == [6, 7]

    purges.counter_purge_in_batches(spark, data_dir, out_dir)
    assert store.reopened().version == store.version


def test_purge_call_sequence_is_idempotent(spark, fleet_dir, out_dir, all_ids):
    outcomes_df = purges.counter_purge_call_sequence(spark, fleet_dir, out_dir)
    store = Store(spark, out_dir)
    deleted_count = sum(row.records_deleted for row in outcomes_df.collect())
    assert deleted_count and ids(store.read(LIVE_TABLE)) == all_ids[deleted_count:]
    rerun_df = purges.counter_purge_call_sequence(spark, fleet_dir, out_dir)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(outcomes_df)
    assert store.reopened().version == store.version


@pytest.mark.parametrize("deleting", [(10, 40, 70), ()])
def test_sequential_processing_skips_noop_requests(cramped, monkeypatch, deleting):
    def make_df(table_name, rows):
        return cramped.createDataFrame(
            arrow_table(table_name, rows), schema_ddl(table_name)
        )

    noop_params = [
        {"batch_size": 0},
        {"batch_size": -1},
        {"end_datetime": EPOCH + timedelta(seconds=1)},
    ]
    request_params = [
        {"batch_size": 2} if n in deleting else noop_params[n % 3] for n in range(80)
    ]
    request_rows = [
        {"purge_id": n, "run_at": SNAPSHOT_TIME, **params}
        for n, params in enumerate(request_params)
    ]
    counters_df = make_df(LIVE_TABLE, make_counter_rows(SIX_ROWS))
    processed_ids = []
    grouped_data_cls = type(counters_df.groupBy())
    original_apply_in_arrow = grouped_data_cls.applyInArrow

    def spy_apply_in_arrow(grouped_data, *args):
        processed_ids.extend(grouped_data.agg(collect_list("purge_id")).first()[0])
        return original_apply_in_arrow(grouped_data, *args)

    monkeypatch.setattr(grouped_data_cls, "applyInArrow", spy_apply_in_arrow)
    outcomes_df, _ = apply_calls(counters_df, make_df("purge_requests", request_rows))
    assert collect_sorted_rows(
        outcomes_df, "purge_id", "records_deleted", "rows_left"
    ) == [
        (n, 2 * (n in deleting), 6 - 2 * sum(purge_id <= n for purge_id in deleting))
        for n in range(80)
    ]
    assert sorted(processed_ids) == list(deleting)


def test_purge_by_time_does_not_rewrite_later_partitions(
    spark, fleet, fleet_dir, out_dir
):
    store = Store(spark, out_dir)
    with store.commit() as commit:
        commit.put(
            LIVE_TABLE,
            read_table(spark, fleet_dir, LIVE_TABLE),
            durable_purge.reading_day_partition(),
        )
    later_partitions = [
        partition for partition in store.parts(LIVE_TABLE) if partition > "2024-01-16"
    ]
    original_paths = store.paths(LIVE_TABLE, later_partitions)
    retained_rows = [
        row
        for row in fleet.tables[LIVE_TABLE]
        if (row["tick"] or 2**31) > LAST_EXPIRED_TICK
    ]
    for expected in (len(fleet.tables[LIVE_TABLE]) - len(retained_rows), 0):
        with store.commit() as commit:
            deleted_by_day = durable_purge.expire_daily_partitions(
                commit, LIVE_TABLE, LAST_EXPIRED_TICK
            )
        assert sum(deleted_by_day.values()) == expected
    assert store.paths(LIVE_TABLE, later_partitions) == original_paths
    assert ids(store.read(LIVE_TABLE)) == sorted(row["id"] for row in retained_rows)


def test_rows_are_deleted_only_after_archive_is_verified(spark, table, out_dir):
    counters_df = table(
        LIVE_TABLE, make_counter_rows({1: 1, 2: None, 3: 90_000, 4: 2**31 - 1})
    )
    durable_purge.archive_range(counters_df, Store(spark, out_dir), None, SNAPSHOT_TIME)
    reopened_store = Store(spark, out_dir)
    modified_df = counters_df.fillna(0.5, ["counter_value"])

    with pytest.raises(RuntimeError, match="nothing was removed"):
        durable_purge.archive_and_remove(
            modified_df, reopened_store, None, SNAPSHOT_TIME
        )
    assert LIVE_TABLE not in reopened_store

    durable_purge.archive_and_remove(counters_df, reopened_store, None, SNAPSHOT_TIME)
    assert (
        ids(reopened_store.read(ARCHIVE_TABLE)),
        ids(reopened_store.read(LIVE_TABLE)),
    ) == ([1, 2, 3], [4])


def test_repeated_rollup_does_not_double_count(spark, table, out_dir):
    counters_df = table(LIVE_TABLE, make_counter_rows(SIX_ROWS))
    store = Store(spark, out_dir)
    for seconds in (2, 5, 2, 5):
        end_time = EPOCH + timedelta(seconds=seconds)
        durable_purge.summarize_and_purge(counters_df, store, end_time, SNAPSHOT_TIME)
    assert collect_sorted_rows(store.read(SUMMARIES_TABLE), "samples") == [(5,)]
    assert (ids(store.read(LIVE_TABLE)), store.state["records_deleted"]) == ([6], 5)
