"""Tests for streaming job output between micro-batches and for failure recovery."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from backtrail.functions.times import DAY_SECONDS
from backtrail.operators import chain, requests
from backtrail.plans import streams
from backtrail.settings import BUCKET_ROWS_KEY
from backtrail.sources.store import Store
from tests.compare import collect_sorted_rows
from tests.fleet import arrow_table, write_tables
from tests.histories import catalog_rows, lsn


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    """Write rows to the landing directory, run a job on all pending input and return its output."""

    def run(job, table_name, rows, data_dir=str(tmp_path / "in"), session=spark):
        table_dir = Path(tmp_path, "landing", table_name)
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            arrow_table(table_name, rows), table_dir / f"{file_index}.parquet"
        )
        return job(session, data_dir, out_dir, landing_dir=str(table_dir.parent))

    return run


def make_counter_row(row_id, day):
    tick = None if day is None else day * DAY_SECONDS
    return {
        "id": row_id,
        "tick": tick,
        "counter_name": "size_kb",
        "counter_value": float(row_id),
    }


def test_late_arriving_logs_split_then_close_gap_alert(deliver, tmp_path):
    tables = catalog_rows({"db": "L1(0,10) L2(40,50) L3(20,30) L4(5,45)"})
    write_tables(tmp_path / "in", backup_media=tables["backup_media"])
    logs = tables["backup_sets"]
    for batch, gaps in (
        (logs[:2], [(10, 40)]),
        (logs[2:3], [(10, 20), (30, 40)]),
        (logs[3:], []),
    ):
        alerts_df = deliver(streams.stream_log_gaps, "backup_sets", batch)
        assert collect_sorted_rows(alerts_df) == [
            ("db", str(lsn(low)), str(lsn(high))) for low, high in gaps
        ]


def test_small_batch_rewrites_only_one_file(spark, deliver, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS_KEY, 10)
    tables = catalog_rows({f"db{n}": "D1(100,110) L2(90,150)" for n in range(30)})
    write_tables(tmp_path / "in", backup_media=tables["backup_media"])
    *initial_rows, late_row = tables["backup_sets"]
    plan_df = deliver(
        streams.stream_restore_plan, "backup_sets", initial_rows, session=session
    )
    original_files = plan_df.inputFiles()
    plan_df = deliver(
        streams.stream_restore_plan, "backup_sets", [late_row], session=session
    )
    assert plan_df.count() == 60
    assert (
        len(set(original_files) - set(plan_df.inputFiles()))
        == 1
        < len(original_files) / 8
    )


def test_full_backup_is_planned_once_and_only_on_request(
    spark, deliver, tmp_path, out_dir
):
    write_tables(
        tmp_path / "in",
        **catalog_rows({"asked": "D1(1,2) D2(3,4)", "other": "D1(1,2)"}),
    )
    for request_id in (1, 2):
        request_rows = [
            {"request_id": n, "database_name": "Asked"} for n in (1, request_id)
        ]
        responses_df = deliver(
            streams.stream_restore_requests, "restore_requests", request_rows
        )
    assert collect_sorted_rows(
        responses_df, "request_id", "plan_rows", "statements"
    ) == [(1, 1, 0), (2, 1, 0)]
    assert collect_sorted_rows(
        Store(spark, out_dir).read("planned_fulls"), "full_set_id"
    ) == [(2,)]


def test_restore_points_are_computed_once_across_batches(
    deliver, tmp_path, monkeypatch
):
    recorded_calls = []
    original_restore_points = requests.restore_points

    def spy_restore_points(catalog):
        recorded_calls.append(catalog)
        return original_restore_points(catalog)

    monkeypatch.setattr(requests, "restore_points", spy_restore_points)
    write_tables(
        tmp_path / "in", **catalog_rows({"a": "D1(1,2)", "b": "D1(100,110) L2(90,150)"})
    )
    for request_id, db_name in enumerate("ab"):
        request_rows = [
            {"request_id": request_id, "database_name": db_name, "output_mode": 3}
        ]
        responses_df = deliver(
            streams.stream_restore_requests, "restore_requests", request_rows
        )
    assert collect_sorted_rows(
        responses_df, "request_id", "plan_rows", "statements"
    ) == [(0, 1, 2), (1, 2, 3)]
    assert len(recorded_calls) == 1


def test_request_for_old_full_backup_skips_later_lineages(
    cramped, deliver, tmp_path, monkeypatch
):
    searched_ids = []
    original_log_chain = chain.log_chain

    def spy_log_chain(logs_df, *args):
        searched_ids.extend(collect_sorted_rows(logs_df, "backup_set_id"))
        return original_log_chain(logs_df, *args)

    monkeypatch.setattr(chain, "log_chain", spy_log_chain)
    early_backups = (
        "D1(100,110) L2(90,150) L3(150,200,b=160) L4(200,300,b=160) L5(150,170,b=null)"
    )
    later_logs = " ".join(
        f"L{n}({n + 293},{n + 294},b=290,day=7)" for n in range(7, 90)
    )
    write_tables(
        tmp_path / "in",
        **catalog_rows({"db": f"{early_backups} D6(290,295) {later_logs}"}),
    )
    request_rows = [
        {"request_id": 1, "database_name": "db", "max_full_date": date(2024, 1, 1)}
    ]
    responses_df = deliver(
        streams.stream_restore_requests,
        "restore_requests",
        request_rows,
        session=cramped,
    )
    assert collect_sorted_rows(responses_df, "plan_rows") == [(5,)]
    assert searched_ids == [(2,), (3,), (4,), (5,)]


def test_retention_advances_with_event_time_and_counts_deleted_rows(
    spark, deliver, out_dir
):
    job = streams.stream_counter_retention
    table_name = "counter_samples"
    live_df = deliver(
        job,
        table_name,
        [make_counter_row(1, 1), make_counter_row(2, 5), make_counter_row(3, None)],
    )
    assert collect_sorted_rows(live_df, "id") == [(1,), (2,), (3,)]
    live_df = deliver(
        job,
        table_name,
        [make_counter_row(4, 20), make_counter_row(5, 4), make_counter_row(6, 6)],
    )
    assert collect_sorted_rows(live_df, "id") == [(2,), (3,), (4,), (6,)]
    assert Store(spark, out_dir).state["records_deleted"] == 2


def test_batch_replay_after_failure_is_idempotent(deliver, monkeypatch):
    def fail_after_commit(*_):
        raise OSError("made-up failure before Spark records the batch")

    job = streams.stream_counter_daily
    table_name = "counter_samples"
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "remove_superseded", fail_after_commit)
        deliver(job, table_name, [make_counter_row(1, 1), make_counter_row(2, 1)])
    summaries_df = deliver(job, table_name, [make_counter_row(6, 1)])
    assert collect_sorted_rows(summaries_df, "samples", "last_id", "mean_value") == [
        (3, 6, 3.0)
    ]
