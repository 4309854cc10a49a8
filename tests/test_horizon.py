"""Tests that plans updated incrementally from live backups match a full-history recompute."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from backtrail.plans import reports, streams
from backtrail.plans.sql import expected_sql
from backtrail.settings import BUCKET_ROWS_KEY, TASK_ROWS_KEY
from backtrail.sources.store import Store
from backtrail.sources.upsert import Upsert
from backtrail.streaming.backups import LIVE_BACKUPS, USABLE_BACKUPS
from tests.compare import assert_matches_sql
from tests.fleet import arrow_table, write_tables
from tests.histories import IDS_PER_DATABASE, catalog_rows, numbers
from tests.physical import count_table_scans


@pytest.fixture
def replay(spark, tmp_path, out_dir):
    """Return a function that streams backups in batches and yields the plan after each batch."""

    def run(media, batches, session=spark):
        data_dir = write_tables(tmp_path / "in", backup_media=media)
        table_dir = tmp_path / "landing" / "backup_sets"
        table_dir.mkdir(parents=True)
        for batch_id, batch in enumerate(batches):
            pq.write_table(
                arrow_table("backup_sets", batch), table_dir / f"{batch_id}.parquet"
            )
            yield streams.stream_restore_plan(
                session, data_dir, out_dir, str(table_dir.parent)
            )

    return run


@pytest.fixture
def reread(monkeypatch) -> list[set[str]]:
    """Record the databases returned by each read of the stored history."""
    reads, original_read = [], Upsert.read

    def spy_read(upsert, table):
        df = original_read(upsert, table)
        if table == USABLE_BACKUPS:
            reads.append({row.db for row in df.collect()})
        return df

    monkeypatch.setattr(Upsert, "read", spy_read)
    return reads


def make_out_of_order_history(rng: random.Random) -> str:
    """Generate backups with LSNs independent of their dates, so chains both advance and regress."""

    def random_lsn():
        return rng.choice([*range(6), *range(6), "null"])

    backup_types = rng.choices("DIL", [2, 3, 8], k=24)
    return " ".join(
        f"{backup_type}{n}({random_lsn()},{random_lsn()},b={random_lsn()},day={rng.randint(1, 9)})"
        for n, backup_type in enumerate(backup_types, 1)
    )


def test_live_backups_start_at_current_full_backup(spark, tmp_path):
    histories = {
        "usual": "D1(10,20) I2(30,40,b=10) L3(5,90) D4(100,110) L5(90,100) I6(120,130) L7(500,600)",
        "no_full": "D1(100,110,nul) I2(120,130) L3(90,150)",
        "no_lsns": "D1(null,null) I2(120,130) L3(90,150)",
        "low_base": "D1(100,110) I2(40,50) L3(30,45) L4(45,60) L5(60,null)",
    }
    live = reports.live_backups(
        spark, write_tables(tmp_path, **catalog_rows(histories))
    ).collect()
    actual = {db: numbers(live, db, "backup_set_id") for db in histories}
    assert actual == {
        "usual": [4, 5, 6, 7],
        "no_full": [],
        "no_lsns": [1],
        "low_base": [1, 2, 4],
    }


def test_history_is_read_only_for_chains_that_regress(replay, reread):
    tables = catalog_rows(
        {
            "onward": "D1(100,110) L2(90,150) D5(200,210) L6(150,250) I8(260,270,b=200)",
            "back": "D1(100,110) I2(5,8,b=10) L3(6,9) L6(90,150) D8(10,20)",
            "late_full": "L1(90,150) L5(150,200) D8(100,110)",
        }
    )
    batches = [
        [
            row
            for row in tables["backup_sets"]
            if row["backup_set_id"] % IDS_PER_DATABASE // 4 == n
        ]
        for n in range(3)
    ]
    plans = [plan.collect() for plan in replay(tables["backup_media"], batches)]
    assert reread == [{"back", "late_full"}]
    assert [numbers(plan, "onward", "bak_id") for plan in plans] == [
        [1, 2],
        [5, 6],
        [5, 8],
    ]
    assert [numbers(plan, "back", "bak_id") for plan in plans] == [
        [1],
        [1, 6],
        [8, 2, 3],
    ]
    assert [numbers(plan, "late_full", "bak_id") for plan in plans] == [
        [],
        [],
        [8, 1, 5],
    ]


def test_batch_scans_new_rows_three_times_and_history_once(unhinted, replay, written):
    tables = catalog_rows({"late_full": "L1(90,150) L2(150,200) D3(100,110)"})
    *logs, full = tables["backup_sets"]
    plans = replay(tables["backup_media"], [logs, [full]], unhinted)
    next(plans)
    written.clear()
    assert numbers(next(plans).collect(), "late_full", "bak_id") == [3, 1, 2]
    assert count_table_scans(USABLE_BACKUPS, *written) == 3 + 1


def test_stream_handles_nulls_duplicate_ids_and_lsns_below_horizon(replay):
    tables = catalog_rows(
        {
            "twice": "D1(100,110) L5(90,150) L6(10,20)",
            "nulls": "D1(100,110) L2(90,150) D5(null,null) L6(null,null) D7(300,310)",
            "lowered": "I1(5,8) L5(6,9) D6(100,110)",
        }
    )
    by_id = {row["backup_set_id"]: row for row in tables["backup_sets"]}
    by_id[IDS_PER_DATABASE + 7]["database_name"] = None
    early_rows = [row for set_id, row in by_id.items() if set_id % IDS_PER_DATABASE < 5]
    late_rows = [row for row in by_id.values() if row not in early_rows]
    *_, plan = replay(tables["backup_media"], [early_rows, [*late_rows, by_id[5]], []])
    actual = {
        db: numbers(plan.collect(), db, "bak_id")
        for db in ("twice", "nulls", "lowered")
    }
    assert actual == {"twice": [1, 5], "nulls": [5], "lowered": [6, 1, 5]}


def test_superseded_backup_is_written_only_twice(spark, replay, tmp_path, monkeypatch):
    written_ids = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        original_write(writer, path, **options)
        for file in Path(path.removeprefix("file:")).rglob("*.parquet"):
            written_ids.extend(pq.read_table(file).to_pydict().get("backup_set_id", ()))

    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 32)
    session.conf.set(BUCKET_ROWS_KEY, 40)
    history = "L1(10,20) L2(20,30) D3(100,110) L4(90,150) L5(150,200,nul) L6(200,250)"
    tables = catalog_rows({f"db{n}": history for n in range(40)})
    batches = [tables["backup_sets"][offset::2] for offset in range(2)]
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    *_, plan = replay(tables["backup_media"], batches, session)
    assert_matches_sql(
        plan, write_tables(tmp_path / "all", **tables), expected_sql("restore_plan")
    )
    # Written once with its batch and once to the history table.
    assert (written_ids.count(1), written_ids.count(2)) == (2, 2)


def test_incremental_plan_matches_recompute_after_each_batch(
    spark, replay, tmp_path, out_dir
):
    rng, seen = random.Random(7), []
    tables = catalog_rows(
        {f"db{n}": make_out_of_order_history(rng) for n in range(150)}
    )
    backups = tables["backup_sets"]
    media = tables["backup_media"]
    rng.shuffle(backups)
    batches = [backups[offset::4] for offset in range(4)]
    for batch, plan in zip(batches, replay(media, batches)):
        seen += batch
        seen_dir = write_tables(
            tmp_path / f"seen{len(seen)}", backup_sets=seen, backup_media=media
        )
        assert_matches_sql(plan, seen_dir, expected_sql("restore_plan"))
        live = Store(spark, out_dir).read(LIVE_BACKUPS).select("backup_set_id")
        live_sql = f"SELECT backup_set_id FROM ({expected_sql('live_backups')})"
        assert_matches_sql(live, seen_dir, live_sql)
