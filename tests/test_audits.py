"""Test the backup overwrite and restore history audits with hand-computed cases and skewed keys."""

import random
from datetime import datetime

from backtrail.plans import audits
from backtrail.plans.sql import expected_sql
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.fleet import write_tables
from tests.histories import catalog_rows


def make_shared_path_catalog(history, media_set_ids):
    """Build a catalog where all backups share a file path and backup n uses the nth media set."""
    tables = catalog_rows({"a": history})
    for backup, media_set_id in zip(tables["backup_sets"], media_set_ids, strict=True):
        backup["media_set_id"] = media_set_id
    for i, file in enumerate(tables["backup_media"]):
        file["physical_device_name"] = "E:\\Same.bak " if i % 2 else "e:\\same.BAK"
    return tables


def restores(*steps):
    columns = ("restore_id", "destination_name", "backup_set_id", "with_recovery")
    return [
        dict(zip(columns, (restore_id, *step)))
        for restore_id, step in enumerate(steps, 1)
    ]


def test_appends_and_ties_are_not_reported_as_overwrites(spark, tmp_path):
    history = "D1(100,110) L2(90,150) L3(150,200,day=2,co) D4(1,2,co) D5(1,2,day=4,co) L6(1,2)"
    data_dir = write_tables(
        tmp_path, **make_shared_path_catalog(history, [1, 1, 3, 3, 5, 5])
    )
    overwritten_df = audits.overwritten_backups(spark, data_dir)
    assert collect_sorted_rows(
        overwritten_df, "backup_set_id", "overwritten_by", "in_plan"
    ) == [
        (1, 3, True),
        (2, 4, True),
        (3, 5, False),
        (4, 6, False),
    ]
    earliest = collect_sorted_rows(overwritten_df, "overwritten_at", "path")[0]
    assert earliest == (datetime(2024, 1, 2, 0, 5), "e:\\same.bak")


def test_overwrites_match_sql_when_one_path_exceeds_task_row_limit(cramped, tmp_path):
    rng = random.Random(0)
    history = " ".join(f"D{n}(1,2,day={rng.randint(1, 28)})" for n in range(1, 100))
    tables = make_shared_path_catalog(history, rng.choices([1, 2, 3], [12, 1, 1], k=99))
    data_dir = write_tables(tmp_path, **tables)
    overwritten_df = audits.overwritten_backups(cramped, data_dir)
    assert_matches_sql(overwritten_df, data_dir, expected_sql("overwritten_backups"))


def test_restore_audit_assigns_each_verdict(spark, tmp_path):
    history = "D1(100,110) I2(160,170) L3(150,200) L4(200,250) L5(300,350) L6(350,400)"
    tables = catalog_rows({"a": history, "b": history})
    steps = {
        ("Copy", 3, False): ("not_waiting", None),
        ("copy ", 1, False): ("full", 2),
        ("COPY", 2, False): ("linked", 2),
        ("other", 99, False): ("unknown", None),
        ("copy", 3, False): ("linked", 2),
        ("copy", 5, False): ("unlinked", None),
        ("copy", 6, None): ("linked", None),
        ("copy", 6, False): ("not_waiting", None),
        ("copy", 106, False): ("unlinked", None),
        ("other", 4, True): ("unlinked", None),
    }
    data_dir = write_tables(
        tmp_path, **tables, restore_history=restores(*steps, (None, 1, False))
    )
    audit = audits.restore_history_audit(spark, data_dir)
    actual = collect_sorted_rows(audit, "restore_id", "verdict", "base_restore_id")
    assert [row[1:] for row in actual] == list(steps.values())


def test_standby_restores_exceeding_task_row_limit_share_one_base_restore(
    cramped, tmp_path
):
    logs = " ".join(f"L{n}({n},{n + 1},day=2)" for n in range(2, 100))
    history = restores(*(("standby", n, False) for n in range(1, 100)))
    tables = catalog_rows({"a": f"D1(1,2) {logs}"})
    audit = audits.restore_history_audit(
        cramped, write_tables(tmp_path, **tables, restore_history=history)
    )
    assert collect_sorted_rows(audit, "base_restore_id") == [(1,)] * 99
