"""Test jobs against small backup histories with hand-computed results. Names and paths are synthetic."""

import json
from datetime import datetime

import pytest

from backtrail.plans import audits, chain_steps, kits, recovery, restore
from backtrail.sources.store import Store
from tests.compare import collect_sorted_rows, read_script_lines
from tests.fleet import write_tables
from tests.histories import catalog_rows, lsn


@pytest.fixture
def folder(tmp_path):
    return lambda histories, **extra_tables: write_tables(
        tmp_path / "in", **catalog_rows(histories), **extra_tables
    )


def lsn_string(offset):
    return str(lsn(offset))


def restore_from_disk_sql(restore_type, database_name, path, extra_options=""):
    return f"restore {restore_type} {database_name} from DISK = '{path}' with NORECOVERY{extra_options}"


def test_masks_database_name_that_expands_when_lowercased(spark, folder):
    masked_df = restore.masked_restore_plan(
        spark, folder({"İstanbul": "D1(1,2)", "A.b": "D1(1,2)"})
    )
    assert collect_sorted_rows(masked_df, "db_alias", "masked_file_name") == [
        ("db1", "/backups/db1/1_1.bak"),
        ("db2", "/backups/db2/1_1.bak"),
    ]


def test_restore_script_can_preserve_requested_database_spelling(spark, folder):
    data_dir = folder({"Sales": "D1(100,110)", "other": "D1(1,2)"})
    database_names = ["SALES", "No Such"]
    script_df = restore.restore_script(
        spark, data_dir, databases=database_names, keep_spelling=True
    )
    assert collect_sorted_rows(script_df) == [
        ("No Such", 1, "RESTORE DATABASE [No Such] WITH RECOVERY"),
        (
            "SALES",
            1,
            restore_from_disk_sql(
                "database", "SALES", "/backups/Sales/1_1.bak", " , REPLACE"
            ),
        ),
        ("SALES", 2, "RESTORE DATABASE SALES WITH RECOVERY"),
    ]


def test_lists_differentials_and_fallback_chains_for_selected_full_backup(
    spark, folder
):
    history = """D1(100,110,size=100) I2(100,130,size=10) L3(90,150) L4(150,170) I5(100,200,size=20)
        L6(190,220) I7(100,300,b=5) I8(100,300,nul)"""
    data_dir = folder({"db": history})
    differentials_df = chain_steps.matching_differentials(spark, data_dir)
    assert collect_sorted_rows(differentials_df, "backup_set_id") == [(2,), (5,)]
    assert collect_sorted_rows(recovery.differential_fallbacks(spark, data_dir)) == [
        (2, "db", 1, 2, 2, 112, lsn_string(170)),
        (5, "db", 1, 1, 1, 121, lsn_string(220)),
    ]


def test_identifies_irreplaceable_backups(spark, folder):
    histories = {
        "twins": "D1(100,110) L2(90,150) L3(150,200) L4(150,200) L5(180,260)",
        "bridged": "D1(50,60) D2(100,110) L3(55,120)",
        "gap": "D1(50,60) D2(100,110) L3(55,120) I4(100,200)",
        "no full": "L1(0,10)",
    }
    assert collect_sorted_rows(
        recovery.irreplaceable_backups(spark, folder(histories))
    ) == [
        (1, "twins", "D", lsn_string(260), None),
        (2, "twins", "L", lsn_string(260), lsn_string(110)),
        (5, "twins", "L", lsn_string(260), lsn_string(200)),
        (103, "bridged", "L", lsn_string(120), lsn_string(110)),
        (202, "gap", "D", lsn_string(200), lsn_string(120)),
        (204, "gap", "I", lsn_string(200), lsn_string(120)),
    ]


def test_recovery_kit_writes_script_plan_unplanned_and_quarantine_outputs(
    spark, folder, out_dir
):
    file_metadata = {"family_sequence_number": 1, "mirror": 0, "device_type": 2}
    late_log_payload = {
        **{"database_name": "db", "backup_type": "L", "is_copy_only": False},
        **{"first_family_number": 1, "last_family_number": 1},
        **{
            "first_lsn": lsn_string(200),
            "last_lsn": lsn_string(250),
            "database_backup_lsn": lsn_string(100),
        },
        "files": [file_metadata | {"physical_device_name": "/backups/unscanned.trn"}],
    }
    base_change = {"op": "upsert", "backup_set_id": 9, "media_set_id": 9}
    existing_files = ("1_1.bak", "2_1.trn", "3_1.trn", "4_1.trn")
    data_dir = folder(
        {"db": "D1(100,110) L2(90,150) L3(150,160) L4(150,200) D5(300,310)"},
        storage_files=[{"file_path": f"/backups/db/{name}"} for name in existing_files],
        path_rewrites=[{"rule_id": 1, "old_text": "/BACKUPS", "new_text": "/new"}],
        catalog_feed=[
            base_change | {"change_id": 1, "payload": json.dumps(late_log_payload)},
            base_change | {"change_id": 2, "payload": "{"},
        ],
    )
    kits.recovery_kit(spark, data_dir, out_dir, databases=["DB", "lost"])
    store = Store(spark, out_dir)
    assert read_script_lines(store) == [
        "-- database_name DB",
        restore_from_disk_sql("database", "DB", "/new/db/1_1.bak", " , REPLACE"),
        *(
            restore_from_disk_sql("log", "DB", f"/new/{name}.trn")
            for name in ("db/2_1", "db/4_1", "unscanned")
        ),
        "RESTORE DATABASE DB WITH RECOVERY",
        "-- database_name lost",
        "RESTORE DATABASE lost WITH RECOVERY",
    ]
    assert collect_sorted_rows(store.read("plan"), "bak_id", "backup_set_id") == [
        *enumerate([1, 2, 4, 9], 1)
    ]
    assert collect_sorted_rows(store.read("unplanned")) == [("lost",)]
    assert collect_sorted_rows(store.read("quarantine"), "change_id", "status") == [
        (2, "bad_json")
    ]


def test_point_in_time_script_recovers_only_when_stop_time_is_reached(spark, folder):
    restore_requests = [
        {
            "request_id": request_id,
            "database_name": "db",
            "stop_at": datetime(2024, 1, day),
        }
        for request_id, day in ((1, 2), (2, 9))
    ]
    data_dir = folder(
        {"db": "D1(100,110) L2(90,150) L3(150,200)"}, restore_requests=restore_requests
    )
    full_restore_sql = restore_from_disk_sql(
        "database", "db", "/backups/db/1_1.bak", " , REPLACE"
    )

    def build_log_sql(backup_number, day):
        stop_at_clause = f" , STOPAT = '2024-01-0{day}T00:00:00'"
        return restore_from_disk_sql(
            "log", "db", f"/backups/db/{backup_number}_1.trn", stop_at_clause
        )

    assert collect_sorted_rows(recovery.point_in_time_script(spark, data_dir)) == [
        *[
            (1, 1, full_restore_sql),
            (1, 2, build_log_sql(2, 2)),
            (1, 3, "RESTORE DATABASE db WITH RECOVERY"),
        ],
        *[
            (2, 1, full_restore_sql),
            (2, 2, build_log_sql(2, 9)),
            (2, 3, build_log_sql(3, 9)),
        ],
    ]


def test_catchup_script_restores_pending_logs_only_for_unrecovered_standbys(
    spark, folder
):
    columns = ("restore_id", "destination_name", "backup_set_id", "with_recovery")
    rows = [(1, "Copy", 1, False), (2, "copy", 2, False), (3, "drill", 1, True)]
    restore_history = [dict(zip(columns, row)) for row in rows]
    history = "D1(100,110) L2(90,150) L3(150,200) L4(200,210,b=7) L5(220,230)"
    data_dir = folder({"db": history}, restore_history=restore_history)
    assert collect_sorted_rows(recovery.standby_catchup_script(spark, data_dir)) == [
        ("copy", n - 2, restore_from_disk_sql("log", "copy", f"/backups/db/{n}_1.trn"))
        for n in (3, 4)
    ]


def test_detects_log_gaps_overlaps_and_contiguous_runs(spark, folder):
    data_dir = folder(
        {"db": "L1(0,10) L2(10,20) L3(10,20) L4(10,25) L5(25,40,nul) L6(40,50)"}
    )
    assert collect_sorted_rows(audits.log_gaps(spark, data_dir)) == [
        ("db", lsn_string(25), lsn_string(40), 4, 6, 1)
    ]
    assert collect_sorted_rows(audits.log_overlaps(spark, data_dir)) == [
        (2, "db", 1, 1, 0),
        (3, "db", 1, 1, 0),
        (4, "db", 0, 2, 0),
    ]
    assert collect_sorted_rows(
        audits.unbroken_log_runs(spark, data_dir), "run_id", "logs"
    ) == [(1, 4), (6, 1)]


def test_recovery_window_starts_at_base_backup_and_ends_at_log_gap(spark, folder):
    history = "D1(100,110) L2(90,150) I3(100,160) L4(150,200) L5(300,310) D6(320,330) L7(310,400)"
    assert collect_sorted_rows(
        recovery.recovery_windows(spark, folder({"db": history}))
    ) == [
        (
            "db",
            datetime(2024, 1, 1, 0, 5),
            datetime(2024, 1, 4, 0, 5),
            lsn_string(90),
            lsn_string(200),
            2,
        ),
        (
            "db",
            datetime(2024, 1, 6, 0, 5),
            datetime(2024, 1, 7, 0, 5),
            lsn_string(300),
            lsn_string(400),
            1,
        ),
    ]


def test_classifies_chain_stop_reasons(spark, folder):
    base_history = "D1(100,110) L2(90,150) L3(150,200)"
    histories = {
        "complete": base_history,
        "gap": f"{base_history} L4(210,220) L5(220,230)",
        "lineage_change": f"{base_history} L4(200,220,b=7)",
        "no_full": "L1(0,10)",
        "overlap": f"{base_history} L4(190,220)",
        "unknown_end": "D1(100,null)",
    }
    reasons_df = audits.chain_stop_reasons(spark, folder(histories))
    expected = zip(histories, histories, [0, 2, 1, None, 1, None])
    assert collect_sorted_rows(reasons_df, "db", "reason", "stranded_logs") == list(
        expected
    )


def test_detects_orphan_differentials_incomplete_backups_and_missing_files(
    spark, tmp_path
):
    history = (
        "D1(5,6,nul) I2(5,8,b=5) I3(7,9,b=7) I4(7,9,b=null) D5(100,110) L6(90,150,x2)"
    )
    rows_by_table = catalog_rows({"db": history})
    del rows_by_table["backup_media"][-1]
    storage_files = [{"file_path": "/BACKUPS/db/5_1.bak", "size_bytes": 0}]
    data_dir = write_tables(tmp_path, **rows_by_table, storage_files=storage_files)
    assert collect_sorted_rows(audits.orphan_differentials(spark, data_dir)) == [
        (2, "db", "base_unusable", 1, 1),
        (3, "db", "base_missing", None, 1),
        (4, "db", "no_pointer", None, 1),
    ]
    assert collect_sorted_rows(audits.incomplete_backups(spark, data_dir)) == [
        (6, "db", 2, 1, 2, True)
    ]
    missing_files_df = audits.plan_missing_files(spark, data_dir)
    assert collect_sorted_rows(missing_files_df, "backup_set_id", "problem") == [
        (5, "empty"),
        (6, "missing"),
    ]
