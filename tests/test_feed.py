"""Tests for decoding and merging the change feed, using synthetic valid and malformed messages."""

import json

import pytest

from backtrail.operators import feed
from backtrail.plans.changes import restore_plan_refresh
from backtrail.settings import BUCKET_ROWS_KEY, TASK_ROWS_KEY
from backtrail.sources.scratch import stage
from backtrail.sources.store import Store
from backtrail.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.fleet import write_tables
from tests.histories import catalog_rows, numbers
from tests.physical import physical_plan, count_table_scans

MINIMAL_BACKUP = {
    "database_name": "Sales ",
    "first_family_number": 1,
    "last_family_number": 1,
}
MINIMAL_FILE = {"family_sequence_number": 1, "mirror": 0}


def payload(**fields):
    return json.dumps(MINIMAL_BACKUP | fields)


PAYLOADS = [
    (payload(), "upsert"),
    (f" \n{payload()} ", "upsert"),
    (payload(first_lsn="0" * 24 + "9", last_lsn="10", files=[MINIMAL_FILE]), "upsert"),
    (payload(first_lsn=None, files=None), "upsert"),
    (payload(marker=[], corrupt="x", extra={"first_lsn": "n/a"}), "upsert"),
    (payload(FIRST_LSN="n/a", backup_finish_date="2024-02-29 23:59:59.999"), "upsert"),
    (payload()[:-1] + ', "extra": {"twice": 1, "twice": 2}, "huge": 1e999}', "upsert"),
    (payload(files=[MINIMAL_FILE | {"x": 1, "y": 2}]).replace('"y"', '"x"'), "upsert"),
    (payload(extra=10**1200, quoted='\\"' + "7" * 50), "upsert"),
    (None, "bad_json"),
    ("", "bad_json"),
    ("null", "bad_json"),
    ("7", "bad_json"),
    (payload()[:-1], "bad_json"),
    (payload() + "]", "bad_json"),
    (payload() + " trailing", "bad_json"),
    (f"{payload()},{payload()}", "bad_json"),
    (f"[{payload()}]", "bad_json"),
    (payload().replace('"', "'"), "bad_json"),
    (payload(extra=float("nan")), "bad_json"),
    (payload()[:-1] + ', "first_lsn": nope}', "bad_json"),
    (payload()[:-1] + ', "backup_type": "\\q"}', "bad_json"),
    (payload()[:-1] + ', "files": [{"x": "\\q"}]}', "bad_json"),
    (payload() + ', {"guard": true}', "bad_json"),
    (f'{payload()}], "items": [{{}}, {payload()}', "bad_json"),
    (payload(first_lsn=5), "bad_value"),
    (payload(first_lsn=""), "bad_value"),
    (payload(first_lsn="5\n"), "bad_value"),
    (payload(first_lsn="1" * 26), "bad_value"),
    (payload(database_name=5), "bad_value"),
    (payload(is_copy_only="true"), "bad_value"),
    (payload(last_family_number="1"), "bad_value"),
    (payload(last_family_number=256), "bad_value"),
    (payload(last_family_number=1.5), "bad_value"),
    (payload(last_family_number=10**30), "bad_value"),
    (payload(backup_start_date="2023-02-29 00:00:00.000"), "bad_value"),
    (payload(backup_start_date="2024-01-01 24:00:00.000"), "bad_value"),
    (payload(backup_start_date="2024-01-01 00:00:60.000"), "bad_value"),
    (payload(backup_start_date="2024-01-01 00:00:00"), "bad_value"),
    (payload(files=MINIMAL_FILE), "bad_value"),
    (payload(files="[]"), "bad_value"),
    (payload(files=[MINIMAL_FILE, 7]), "bad_value"),
    (
        payload(files=[MINIMAL_FILE | {"device_type": -1}], database_name=None),
        "bad_value",
    ),
    (payload(files=[None]), "bad_value"),
    (payload(files=[json.dumps(MINIMAL_FILE)]), "bad_value"),
    (payload()[:-1] + ', "backup_type": {"a": 1, "a": 2}}', "bad_value"),
    ("{}", "missing_field"),
    (payload()[:-1] + ', "files": [{"mirror": 0, "mirror": 1}]}', "missing_field"),
    (
        payload(files=[MINIMAL_FILE, {"mirror": 0}], first_lsn="2", last_lsn="1"),
        "missing_field",
    ),
    (payload(first_lsn="10", last_lsn="9"), "inverted"),
]


@pytest.fixture(scope="module")
def decoded(table):
    messages = [
        {"change_id": change_id, "op": "upsert", "payload": text}
        for change_id, (text, _) in enumerate(PAYLOADS)
    ]
    return (
        feed.decode_changes(table("catalog_feed", messages * 2))
        .sort("change_id")
        .collect()
    )


@pytest.mark.parametrize("number", range(len(PAYLOADS)))
def test_decoded_payload_status(decoded, number):
    (text, status), change = PAYLOADS[number], decoded[number]
    assert (change.change_id, change.status) == (number, status), text
    expected = ("Sales ", None) if status == "upsert" else (None, text)
    assert (change.database_name, change.payload) == expected


def test_feed_merge_is_idempotent(spark, fleet_dir):
    changes = stage(feed.decode_changes(read_table(spark, fleet_dir, "catalog_feed")))
    for name, merge in (
        ("backup_sets", feed.merge_backups),
        ("backup_media", feed.merge_media),
    ):
        original = read_table(spark, fleet_dir, name)
        merged = stage(merge(original, changes).select(original.columns))
        remerged = merge(merged, changes).select(original.columns)
        assert (
            collect_sorted_rows(remerged)
            == collect_sorted_rows(merged)
            != collect_sorted_rows(original)
        )


def test_refresh_persists_new_plans_and_is_idempotent(spark, tmp_path, out_dir):
    rows = catalog_rows(
        {"shrinks": "D1(100,110) L2(90,150) L3(150,200)", "stays": "D1(100,110)"}
    )
    delete = {"change_id": 1, "op": "delete", "backup_set_id": 2, "media_set_id": 2}
    data_dir = write_tables(tmp_path / "in", **rows, catalog_feed=[delete])
    for expected in ([(2, "removed"), (3, "removed")], []):
        differences = restore_plan_refresh(spark, data_dir, out_dir)
        assert (
            collect_sorted_rows(differences, "backup_set_id", "difference") == expected
        )
        stored = Store(spark, out_dir).read("current_plan").collect()
        assert [numbers(stored, db, "bak_id") for db in ("shrinks", "stays")] == [
            [1],
            [1],
        ]


@pytest.fixture(params=[200_000, 16], ids=["small feed", "large feed"])
def odd_inputs(request, unhinted, tmp_path):
    """Return a history with null and duplicate IDs, and changes matching on backup or media set."""
    unhinted.conf.set(TASK_ROWS_KEY, request.param)
    columns = ("backup_set_id", "media_set_id", "database_name", "backup_size")
    existing_rows = [
        (1, 1, "Moved", 10),
        (1, 2, "same_id", 20),
        (2, None, "deleted", 30),
        (None, 9, "sharer", 40),
        (None, None, "no_ids", 50),
        (3, 9, None, 60),
        (9, 3, "bystander", 70),
    ]
    events = [
        ("upsert", 1, 9),
        ("delete", 2, None),
        ("upsert", None, None),
        ("purge", 9, 3),
    ]
    events += [("delete", unknown_id, unknown_id) for unknown_id in range(100, 120)]
    messages = [
        dict(
            change_id=i,
            op=op,
            backup_set_id=backup_id,
            media_set_id=media_id,
            payload=payload(),
        )
        for i, (op, backup_id, media_id) in enumerate(events)
    ]
    history = [dict(zip(columns, row)) for row in existing_rows]
    data_dir = write_tables(tmp_path, backup_sets=history, catalog_feed=messages * 2)
    changes = stage(feed.decode_changes(read_table(unhinted, data_dir, "catalog_feed")))
    return read_table(unhinted, data_dir, "backup_sets"), changes


def test_affected_databases_are_found_in_one_scan(odd_inputs):
    affected = feed.find_affected_databases(*odd_inputs)
    assert collect_sorted_rows(affected) == [
        ("deleted",),
        ("moved",),
        ("sales",),
        ("same_id",),
        ("sharer",),
    ]
    assert count_table_scans("backup_sets", physical_plan(affected)) == 1


def test_merge_samples_history_at_most_once(odd_inputs, written):
    assert collect_sorted_rows(
        feed.merge_backups(*odd_inputs), "backup_size", "database_name", "origin"
    ) == [
        (None, "Sales ", "inserted"),
        (10, "Sales ", "updated"),
        (20, "Sales ", "updated"),
        (40, "sharer", "kept"),
        (50, "no_ids", "kept"),
        (60, None, "kept"),
        (70, "bystander", "kept"),
    ]
    assert count_table_scans("backup_sets", *written) <= 1


def test_refresh_numbers_and_writes_each_plan_once(spark, tmp_path, out_dir, written):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS_KEY, 4)
    rows = catalog_rows({f"db{n}": "D1(100,110) L2(90,150)" for n in range(10)})
    delete = {"change_id": 1, "op": "delete", "backup_set_id": 2, "media_set_id": 2}
    data_dir = write_tables(tmp_path / "in", **rows, catalog_feed=[delete])
    differences = restore_plan_refresh(session, data_dir, out_dir)
    assert collect_sorted_rows(differences, "backup_set_id", "difference") == [
        (2, "removed")
    ]
    store = Store(session, out_dir)
    assert (
        store.read("current_plan").count() == 19
        and len(store.parts("current_plan")) > 1
    )
    assert sum("REBALANCE" in plan for plan in written) == 2
    assert sum("Window" in plan and "bak_id" in plan for plan in written) == 2
