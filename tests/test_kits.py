"""Tests for recovery kit scan counts and edge-case rows, using a synthetic catalog."""

import re

import pytest

from backtrail.plans.kits import recovery_kit
from backtrail.settings import TASK_ROWS_KEY
from backtrail.sources.store import Store
from tests.compare import collect_sorted_rows
from tests.fleet import write_tables
from tests.histories import catalog_rows


@pytest.fixture
def odd_dir(tmp_path) -> str:
    """Write a catalog: log 2 is duplicated, a superseded log reuses ID 3, and log 4 has no path."""
    history = "D1(100,110) L2(90,150) L3(150,200) L4(200,250) L5(10,20) D6(300,310)"
    tables = catalog_rows({"db": history})
    backups = tables["backup_sets"]
    media = tables["backup_media"]
    storage_files = [{"file_path": row["physical_device_name"]} for row in media]
    media[3]["physical_device_name"], media[4]["mirror"] = None, 1
    backups[4]["backup_set_id"], backups[5]["database_name"] = 3, None
    backups.append(backups[1])
    return write_tables(tmp_path / "in", **tables, storage_files=storage_files * 2)


@pytest.mark.parametrize("task_rows", [200_000, 16], ids=["small media", "large media"])
def test_kit_handles_null_strings_and_duplicate_ids(
    unhinted, odd_dir, out_dir, task_rows
):
    unhinted.conf.set(TASK_ROWS_KEY, task_rows)
    recovery_kit(unhinted, odd_dir, out_dir, databases=["DB", "lost"])
    store = Store(unhinted, out_dir)
    assert collect_sorted_rows(
        store.read("plan"), "bak_id", "backup_set_id", "physical_file_name"
    ) == [
        (1, 1, "/backups/db/1_1.bak"),
        (2, 2, "/backups/db/2_1.trn"),
        (3, 3, "/backups/db/3_1.trn"),
        (4, 3, "/backups/db/5_1.trn"),
    ]
    assert collect_sorted_rows(store.read("unplanned")) == [("lost",)]


def test_staged_file_list_is_scanned_twice_including_verification(
    unhinted, odd_dir, written
):
    unhinted.conf.set(TASK_ROWS_KEY, 16)
    recovery_kit(unhinted, odd_dir, databases=["DB"])
    verify_index = next(
        n for n, plan in enumerate(written) if "count(distinct family" in plan
    )
    (stage_dir,) = re.findall(
        r"FileScan[^\n]*family_sequence[^\n]*(stage-\w+)", written[verify_index]
    )
    assert sum(stage_dir in plan for plan in written) == 2
