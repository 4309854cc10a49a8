"""Test restore chains and scripts on small backup histories with hand-computed results."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit

from backtrail.functions.labels import LOG
from backtrail.operators import scripts
from backtrail.operators.branches import find_cheapest_paths
from backtrail.operators.catalog import Catalog
from backtrail.operators.log_health import find_contiguous_runs
from backtrail.operators.plan import restore_plan
from backtrail.operators.tail import log_chain
from backtrail.plans import recovery, restore
from backtrail.plans.sql import expected_sql
from backtrail.settings import TASK_ROWS_KEY
from backtrail.sources.schemas import LSN_TYPE
from backtrail.sources.store import Store
from tests.compare import assert_matches_sql, collect_sorted_rows, read_script_lines
from tests.fleet import write_tables
from tests.histories import catalog_rows, numbers

BASE_HISTORY = "D1(100,110) L2(90,150)"
CURRENT_CHAIN_CASES = {
    "normal": (
        f"{BASE_HISTORY} I3(160,170) L4(150,200) I5(210,220) L6(200,250) L7(250,300)",
        "1 5 6 7",
    ),
    "full_only": ("D1(100,110)", "1"),
    "no_full": ("I1(160,170) L2(150,200)", ""),
    "unusable_fulls": ("D1(100,110) D2(120,130,co) D3(140,145,nul) L4(90,150)", "1 4"),
    "foreign_diff": ("D1(100,110) I2(160,170,b=50) L3(90,200)", "1 3"),
    "finish_tie": ("D1(100,110) D2(120,130,day=1)", "1"),
    "log_ends_at_base": ("D1(100,110) L2(90,110) L3(110,150)", "1 2 3"),
    "empty_log_in_tail": (f"{BASE_HISTORY} L3(150,150) L4(150,200)", "1 2 4"),
    "empty_first_log": ("D1(100,110) L2(110,110) L3(110,150)", "1 2 3"),
    "gap": (f"{BASE_HISTORY} L3(150,200,nul) L4(200,250)", "1 2"),
    "striped": (
        "D1(100,110) L2(90,150,x2) L3(150,200,x2) L4(200,250,x2)",
        "1 2 2 3 3 4 4",
    ),
    "fork": (f"{BASE_HISTORY} L3(150,200) L4(150,220) L5(220,260)", "1 2 3 4 5"),
    "shortcut": (
        f"{BASE_HISTORY} L3(150,200) L4(200,250) L5(250,300) L6(150,250)",
        "1 2 3 6 4 5",
    ),
    "stray_overlap": (f"{BASE_HISTORY} L3(150,200) L4(170,180) L5(200,250)", "1 2 3 5"),
    "inverted_log": (f"{BASE_HISTORY} L3(150,200) L4(200,150)", "1 2 3"),
    "no_start": ("D1(100,110) D2(120,130,nostart)", "1"),
    "no_lineage": (f"{BASE_HISTORY} L3(150,200,b=null) L4(200,250,b=null)", "1 2 3"),
    "diff_without_end": (f"{BASE_HISTORY} I3(120,null)", "1 3"),
    "it's [odd]": ("D1(100,110)", "1"),
}
CAPPED_CHAIN_CASES = {
    "later_full_ends_tail": (
        f"{BASE_HISTORY} L3(150,200) D4(210,220) L5(200,250,b=210)",
        "1 2 3",
    ),
    "anchor_crosses_full": (
        f"{BASE_HISTORY} D3(160,170) L4(150,200,b=160) L5(200,250,b=160)",
        "1 2 4 5",
    ),
    "only_later_fulls": ("D2(100,110) L3(90,150)", ""),
}


def make_case_catalog(cases):
    return catalog_rows({name: history for name, (history, _) in cases.items()})


@pytest.fixture(scope="module")
def catalog_of(table):
    return lambda rows: Catalog.of(*(table(name, rows[name]) for name in rows))


@pytest.fixture(scope="module")
def outputs(catalog_of):
    result = scripts.build_restore_outputs(
        catalog_of(make_case_catalog(CURRENT_CHAIN_CASES)), scripts.PLAN_AND_SCRIPT
    )
    return scripts.RestoreOutputs(
        result.plan.collect(), result.script.sort("statement_no").collect()
    )


@pytest.fixture(scope="module")
def capped_plan(catalog_of):
    return restore_plan(
        catalog_of(make_case_catalog(CAPPED_CHAIN_CASES)), date(2024, 1, 1)
    ).collect()


def statements(outputs, db):
    return [row.statement for row in outputs.script if row.db == db]


@pytest.mark.parametrize("db", CURRENT_CHAIN_CASES)
def test_current_chain(outputs, db):
    assert numbers(outputs.plan, db, "bak_id") == [
        int(n) for n in CURRENT_CHAIN_CASES[db][1].split()
    ]


@pytest.mark.parametrize("db", CAPPED_CHAIN_CASES)
def test_chain_respects_max_full_date(capped_plan, db):
    assert numbers(capped_plan, db, "bak_id") == [
        int(n) for n in CAPPED_CHAIN_CASES[db][1].split()
    ]


def test_restore_order_is_numbered_per_stripe(outputs):
    rows = sorted(row for row in outputs.plan if row.db == "striped")
    assert [row.restore_order for row in rows] == [1, 2, 1, 3, 2, 4, 3]


def test_script_contains_expected_statements(outputs):
    assert statements(outputs, "normal") == [
        "restore database normal from DISK = '/backups/normal/1_1.bak' with NORECOVERY , REPLACE",
        "restore database normal from DISK = '/backups/normal/5_1.dif' with NORECOVERY",
        "restore log normal from DISK = '/backups/normal/6_1.trn' with NORECOVERY",
        "restore log normal from DISK = '/backups/normal/7_1.trn' with NORECOVERY",
        "RESTORE DATABASE normal WITH RECOVERY",
    ]


def test_emits_recovery_statement_for_database_without_plan(outputs):
    assert statements(outputs, "no_full") == ["RESTORE DATABASE no_full WITH RECOVERY"]


def test_escapes_database_names_and_paths(outputs):
    assert statements(outputs, "it's [odd]")[0] == (
        "restore database [it's [odd]]] from DISK = '/backups/it''s [odd]/1_1.bak'"
        " with NORECOVERY , REPLACE"
    )


@pytest.mark.parametrize("mode", [0, 4, -1])
def test_unsupported_modes_return_no_outputs(catalog_of, mode):
    assert scripts.build_restore_outputs(
        catalog_of(make_case_catalog(CAPPED_CHAIN_CASES)), mode
    ) == (None, None)


def test_script_for_selected_databases_matches_subset_of_full_script(
    spark, outputs, tmp_path
):
    data_dir = write_tables(tmp_path / "in", **make_case_catalog(CURRENT_CHAIN_CASES))
    out_dir = str(tmp_path / "out")
    restore.restore_script(
        spark, data_dir, out_dir, databases=["STRIPED  ", "Fork", "absent"]
    )
    lines = read_script_lines(Store(spark, out_dir))
    assert lines == statements(outputs, "fork") + statements(outputs, "striped")


def test_deep_chain_with_shortcuts_is_fully_traversed(spark):
    session, depth = spark.newSession(), 100_000
    session.conf.set(TASK_ROWS_KEY, 20_000)
    steps = session.range(depth).select("id", (col("id") + 1).alias("end"))
    shortcuts = session.range(0, depth, 1_000).select("id", col("id") + 2)
    logs = steps.union(shortcuts).select(
        lit("deep").alias("db"),
        lit(1).cast(LSN_TYPE).alias("database_backup_lsn"),
        col("id").cast(LSN_TYPE).alias("first_lsn"),
        col("end").cast(LSN_TYPE).alias("last_lsn"),
    )
    seeds = logs.groupBy("db").agg(F.min("first_lsn").alias("seed_lsn"))
    level = col("first_lsn") + 1 - floor((col("first_lsn") + 998) / 1_000)
    counts_df = log_chain(logs, seeds).agg(
        count("*"), count_if(col("log_level") != level)
    )
    assert collect_sorted_rows(counts_df) == [(depth + 100, 0)]


def test_restore_reach_with_many_full_backups_in_one_lineage(spark, tmp_path):
    rng = random.Random(3)
    spans = [(n, n + 10) for n in range(0, 400, 10) if n != 300]
    spans += [
        (n, n + rng.choice([5, 20, 30])) for n in rng.sample(range(0, 260, 10), 9)
    ]
    backups = [("L", *span) for span in spans] + [
        ("D", n, n + 1) for n in range(2, 400, 14)
    ]
    history = " ".join(
        f"{kind}{n}({a},{b},day=1)" for n, (kind, a, b) in enumerate(backups)
    )
    rows = catalog_rows({"crowded": history, "plain": CURRENT_CHAIN_CASES["fork"][0]})
    data_dir = write_tables(tmp_path, **rows)
    result = recovery.restore_reach_per_full(spark, data_dir)
    assert_matches_sql(result, data_dir, expected_sql("restore_reach_per_full"))


def test_logs_sharing_only_first_or_last_lsn_form_separate_runs(catalog_of):
    rows = catalog_rows(
        {
            "apart": "L1(10,20) L2(10,20) L3(10,30) L4(25,30)",
            "tied": "L1(0,10) L2(10,20) L3(10,30) L4(25,30) L5(30,40) L6(40,50,b=7)",
        }
    )
    runs = find_contiguous_runs(catalog_of(rows).usable(LOG))
    assert collect_sorted_rows(runs, "db", "logs") == [("apart", 1)] * 4 + [
        ("tied", 1),
        ("tied", 5),
    ]


def test_finds_cheapest_restore_paths(catalog_of):
    cases = {
        "logs_beat_diff": (f"{BASE_HISTORY} I3(160,170,size=9) L4(150,200)", [1, 2, 4]),
        "diff_beats_logs": (
            "D1(100,110) L2(90,150,size=9) I3(160,170) L4(150,200)",
            [1, 3, 4],
        ),
        "overlap": (
            f"{BASE_HISTORY} L3(150,200,size=9) L4(120,180) L5(170,200)",
            [1, 2, 4, 5],
        ),
        "reach_beats_price": (f"{BASE_HISTORY} D3(300,310,size=99)", [3]),
        "fewer_backups": (f"{BASE_HISTORY} L3(150,200) L4(100,200,size=2)", [1, 4]),
    }
    steps = find_cheapest_paths(catalog_of(make_case_catalog(cases))).steps.collect()
    for db, (_, expected) in cases.items():
        assert numbers(steps, db, "step_no") == expected
        assert sorted(row.step_no for row in steps if row.db == db)[-1] == len(expected)
