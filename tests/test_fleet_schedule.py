"""Tests for the fleet restore schedule: capacity limits, priority order and wait time bounds."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, groupby, permutations

import pytest

from backtrail.models.fleet_restore import MAX_DURATION_SECONDS, schedule_restores
from backtrail.plans.forecasts import fleet_restore_schedule
from backtrail.plans.sql import expected_sql
from tests.compare import collect_sorted_rows, run_sql
from tests.fleet import write_tables

DEMANDS_SCHEMA = (
    "db string, rpo_minutes int, server string, duration_seconds double,"
    " needs array<struct<resource string, slots int>>"
)
SOURCES_SQL = rf"""
    SELECT DISTINCT db, unnest([
        'host ' || nullif(nullif(
            regexp_extract(lower(physical_file_name), '^(\\\\|https://)([^\\/]*)', 2), ''), '.'),
        if(device_type = 'Tape', 'tape library', NULL)])
    FROM ({expected_sql("restore_plan")})
"""
LIMITS_SQL = """
    SELECT lower(rtrim(kind)) || ' ' || lower(rtrim(resource)), min(slots) FILTER (slots > 0),
        min(bytes_per_second) FILTER (bytes_per_second > 0)
    FROM restore_capacities GROUP BY 1
"""
FACTS_SQL = f"""
    SELECT db, estimated_seconds, restore_bytes, min(rpo_minutes),
        list(coalesce(lower(rtrim(server_name)), 'spare'))
    FROM ({expected_sql("restore_time_estimates")})
    JOIN ({expected_sql("chain_summary")}) USING (db)
    LEFT JOIN database_inventory ON db = lower(rtrim(database_name)) GROUP BY ALL
"""


def sensitivity(row):
    return math.inf if row.rpo_minutes is None else row.rpo_minutes


@pytest.mark.parametrize(
    ("session", "dataset", "wave_size"),
    [("spark", "fleet", 512), ("cramped", "sf0.01", 32)],
)
def test_schedule_satisfies_constraints(
    request, fleet_dir, data_root, session, dataset, wave_size
):
    data_dir = fleet_dir if dataset == "fleet" else str(data_root / dataset)
    spark = request.getfixturevalue(session)
    rows = fleet_restore_schedule(spark, data_dir, wave_size=wave_size).collect()
    expected_by_db = {db: rest for db, *rest in run_sql(data_dir, FACTS_SQL)[1]}
    assert sorted(row.db for row in rows) == sorted(expected_by_db)

    resources = {row.db: {f"server {row.server}"} for row in rows}
    for db, source in run_sql(data_dir, SOURCES_SQL)[1]:
        resources[db] |= {source} - {None}
    slots = defaultdict(lambda: 1)
    throughput = defaultdict(lambda: math.inf)
    for resource, max_slots, rate in run_sql(data_dir, LIMITS_SQL)[1]:
        slots[resource], throughput[resource] = max_slots or 1, rate or math.inf
    for row in rows:
        estimate, size, target, servers = expected_by_db[row.db]
        min_throughput = min(throughput[resource] for resource in resources[row.db])
        assert row.duration_seconds == pytest.approx(
            max(1, estimate, size / min_throughput)
        )
        assert row.rpo_minutes == target and row.server in servers
        reserved_seconds = min(math.ceil(row.duration_seconds), MAX_DURATION_SECONDS)
        assert 0 <= row.start_second == row.end_second - reserved_seconds

    for resource in set().union(*resources.values()):
        restores = [row for row in rows if resource in resources[row.db]]
        events = sorted(
            [(r.start_second, 1) for r in restores]
            + [(r.end_second, -1) for r in restores]
        )
        assert max(accumulate(delta for _, delta in events)) <= slots[resource]
    for left, right in permutations(rows, 2):
        if resources[left.db] == resources[right.db] and sensitivity(
            left
        ) < sensitivity(right):
            assert left.start_second <= right.start_second

    load, total_end_time, total_load = Counter(), 0, 0
    for _, tier in groupby(sorted(rows, key=sensitivity), key=sensitivity):
        for row in (tier := list(tier)):
            load.update(
                {res: row.duration_seconds / slots[res] for res in resources[row.db]}
            )
        total_end_time += sum(row.end_second for row in tier)
        total_load += sum(
            max(r.duration_seconds, *(load[res] for res in resources[r.db]))
            for r in tier
        )
        assert total_end_time <= 3 * total_load


@pytest.mark.parametrize(
    ("wave_size", "starts"),
    [(4, [0, 10, 0, 4]), (2, [0, 10, 0, 10])],
    ids=["one wave", "two"],
)
def test_backfills_free_slot_while_higher_priority_restore_is_blocked(
    spark, wave_size, starts
):
    host = ("host", 2)
    narrow = ("narrow", 1)
    wide = ("wide", 9)
    demands = [
        ("a", 5, "narrow", 9.5, [host, narrow]),
        ("b", 10, "narrow", 3.0, [host, narrow]),
        ("c", 60, "wide", 4.0, [host, wide]),
        ("d", None, "wide", 5.0, [host, wide]),
    ]
    schedule = schedule_restores(
        spark.createDataFrame(demands, DEMANDS_SCHEMA), wave_size
    )
    assert [
        start for _, start in collect_sorted_rows(schedule, "db", "start_second")
    ] == starts


def test_empty_fleet_returns_empty_schedule(spark, tmp_path):
    assert fleet_restore_schedule(spark, write_tables(tmp_path)).isEmpty()
