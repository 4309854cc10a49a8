"""Tests that every job with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from inspect import signature

import pyarrow.parquet as pq
import pytest

from backtrail.cli import get_all_jobs
from backtrail.plans.sql import expected_sql
from tests.compare import assert_matches_sql
from tests.fleet import arrow_table, write_tables

JOBS = {name: job for name, job in get_all_jobs().items() if expected_sql(name)}

# All jobs run on the dirty fleet data. Other datasets run a subset unless --every-dataset is set.
SELECTIONS = {
    "split": (
        "cheapest_restore_path",
        "restore_script",
        "point_in_time_restore",
        "restore_reach_per_full",
        "log_gaps",
        "log_stretches",
        "counter_lateness",
        "counter_purge_call_sequence",
        "irreplaceable_backups",
        "standby_catchup_logs",
    ),
    "fleet": tuple(sorted(JOBS, key=lambda name: not name.startswith("stream"))),
    "empty": ("restore_script", "counter_purge_resumed", "stream_counter_retention"),
    "sf0.01": (
        "restore_plan",
        "relocated_plan_and_script",
        "counter_purge",
        "purge_dry_run",
    ),
}


def in_two_deliveries(job, fleet, folder):
    """Land each table in two batches, not ordered by time, and run the job after each batch."""
    for batch in range(2):
        for table, rows in fleet.tables.items():
            (folder / table).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(table, rows[batch::2]), folder / table / f"{batch}.parquet"
            )
        result = job(str(folder / "out"), landing_dir=str(folder))
    return result


def pytest_generate_tests(metafunc):
    if "case" in metafunc.fixturenames:
        run_all = metafunc.config.getoption("--every-dataset", default=False)
        cases = [
            (dataset, name)
            for dataset, names in SELECTIONS.items()
            for name in (JOBS if run_all else names)
        ]
        metafunc.parametrize("case", cases, ids="-".join)


@pytest.fixture(scope="module")
def checks(request, spark, cramped, fleet, fleet_dir, data_root, tmp_path_factory):
    """Run the selected cases concurrently, since each spends most of its time waiting."""
    setups = {
        "split": (cramped, fleet_dir),
        "fleet": (spark, fleet_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
        "sf0.01": (spark, str(data_root / "sf0.01")),
    }

    def check_job(dataset, name):
        session, data_dir = setups[dataset]
        job = partial(JOBS[name], session, data_dir)
        if dataset == "fleet" and name.startswith("stream"):
            job = partial(in_two_deliveries, job, fleet, tmp_path_factory.mktemp(name))
        assert_matches_sql(job(), data_dir, expected_sql(name))

    items = (item for item in request.session.items if "checks" in item.fixturenames)
    cases = [item.callspec.params["case"] for item in items]
    with ThreadPoolExecutor(max_workers=8) as pool:
        yield {case: pool.submit(check_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def test_job_matches_reference_sql(checks, case):
    checks[case].result()
