"""Tests for approximate jobs, using error bounds, holdout data and feasibility checks."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from backtrail.models import backup_advice
from backtrail.models.restore_time import DurationModel, join_restore_history
from backtrail.operators.catalog import Catalog
from backtrail.plans import forecasts, purge_planning, reports
from backtrail.plans.defaults import DURATION_HOLDOUT_START, RISK_HOLDOUT_START
from backtrail.plans.sql import expected_sql
from backtrail.sources.store import Store
from backtrail.sources.tables import read_table
from tests.compare import collect_sorted_rows, run_sql
from tests.fleet import write_tables
from tests.histories import catalog_rows


def select(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def assert_quantiles(result, groups, probabilities):
    values_by_key = {(key1, key2): values for key1, key2, values in groups}
    rows = result.collect()
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for row in rows:
        group = values_by_key[row[:2]]
        for probability, estimate in zip(probabilities, row[3:], strict=True):
            assert estimate in group
            assert sum(value < estimate for value in group) <= (
                probability + 0.01
            ) * len(group)
            assert sum(value <= estimate for value in group) >= (
                probability - 0.01
            ) * len(group)


@pytest.fixture(params=["fleet", "sf0.1"])
def data_dir(request, fleet_dir, data_root):
    return fleet_dir if request.param == "fleet" else str(data_root / request.param)


def test_duration_quantiles(spark, data_dir):
    groups = select(
        data_dir,
        f"""
        SELECT lower(rtrim(server_name)), upper(rtrim(backup_type)),
            list(floor(epoch(backup_finish_date - backup_start_date)))
        FROM backup_sets SEMI JOIN ({expected_sql("usable_backup_files")}) USING (backup_set_id)
        WHERE server_name IS NOT NULL AND backup_finish_date >= backup_start_date GROUP BY ALL
        """,
    )
    result = reports.approx_backup_duration_quantiles(spark, data_dir)
    assert_quantiles(result, groups, [0.5, 0.95, 0.99])


def test_expired_value_quantiles(spark, data_dir):
    groups = select(
        data_dir,
        f"""
        SELECT lower(rtrim(database_name)), counter_name, list(counter_value)
        FROM ({expected_sql("expired_readings")}) WHERE isfinite(counter_value) GROUP BY ALL
        """,
    )
    result = purge_planning.approx_expired_value_quantiles(spark, data_dir)
    assert_quantiles(result, groups, [0.5, 0.95])


def test_series_per_day(spark, data_dir):
    by_day = defaultdict(list)
    for day, *series in select(
        data_dir,
        """
        SELECT make_timestamp(tick * 1000000)::DATE, lower(rtrim(database_name)), object_name,
            counter_name
        FROM counter_samples
        """,
    ):
        if day and None not in series:
            by_day[day].append(tuple(series))
    rows = purge_planning.approx_series_per_day(spark, data_dir).collect()
    assert {row.sample_day: row.samples for row in rows} == {
        d: len(s) for d, s in by_day.items()
    }
    for row in rows:
        for days, estimate in ((1, row.day_series), (16, row.retained_series)):
            window = (
                by_day.get(row.sample_day - timedelta(offset), [])
                for offset in range(days)
            )
            assert estimate == pytest.approx(len(set().union(*window)), rel=0.05, abs=2)


def test_duration_model_beats_median_baseline_on_holdout(spark, data_root, out_dir):
    data_dir = str(data_root / "sf0.01")
    rows = forecasts.restore_duration_model(spark, data_dir, out_dir).collect()
    labelled = [row for row in rows if (row.actual_seconds or 0) > 0]
    errors = [
        abs(math.log(row.predicted_seconds / row.actual_seconds)) for row in labelled
    ]
    state = Store(spark, out_dir).state
    assert len(labelled) >= 100
    assert sum(errors) / len(errors) == pytest.approx(state["model_error"])
    assert state["model_error"] <= 0.6 * state["baseline_error"]

    history = read_table(spark, data_dir, "restore_history")
    restores = join_restore_history(history, Catalog.read(spark, data_dir))
    rescored = restores.select("restore_id", DurationModel(**state["model"]).seconds())
    assert {(row.restore_id, row.predicted_seconds) for row in rows} <= set(
        collect_sorted_rows(rescored)
    )


def test_holdout_durations_do_not_leak_into_predictions(
    spark, fleet, fleet_dir, tmp_path
):
    history = [
        (
            row | {"duration_seconds": 77_777}
            if row["restore_date"] and row["restore_date"] >= DURATION_HOLDOUT_START
            else row
        )
        for row in fleet.tables["restore_history"]
    ]
    altered_dir = write_tables(tmp_path, **fleet.tables | {"restore_history": history})
    original, altered = (
        collect_sorted_rows(
            forecasts.restore_duration_model(spark, input_dir),
            "restore_id",
            "predicted_seconds",
        )
        for input_dir in (fleet_dir, altered_dir)
    )
    assert original == altered
    assert original and all(0 < seconds < math.inf for _, seconds in original)


def test_duration_model_predicts_one_second_without_training_data(spark, fleet_dir):
    early_cutoff = DURATION_HOLDOUT_START.replace(year=2000)
    predictions = forecasts.restore_duration_model(
        spark, fleet_dir, train_before=early_cutoff
    )
    assert set(collect_sorted_rows(predictions, "predicted_seconds")) == {(1.0,)}


@pytest.mark.parametrize(("durations", "expected"), [([9], 9), ([4, 16], 8)])
def test_constant_features_predict_geometric_mean(spark, tmp_path, durations, expected):
    train_date = DURATION_HOLDOUT_START - timedelta(days=1)
    restores = [
        *((train_date, seconds) for seconds in durations),
        (DURATION_HOLDOUT_START, None),
    ]
    history = [
        {
            "restore_id": n,
            "backup_set_id": 1,
            "restore_date": day,
            "duration_seconds": seconds,
        }
        for n, (day, seconds) in enumerate(restores)
    ]
    data_dir = write_tables(
        tmp_path, **catalog_rows({"db": "D1(1,2)"}), restore_history=history
    )
    (row,) = forecasts.restore_duration_model(spark, data_dir).collect()
    assert row.predicted_seconds == pytest.approx(expected, rel=1e-3)


def test_log_loss_risk_meets_auc_threshold_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    loss_dbs = select(
        data_dir,
        f"""
        SELECT db FROM ({expected_sql("backup_history")})
        ANTI JOIN ({expected_sql("usable_backup_files")}) USING (backup_set_id)
        WHERE backup_type = 'L' AND NOT is_copy_only AND backup_start_date >= '{RISK_HOLDOUT_START}'
        """,
    )
    risks = collect_sorted_rows(forecasts.log_loss_risk(spark, data_dir), "db", "risk")
    positives, negatives = (
        [r for db, r in risks if ((db,) in loss_dbs) == label]
        for label in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert min(len(positives), len(negatives)) >= 50
    assert u_statistic / (len(positives) * len(negatives)) >= 0.62


def test_holdout_backups_do_not_leak_into_risk_scores(
    spark, fleet, fleet_dir, tmp_path
):
    train_rows = [
        row
        for row in fleet.backups
        if row["backup_start_date"] and row["backup_start_date"] < RISK_HOLDOUT_START
    ]
    train_dir = write_tables(tmp_path, backup_sets=train_rows, backup_media=fleet.media)
    risks = collect_sorted_rows(forecasts.log_loss_risk(spark, fleet_dir))
    assert risks == collect_sorted_rows(forecasts.log_loss_risk(spark, train_dir))
    assert all(0 <= row[-1] <= 1 for row in risks)
    assert [row[:-1] for row in risks] == select(
        train_dir,
        f"""
        SELECT db, count(*), count(*) FILTER (backup_set_id NOT IN (
            SELECT backup_set_id FROM ({expected_sql("usable_backup_files")})))
        FROM ({expected_sql("scheduled_backups")})
        WHERE backup_type = 'L' AND db IS NOT NULL GROUP BY db ORDER BY db
        """,
    )


def test_advice_covers_every_registered_database_and_meets_feasible_targets(
    spark, fleet_dir
):
    advice = {
        row.db: row
        for row in forecasts.backup_schedule_advice(spark, fleet_dir).collect()
    }
    targets_sql = (
        f"SELECT db, rpo_minutes FROM ({expected_sql('recovery_point_report')})"
    )
    for db, target in select(fleet_dir, targets_sql):
        row = advice[db]
        hours = row.diff_interval_hours or row.full_interval_hours
        assert row.worst_loss_minutes == (row.log_interval_minutes or 60 * hours)
        assert row.meets_target == (None if target is None else target >= 1)


def test_advice_selects_lowest_cost_candidate_schedule(spark):
    full_bytes = 10**12
    rates = {"quiet": 10**6, "steady": 10**10, "churning": 10**12}

    def cost(rate, full_hours, diff_hours):
        diffs = full_hours / diff_hours - 1 if diff_hours else 0
        last_diff = (
            min(rate * (full_hours - diff_hours), full_bytes) if diff_hours else 0
        )
        restore_bytes = full_bytes + last_diff + rate * (diff_hours or full_hours)
        cycle_bytes = (
            full_bytes
            + diffs * min(rate * full_hours / 2, full_bytes)
            + rate * full_hours
        )
        return restore_bytes * cycle_bytes * (16 * 24 / full_hours + 1)

    profiles = spark.createDataFrame(
        [(db, full_bytes, float(rate), float(rate), 5.0) for db, rate in rates.items()],
        ["db", "full_bytes", "diff_rate", "log_rate", "current_log_minutes"],
    )
    targets = spark.createDataFrame(
        [(db, 30) for db in rates], "db string, rpo_minutes int"
    )
    advice = backup_advice.recommend_schedules(
        profiles, targets, curves=spark.range(0)
    ).collect()
    for row in advice:
        best = min(
            backup_advice.DATA_SCHEDULES, key=lambda hours: cost(rates[row.db], *hours)
        )
        assert (row.full_interval_hours, row.diff_interval_hours) == best
        assert row.log_interval_minutes == 15
    assert len({row.full_interval_hours for row in advice}) > 1
