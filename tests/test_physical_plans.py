"""Physical plan tests covering column pruning, shuffles and broadcasts."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from backtrail.operators.catalog import Catalog
from backtrail.operators.chain import Chains, get_current_bases, build_current_chains
from backtrail.operators.purge import find_id_range
from backtrail.operators.scripts import SCRIPT, build_restore_outputs
from backtrail.plans import purge_planning, purges, restore
from backtrail.plans.defaults import SNAPSHOT_TIME
from backtrail.scaling.blocks import coalesce_if_small
from backtrail.scaling.joins import lookup_join
from backtrail.sources.footers import row_count
from backtrail.sources.scratch import ensure_row_bound_with_range, stage, value_range
from backtrail.sources.tables import read_any_table
from tests.compare import collect_sorted_rows
from tests.physical import count_spark_jobs, physical_plan, count_table_scans


def test_base_selection_avoids_windows_and_filters_logs_early(
    unhinted, fleet_dir, written
):
    build_current_chains(Catalog.read(unhinted, fleet_dir))
    assert not any("Window" in plan or "description" in plan for plan in written)
    candidate_logs_plan = written[1]
    assert re.findall(r"\w+(?:Merge|Hash)Join", candidate_logs_plan) == [
        "SortMergeJoin",
        "BroadcastHashJoin",
    ]


def test_base_selection_scans_large_history_once(spark, unhinted, fleet_dir, written):
    expected = collect_sorted_rows(get_current_bases(Catalog.read(spark, fleet_dir)))
    written.clear()
    unhinted.conf.set("spark.backtrail.taskRows", 16)
    assert (
        collect_sorted_rows(get_current_bases(Catalog.read(unhinted, fleet_dir)))
        == expected
    )
    assert count_table_scans("backup_sets", *written) == 1


@pytest.mark.parametrize(
    ("rows", "ends"), [(0, (None, None)), (1, (None, None)), (9, (1, 8))]
)
def test_value_range_computed_during_staging_needs_no_spark_job(spark, rows, ends):
    ids_df = spark.range(rows).selectExpr("nullif(id, 0) AS id")
    staged_df, count = ensure_row_bound_with_range(ids_df, "id")
    assert (
        count == rows
        and value_range(staged_df, "id") == value_range(ids_df, "id") == ends
    )
    assert count_spark_jobs(spark, lambda: value_range(staged_df, "id")) == 0


def test_requested_restore_plans_stays_within_staged_table_limit(
    unhinted, fleet_dir, written
):
    restore.requested_restore_plans(unhinted, fleet_dir)
    *staging_plans, _ = written
    assert len(staging_plans) <= 5


def test_purge_rewrites_table_without_shuffle(unhinted, fleet_dir, written):
    deleted_df = purges.counter_purge(unhinted, fleet_dir, batch_size=5)
    (rewrite_plan,) = written
    assert "Exchange" not in rewrite_plan
    assert "GreaterThan(id" in rewrite_plan
    assert "LessThanOrEqual(id" in physical_plan(deleted_df)


@pytest.mark.parametrize(("rows", "is_broadcast"), [(100, True), (101, False)])
def test_lookup_join_broadcasts_only_small_tables(unhinted, rows, is_broadcast):
    unhinted.conf.set("spark.backtrail.taskRows", 100)
    joined_df = lookup_join(unhinted.range(10), unhinted.range(rows), ["id"])
    assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(("rows", "is_shuffled"), [(0, False), (24, False), (25, True)])
def test_group_by_avoids_shuffle_only_for_single_block_tables(
    unhinted, rows, is_shuffled
):
    unhinted.conf.set("spark.backtrail.taskRows", 100)
    counts_df = (
        coalesce_if_small(stage(unhinted.range(rows, numPartitions=3)))
        .groupBy("id")
        .count()
    )
    assert ("Exchange" in physical_plan(counts_df)) == is_shuffled
    assert collect_sorted_rows(counts_df) == [(row_id, 1) for row_id in range(rows)]


@pytest.mark.parametrize(
    ("db", "are_short"), [("id % 50", True), ("least(id, 200)", False)]
)
def test_chains_are_short_unless_one_exceeds_task_row_limit(cramped, db, are_short):
    logs_df = stage(cramped.range(300).selectExpr(f"string({db}) AS db"))
    assert (
        Chains(catalog=None, bases=None, first_logs=None, logs=logs_df).are_short
        == are_short
    )


def test_short_plans_are_scripted_without_staging(spark, cramped, fleet_dir, written):
    single_pass_rows = collect_sorted_rows(
        build_restore_outputs(Catalog.read(spark, fleet_dir), SCRIPT).script
    )
    assert not any("restore_order" in plan for plan in written)
    multi_block_rows = collect_sorted_rows(
        build_restore_outputs(Catalog.read(cramped, fleet_dir), SCRIPT).script
    )
    assert any("restore_order" in plan for plan in written)
    assert single_pass_rows == multi_block_rows


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (restore.restore_plan, 16),
        (restore.restore_script, 19),
        (restore.relocated_plan_and_script, 22),
        (restore.requested_restore_plans, 34),
        (purge_planning.purge_dry_run, 12),
    ],
)
def test_main_jobs_stay_within_spark_job_limit(spark, data_root, job, most):
    assert (
        count_spark_jobs(
            spark, lambda: job(spark, str(data_root / "sf0.001")).collect()
        )
        <= most
    )


@pytest.mark.parametrize("has_statistics", [True, False])
def test_find_id_range_avoids_full_scan(
    unhinted, tmp_path, monkeypatch, has_statistics
):
    out_of_order_table = pa.table({"id": [3, 5, 8, 9], "tick": [2**31 - 1, 0, 0, None]})
    pq.write_table(
        out_of_order_table, tmp_path / "t.parquet", 2, write_statistics=has_statistics
    )
    counters_df = read_any_table(unhinted, str(tmp_path), "t")
    plans = []
    original_collect = type(counters_df).collect

    def spy_collect(df):
        rows = original_collect(df)
        plans.append(physical_plan(df))
        return rows

    monkeypatch.setattr(type(counters_df), "collect", spy_collect)
    assert (
        find_id_range(counters_df, None, SNAPSHOT_TIME) == (3, 8)
        and row_count(counters_df) == 4
    )
    end_id_plan, begin_id_plan, count_plan = plans
    assert (
        "LessThanOrEqual(tick" in end_id_plan
        and "PushedAggregation: [COUNT(*)]" in count_plan
    )
    assert (
        "PushedAggregation: [MIN(id)]" if has_statistics else "LessThanOrEqual(id,5)"
    ) in begin_id_plan
