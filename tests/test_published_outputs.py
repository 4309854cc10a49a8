"""Tests for the tables and scripts that jobs publish in addition to their return value."""

from itertools import groupby

from backtrail.plans import audits, housekeeping, purges, restore, streams
from backtrail.plans.sql import expected_sql
from backtrail.sources.script_files import write_script
from backtrail.sources.store import Store
from tests.compare import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    read_script_lines,
)


def test_validation_routes_each_backup_to_clean_or_quarantine(
    spark, fleet_dir, out_dir
):
    audits.catalog_validation(spark, fleet_dir, out_dir)
    store = Store(spark, out_dir)
    invalid_sql = expected_sql("catalog_validation")
    for table_name, join_type in (("clean", "ANTI"), ("quarantine", "SEMI")):
        sql = f"FROM backup_sets {join_type} JOIN ({invalid_sql}) USING (backup_set_id)"
        assert_matches_sql(store.read(table_name).drop("problems"), fleet_dir, sql)


def test_history_purge_commits_both_tables_and_deleted_counts(
    spark, fleet, fleet_dir, out_dir
):
    housekeeping.catalog_history_purge(spark, fleet_dir, out_dir)
    store = Store(spark, out_dir)
    retained_sql = f"FROM backup_sets ANTI JOIN ({expected_sql('obsolete_backups')}) USING (backup_set_id)"
    assert_matches_sql(store.read("backup_sets"), fleet_dir, retained_sql)
    assert store.version == 1
    for table_name in ("backup_sets", "backup_media"):
        deleted_count = len(fleet.tables[table_name]) - store.read(table_name).count()
        assert store.state[f"{table_name}_deleted"] == deleted_count > 0


def test_relocated_catalog_preserves_unchanged_rows(spark, fleet_dir, out_dir):
    housekeeping.relocated_media_catalog(spark, fleet_dir, out_dir)
    sql = f"""
        SELECT * EXCLUDE (new_path) REPLACE (new_path AS physical_device_name)
        FROM ({expected_sql("rewritten_paths")})
    """
    assert_matches_sql(Store(spark, out_dir).read("backup_media"), fleet_dir, sql)


def test_resend_cleanup_is_idempotent(spark, fleet_dir, out_dir):
    purges.counter_resend_cleanup(spark, fleet_dir, out_dir)
    retained_sql = f"FROM counter_samples ANTI JOIN ({expected_sql('counter_resend_cleanup')}) USING (id)"
    assert_matches_sql(
        Store(spark, out_dir).read("counter_samples"), fleet_dir, retained_sql
    )
    assert purges.counter_resend_cleanup(spark, out_dir).isEmpty()


def test_runbook_has_one_section_per_server_and_lists_unplanned_databases(
    spark, fleet_dir, out_dir
):
    runbook = collect_sorted_rows(
        restore.server_recovery_runbook(spark, fleet_dir, out_dir)
    )
    store, expected = Store(spark, out_dir), []
    for server, rows in groupby(runbook, key=lambda row: row[0]):
        expected += [f"-- server {server}", *(row[-1] for row in rows)]
    assert read_script_lines(store) == expected

    inventory_sql = "SELECT lower(rtrim(server_name)), lower(rtrim(database_name)) FROM database_inventory"
    unplanned = set(run_sql(fleet_dir, inventory_sql)[1]) - {
        (row[0], row[2]) for row in runbook
    }
    assert (
        collect_sorted_rows(store.read("unplanned"), "server", "db")
        == sorted(unplanned)
        != []
    )


def test_stream_quarantines_each_rejected_change_once(spark, fleet_dir, out_dir):
    streams.stream_catalog_upsert(spark, fleet_dir, out_dir)
    rejected_sql = f"""
        SELECT DISTINCT change_id, status, payload
        FROM catalog_feed JOIN ({expected_sql("catalog_feed_ingest")}) USING (change_id)
        WHERE status NOT IN ('upsert', 'delete')
    """
    quarantine_df = (
        Store(spark, out_dir)
        .read("quarantine")
        .select("change_id", "status", "payload")
    )
    assert_matches_sql(quarantine_df, fleet_dir, rejected_sql)


def test_long_script_preserves_order_across_files(cramped, out_dir):
    statements_df = cramped.range(200).selectExpr(
        "'a' db", "-id statement_no", "string(id) statement"
    )
    with (store := Store(cramped, out_dir)).commit() as commit:
        write_script(commit, statements_df)
    assert read_script_lines(store) == [str(n) for n in reversed(range(200))]
    assert len(store.read("script_text").inputFiles()) > 4
