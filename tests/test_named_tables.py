"""Tests for running jobs against tables in the Spark session catalog."""

from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from backtrail.cli import main
from backtrail.operators.purge import UNTIL_EMPTY
from backtrail.plans import purges, restore, streams
from backtrail.plans.named_tables import nightly_upkeep
from backtrail.plans.sql import expected_sql
from backtrail.sources.catalog_layout import shard_backups
from backtrail.sources.named import (
    MissingTableError,
    TableLayout,
    create_namespace,
    get_table_layout,
    replace_tables,
)
from backtrail.sources.tables import SchemaError, read_table
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.fleet import write_tables


def contents(files):
    return {
        file: Path(unquote(file.removeprefix("file:"))).read_bytes() for file in files
    }


def list_table_names(spark, namespace):
    return sorted(table.name for table in spark.catalog.listTables(namespace))


@pytest.fixture(scope="module")
def catalog(spark, fleet_dir):
    """Create a namespace containing the fleet's backup catalog tables."""
    namespace = create_namespace(spark)
    for table in ("backup_sets", "backup_media"):
        read_table(spark, fleet_dir, table).write.saveAsTable(f"{namespace}.{table}")
    return namespace


@pytest.fixture
def names(spark, catalog):
    """Return the table names for `nightly_upkeep`. The last three tables do not exist yet."""
    namespace = create_namespace(spark)
    inputs = f"{catalog}.backup_sets", f"spark_catalog.{catalog}.`backup_media`"
    return (
        *inputs,
        f"{namespace}.counter_samples",
        f"{namespace}.plan",
        f"{namespace}.script",
    )


def test_jobs_read_from_namespace(spark, catalog, fleet_dir, out_dir):
    plan = restore.restore_plan(spark, f"tables:{catalog}", out_dir)
    assert_matches_sql(plan, fleet_dir, expected_sql("restore_plan"))
    with pytest.raises(MissingTableError, match="counter_samples"):
        purges.counter_purge(spark, f"tables:{catalog}")


def test_stream_processes_appends_to_sharded_table(spark, catalog, fleet_dir, out_dir):
    namespace = create_namespace(spark)
    backup_sets = read_table(spark, fleet_dir, "backup_sets")
    for batch in range(2):
        df, layout = shard_backups(
            backup_sets.filter(f"pmod(backup_set_id, 2) = {batch}"), 4
        )
        writer = df.write.partitionBy(*layout.partition_columns)
        writer.saveAsTable(f"{namespace}.backup_sets", mode="append")
        plan = streams.stream_restore_plan(
            spark, f"tables:{catalog}", out_dir, f"tables:{namespace}"
        )
    assert_matches_sql(plan, fleet_dir, expected_sql("restore_plan"))


def test_stream_does_not_reprocess_named_table_rows(spark, fleet_dir, out_dir):
    def summarize():
        return streams.stream_counter_daily(spark, f"tables:{namespace}", out_dir)

    namespace = create_namespace(spark)
    readings = read_table(spark, fleet_dir, "counter_samples")
    with pytest.raises(MissingTableError, match="counter_samples"):
        summarize()
    readings.write.saveAsTable(f"{namespace}.counter_samples", "orc")
    for _ in range(2):
        assert_matches_sql(summarize(), fleet_dir, expected_sql("stream_counter_daily"))
    replace_tables({f"{namespace}.counter_samples": (readings, TableLayout("orc"))})
    with pytest.raises(ValueError, match="has been rewritten"):
        summarize()


def test_upkeep_preserves_external_files_and_is_idempotent(spark, names, fleet_dir):
    counters, plan, script = names[2:]
    external_df = spark.catalog.createTable(
        counters, f"{fleet_dir}/counter_samples.parquet", "parquet"
    )
    files = contents(external_df.inputFiles())
    purge_count = len(run_sql(fleet_dir, expected_sql("readings_in_range"))[1])
    queries = {
        counters: "readings_after_range",
        plan: "restore_plan",
        script: "restore_script",
    }
    for deleted in (purge_count, 0):
        report = nightly_upkeep(spark, *names, max_iterations=UNTIL_EMPTY)
        totals = report.agg(
            *map(F.sum, ("rows_deleted", "rows_left", "plan_files", "statements"))
        )
        assert totals.first() == (
            deleted,
            *(spark.table(name).count() for name in queries),
        )
        for name, query_name in queries.items():
            assert_matches_sql(spark.table(name), fleet_dir, expected_sql(query_name))
    assert contents(files) == files
    assert list_table_names(spark, plan.partition(".")[0]) == [
        "counter_samples",
        "plan",
        "script",
    ]


def test_upkeep_preserves_managed_table_layout_and_files(
    spark, names, fleet_dir, caplog
):
    counters, plan, _ = names[2:]
    readings = read_table(spark, fleet_dir, "counter_samples").fillna(
        0.0, ["counter_value"]
    )
    first_id = readings.agg(F.min("id")).first()[0]
    kind = when(col("id") == first_id, "emptied").when(
        col("id") % 2 == 0, "it's 50%/a=b"
    )
    writer = readings.withColumn("kind", kind).write.format("orc").partitionBy("kind")
    writer.bucketBy(2, "id").sortBy("tick").saveAsTable(counters)
    spark.range(3).write.saveAsTable(plan)
    layout = get_table_layout(spark, counters)
    original_rows = collect_sorted_rows(spark.table(counters))
    files = contents(spark.table(counters).inputFiles())

    options = (
        "--databases SALES --batch-size 4 --max-iterations 2 --now 2024-02-01".split()
    )
    main(["nightly_upkeep", *names, *options], spark)
    assert "'records_deleted': 8" in caplog.text
    assert (
        collect_sorted_rows(spark.table(counters)) == original_rows[8:]
        and contents(files) == files
    )
    assert (
        get_table_layout(spark, counters)
        == layout
        == ("orc", ("kind",), ("id",), ("tick",), 2)
    )
    assert spark.sql(f"SHOW PARTITIONS {counters}").count() == 2
    assert collect_sorted_rows(spark.table(plan).select("db").distinct()) == [
        ("sales",)
    ]

    namespace = plan.partition(".")[0]
    (archived_table,) = (
        name for name in list_table_names(spark, namespace) if "_before_" in name
    )
    assert spark.table(f"{namespace}.{archived_table}").count() == 3


def test_upkeep_rejects_invalid_tables_before_writing(spark, names, fleet_dir):
    counters = names[2]
    namespace = names[2].partition(".")[0]
    with pytest.raises(MissingTableError, match="counter_samples"):
        nightly_upkeep(spark, *names)
    read_table(spark, fleet_dir, "counter_samples").drop("tick").write.saveAsTable(
        counters
    )
    spark.sql(f"CREATE VIEW {namespace}.shown AS SELECT *, 0L AS tick FROM {counters}")
    invalid_cases = [
        (SchemaError, "tick", names),
        (ValueError, "Parquet or ORC", (*names[:2], f"{namespace}.shown", *names[3:])),
        (ValueError, "different", (*names[:4], names[0].upper())),
        (ValueError, "not the name", (*names[:4], "script; DROP TABLE x")),
        (MissingTableError, "namespace", (*names[:4], "nowhere.script")),
    ]
    for error, message, tables in invalid_cases:
        with pytest.raises(error, match=message):
            nightly_upkeep(spark, *tables)
    assert list_table_names(spark, namespace) == ["counter_samples", "shown"]


def test_upkeep_handles_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    namespace = create_namespace(spark)
    tables = ("backup_sets", "backup_media", "counter_samples", "plan", "script")
    for table in tables[:3]:
        spark.catalog.createTable(
            f"{namespace}.{table}", f"{data_dir}/{table}.parquet", "parquet"
        )
    assert nightly_upkeep(
        spark, *(f"{namespace}.{table}" for table in tables)
    ).isEmpty()


def test_no_table_is_replaced_if_any_write_fails(spark):
    first, second = (f"{create_namespace(spark)}.numbers" for _ in range(2))
    replace_tables({first: (spark.range(2), TableLayout())})
    failing_df = spark.range(2).filter(raise_error("made-up failure").isNull())
    with pytest.raises(Exception, match="made-up failure"):
        replace_tables(
            {
                first: (spark.range(5), TableLayout()),
                second: (failing_df, TableLayout()),
            }
        )
    assert spark.table(first).count() == 2 and not spark.catalog.tableExists(second)
