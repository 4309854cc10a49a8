"""Test scans and shuffles with and without the sharded, bucketed catalog layout."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from backtrail.operators.catalog import FILE_KEY, Catalog
from backtrail.plans import restore
from backtrail.plans.named_tables import organize_catalog
from backtrail.plans.sql import expected_sql
from backtrail.scaling.bloom import apply_bloom_filter
from backtrail.settings import TASK_ROWS_KEY
from backtrail.sources.catalog_layout import shard_backups
from backtrail.sources.named import create_namespace
from backtrail.sources.tables import read_table
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.fleet import write_tables
from tests.histories import catalog_rows
from tests.physical import physical_plan, scan_metrics, shuffled_inputs


@pytest.fixture(scope="module")
def organized(spark, fleet_dir):
    namespace = create_namespace(spark)
    organize_catalog(spark, fleet_dir, namespace, shards=64, buckets=3)
    return f"tables:{namespace}"


def reads_media(plan):
    return re.search(r"FileScan[^\n]*backup_media", plan)


@pytest.mark.parametrize(
    "task_rows", [200_000, 16], ids=["calm", "with a busy media set"]
)
def test_bucketed_media_shuffles_only_skewed_media_sets(
    unhinted, organized, fleet_dir, written, task_rows
):
    unhinted.conf.set(TASK_ROWS_KEY, task_rows)
    catalog = Catalog.read(unhinted, organized)
    assert bool(catalog._busy_sets.ids) == (task_rows == 16)
    files = restore.usable_backup_files(unhinted, organized)
    assert_matches_sql(files, fleet_dir, expected_sql("usable_backup_files"))
    usable = catalog.usable().select("backup_set_id")
    assert collect_sorted_rows(usable) == sorted(
        set(collect_sorted_rows(files, "backup_set_id"))
    )
    if task_rows > 16:
        plan = restore.restore_plan_max_full_date(unhinted, organized)
        assert_matches_sql(plan, fleet_dir, expected_sql("restore_plan_max_full_date"))

    plans = [*written, *(physical_plan(df.select("*")) for df in (files, usable))]
    assert all("SortMergeJoin" in plan for plan in filter(reads_media, plans))
    shuffles = [subtree for plan in plans for subtree in shuffled_inputs(plan)]
    media_shuffles = [p for p in shuffles if reads_media(p) and "Join" not in p]
    assert all(
        re.search(r"PushedFilters: [^\n]*(In|EqualTo)\(media_set_id", p)
        for p in media_shuffles
    )
    assert bool(media_shuffles) == (task_rows == 16)


@pytest.mark.parametrize("as_table", [False, True])
def test_single_database_query_scans_one_file(spark, organized, fleet_dir, as_table):
    databases = spark.sql("SELECT 'dépôt' AS db") if as_table else ["DÉPÔT  "]
    backups = Catalog.read(spark, organized).named(databases).backups
    expected = collect_sorted_rows(
        Catalog.read(spark, fleet_dir).named(databases).backups, *backups.columns
    )
    assert collect_sorted_rows(backups) == expected != []
    assert scan_metrics(backups, "numFiles", "numOutputRows") == (1, len(expected))


def test_small_database_query_prunes_most_media_buckets(unhinted, tmp_path, written):
    tables = catalog_rows({f"db{n}": "D1(100,110) L2(90,150,x2)" for n in range(30)})
    namespace = create_namespace(unhinted)
    organize_catalog(
        unhinted, write_tables(tmp_path, **tables), namespace, shards=2, buckets=8
    )
    unhinted.conf.set(TASK_ROWS_KEY, 16)
    # Buckets are pruned either way, but the plan only reports the count with this setting disabled.
    unhinted.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", False)
    catalog = Catalog.read(unhinted, f"tables:{namespace}").only(["DB7"])
    assert collect_sorted_rows(catalog.files(), "backup_set_id") == [
        (701,),
        (702,),
        (702,),
    ]
    (media_scan,) = filter(reads_media, written)
    assert re.search("SelectedBucketsCount: [12] out of 8", media_scan)


@pytest.mark.parametrize(
    "task_rows", [200_000, 100, 16], ids=["broadcast", "Bloom", "whole"]
)
def test_media_prefilter_preserves_matching_files_for_each_strategy(
    unhinted, data_root, task_rows
):
    catalog = Catalog.read(unhinted, str(data_root / "sf0.01"))
    # Spark estimates a DataFrame built from a Python RDD to be very large.
    subset = catalog.backups.filter("backup_set_id % 4 = 0").rdd.toDF(
        catalog.backups.schema
    )
    expected = collect_sorted_rows(catalog.with_backups(subset).files(), *FILE_KEY)
    unhinted.conf.set(TASK_ROWS_KEY, task_rows)
    prefiltered = catalog.with_backups(subset).narrowed()
    assert collect_sorted_rows(prefiltered.files(), *FILE_KEY) == expected
    assert (2 * prefiltered.media.count() < catalog.media.count()) == (task_rows > 16)


@pytest.mark.parametrize("task_rows", [2_000, 100], ids=["broadcast", "Bloom"])
def test_media_set_id_range_is_pushed_down_to_scan(
    unhinted, data_root, written, task_rows
):
    catalog = Catalog.read(unhinted, str(data_root / "sf0.01"))
    recent = catalog.with_backups(
        catalog.backups.orderBy(desc("backup_set_id")).limit(1_500)
    )
    min_id, max_id = recent.backups.agg(
        F.min("media_set_id"), F.max("media_set_id")
    ).first()
    expected = collect_sorted_rows(recent.files(), *FILE_KEY)
    unhinted.conf.set(TASK_ROWS_KEY, task_rows)
    assert collect_sorted_rows(recent.narrowed().files(), *FILE_KEY) == expected
    (media_scan,) = filter(reads_media, written)
    assert f"GreaterThanOrEqual(media_set_id,{min_id})" in media_scan
    assert f"LessThanOrEqual(media_set_id,{max_id})" in media_scan


def test_lookup_handles_special_names_and_mixed_shard_counts(
    spark, fleet_dir, tmp_path
):
    backup_sets, media = (
        read_table(spark, fleet_dir, n) for n in ("backup_sets", "backup_media")
    )
    for parity, shards in enumerate((1, 8)):
        df, layout = shard_backups(
            backup_sets.filter(f"backup_set_id % 2 = {parity}"), shards
        )
        df.write.parquet(str(tmp_path), "append", layout.partition_columns)
    sharded = Catalog.of(spark.read.parquet(str(tmp_path)), media)
    for names in (None, [], ["", "owl's [1] ", "absent"]):
        expected = collect_sorted_rows(
            Catalog.of(backup_sets, media).named(names).backups
        )
        assert collect_sorted_rows(sharded.named(names).backups) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 100)
    df = session.range(-50_000, 50_000)
    keys_df = session.range(-45_000, 45_000, 30).select(col("id").cast("int"))
    filtered_df = apply_bloom_filter(df, keys_df, "id")
    is_match = (col("id") % 30 == 0) & col("id").between(-45_000, 44_999)
    matches, false_positives = filtered_df.agg(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert matches == 3_000 and false_positives < 300
    assert apply_bloom_filter(df, session.range(12_801), "id") is None


def test_unbucketed_media_are_prefiltered_before_every_shuffle(
    unhinted, fleet_dir, written
):
    unhinted.conf.set(TASK_ROWS_KEY, 64)
    plan = restore.restore_plan(unhinted, fleet_dir)
    assert_matches_sql(plan, fleet_dir, expected_sql("restore_plan"))
    selection_plan, prefilter_plan = filter(reads_media, written)
    shuffles = list(filter(reads_media, shuffled_inputs(selection_plan)))
    assert shuffles and all(
        re.search(r"LeftSemi.*_bloom_7", subtree) for subtree in shuffles
    )
    assert re.search(r"BroadcastHashJoin .*LeftSemi.*_bloom_7", prefilter_plan)
    assert not any(map(reads_media, shuffled_inputs(prefilter_plan)))
