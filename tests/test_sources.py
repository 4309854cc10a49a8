"""Tests for input readers, staging and output store guarantees."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import coalesce, col, lit

from backtrail.operators.relocation import relocate
from backtrail.sources.compaction import MAX_FOLDERS, compact
from backtrail.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    drop_staged,
    ensure_row_bound,
    scratch_scope,
    shared_folder,
    stage,
    stage_with_cleanup,
)
from backtrail.sources.store import Store, job_output
from backtrail.sources.tables import (
    FORMAT_OPTIONS,
    SchemaError,
    conform_to_schema,
    read_rewrites,
    read_table,
    scan_counters,
)
from backtrail.sources.upsert import Upsert
from tests.compare import collect_sorted_rows
from tests.fleet import write_tables


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_rejects_missing_column(table):
    with pytest.raises(SchemaError, match="checkpoint_lsn"):
        conform_to_schema(
            table("backup_sets", []).drop("checkpoint_lsn"), "backup_sets"
        )
    with pytest.raises(SchemaError, match="tick"):
        scan_counters(table("counter_samples", []).drop("tick"))


def test_raw_export_columns_are_renamed_and_upcast(spark, table):
    export_df = spark.sql(
        "VALUES (1, 2, 'db', 'dbo.t', 'size_kb', 3)"
        " AS t(ID, Timestamp, database_name, object_name, counter_name, counter_value)"
    )
    assert (
        conform_to_schema(export_df, "counter_samples").dtypes
        == table("counter_samples", []).dtypes
    )


def test_rejects_lsns_with_precision_loss(table):
    double_lsn_df = table("backup_sets", []).withColumn("last_lsn", lit(1e22))
    with pytest.raises(SchemaError, match="last_lsn"):
        conform_to_schema(double_lsn_df, "backup_sets")


@pytest.mark.parametrize("kind", ["orc", "csv"])
@pytest.mark.parametrize("name", ["backup_sets", "backup_media"])
def test_orc_and_csv_inputs_match_parquet(spark, data_root, tmp_path, name, kind):
    parquet_df = read_table(spark, str(data_root / "sf0.001"), name)
    writer = parquet_df.write.options(
        ignoreTrailingWhiteSpace=False, **FORMAT_OPTIONS[kind]
    )
    writer.save(str(tmp_path / f"{name}.{kind}"), kind)
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), name)
    ) == collect_sorted_rows(parquet_df)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="backup_sets"):
        read_table(spark, str(tmp_path), "backup_sets")


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(make_cluster_session({}))


def test_scratch_scope_removes_only_tables_staged_inside_it(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope():
        scoped_files = stage(spark.range(3)).inputFiles()
    assert not any(local(file).exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_staged_result_outlives_intermediates_and_can_be_dropped(spark, fleet_dir):
    intermediates = []
    result_df = stage_with_cleanup(
        lambda: intermediates.append(stage(spark.range(3))) or intermediates[0]
    )
    assert not any(local(file).exists() for file in intermediates[0].inputFiles())
    assert result_df.count() == 3
    input_df = read_table(spark, fleet_dir, "backup_media")
    for df in (result_df, input_df):
        drop_staged(df)
        assert local(df.inputFiles()[0]).exists() == (df is input_df)


def test_staged_tables_are_cleaned_up_on_exit(tmp_path):
    program = f"""if True:
        import os
        from backtrail.session import build_session
        from backtrail.sources.scratch import stage

        spark = build_session("local[1]", {{"{CHECKPOINT_DIR_KEY}": "{tmp_path}"}})
        stage(spark.range(3))
        assert any(name.startswith("backtrail") for name in os.listdir("{tmp_path}"))
        spark.stop()
    """
    subprocess.run(
        [sys.executable, "-c", program], cwd=Path(__file__).parents[1], check=True
    )
    assert not list(tmp_path.glob("backtrail*"))


def test_rewrite_rules_exceeding_task_row_limit_apply_in_order(cramped, tmp_path):
    rules = [
        {"rule_id": 7 * n, "old_text": f"<{n}>", "new_text": f"<{n + 1}>"}
        for n in range(70)
    ]
    rewrites = read_rewrites(cramped, write_tables(tmp_path, path_rewrites=rules[::-1]))
    paths_df = cramped.sql("VALUES ('<0>'), ('<64>'), ('other') AS paths(path)")
    relocated_df = relocate(paths_df, "path", rewrites, count_as="rules")
    assert collect_sorted_rows(relocated_df) == [
        ("<70>", 6),
        ("<70>", 70),
        ("other", 0),
    ]


def test_retried_task_rows_are_staged_and_counted_once(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    staged_df, row_count = ensure_row_bound(
        spark.range(0, 50, numPartitions=2).mapInArrow(fail_once, "id long")
    )
    assert row_count == staged_df.count() == staged_df.distinct().count() == 50


def test_row_count_falls_back_when_observation_is_missing(spark, monkeypatch):
    monkeypatch.setattr("backtrail.sources.counted._arrives", lambda observation: False)
    assert ensure_row_bound(spark.range(7))[1] == 7


def test_rejects_output_inside_input_dir_including_via_symlink(spark, tmp_path):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    (tmp_path / "link").symlink_to(data_dir)
    for target in (
        "data",
        "data/counter_samples.parquet/new",
        "x/../data/new",
        "link/new",
    ):
        with pytest.raises(ValueError, match="inside the input"):
            job_output(spark, str(data_dir), str(tmp_path / target)).__enter__()
    with job_output(spark, str(data_dir), str(tmp_path / "data2")) as store:
        assert store.version == 0


def test_commit_is_atomic(spark, out_dir):
    store = Store(spark, out_dir)
    store.publish("one", spark.range(1), note="old")
    with pytest.raises(InterruptedError), store.commit(note="new") as commit:
        commit.put("one", spark.range(5))
        commit.put("two", spark.range(5))
        raise InterruptedError
    for reader in (store, store.reopened()):
        assert (reader.read("one").count(), "two" in reader) == (1, False)
        assert reader.state == {"note": "old"}


def test_stale_writer_cannot_commit(spark, out_dir):
    first_writer = Store(spark, out_dir)
    stale_writer = Store(spark, out_dir)
    with first_writer.commit(winner="first"):
        pass
    with pytest.raises(FileExistsError), stale_writer.commit(winner="second"):
        pass
    assert first_writer.reopened().state == {"winner": "first"}


def test_remove_superseded_deletes_only_folders_from_current_run(spark, out_dir):
    previous_store = Store(spark, out_dir)
    previous_store.publish("numbers", spark.range(1))
    store, folders = previous_store.reopened(), previous_store.paths("numbers")
    for size in (2, 3):
        store.publish("numbers", spark.range(size))
        folders += store.paths("numbers")
    store.remove_superseded()
    assert [local(folder).exists() for folder in folders] == [True, False, True]


def test_upsert_replaces_matching_keys_and_preserves_other_partitions(spark, out_dir):
    def make_pairs_df(*rows):
        return spark.sql(f"VALUES {', '.join(rows)} AS pairs(key, value)")

    store = Store(spark, out_dir)
    partition_expr = coalesce(col("key") > 5, lit(False))
    with store.commit() as commit:
        initial_df = make_pairs_df(
            "(1, 'a')", "(2, 'b')", "(3, 'c')", "(NULL, 'd')", "(9, 'e')"
        )
        commit.put("pairs", initial_df, partition_expr)
    original_paths = store.paths("pairs", ["true"])
    with store.commit() as commit:
        changed_keys_df = make_pairs_df("(1, '')", "(2, '')", "(NULL, '')")
        Upsert(commit, changed_keys_df, ["key"], partition_expr).replace(
            "pairs", make_pairs_df("(1, 'A')", "(NULL, 'D')")
        )
    assert collect_sorted_rows(store.read("pairs")) == [
        (None, "D"),
        (1, "A"),
        (3, "c"),
        (9, "e"),
    ]
    assert store.paths("pairs", ["true"]) == original_paths


def test_compaction_bounds_folder_count_across_appends(spark, out_dir):
    store = Store(spark, out_dir)
    commit_count = 3 * MAX_FOLDERS
    for i in range(commit_count):
        batch_df = spark.range(2 * i, 2 * i + 2, numPartitions=1)
        with store.commit() as commit:
            commit.append("plain", batch_df)
            commit.append("parted", batch_df, col("id") % 2)
        compact(store)
        store.remove_superseded()
        assert (
            max(len(store.paths("plain")), len(store.paths("parted", ["1"])))
            <= MAX_FOLDERS
        )
    assert collect_sorted_rows(store.read("plain")) == [
        (n,) for n in range(2 * commit_count)
    ]
    assert collect_sorted_rows(store.read("parted", ["1"])) == [
        (n,) for n in range(1, 2 * commit_count, 2)
    ]
    assert len(list(Path(out_dir).glob("p*/*"))) <= 2 * MAX_FOLDERS
