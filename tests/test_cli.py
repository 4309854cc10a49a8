"""Test the command-line interface."""

from datetime import date, datetime
from pathlib import Path

from backtrail.cli import get_all_jobs, build_parser, main
from backtrail.sources.store import Store


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in get_all_jobs().items()
    )


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in get_all_jobs() if f"| `{name}` |" not in jobs_doc] == []


def test_options_are_parsed_to_job_parameter_types():
    arguments = "restore_plan in --databases a b --max-full-date 2024-01-15".split()
    options = build_parser().parse_args(arguments)
    assert (options.databases, options.max_full_date) == (["a", "b"], date(2024, 1, 15))


def test_now_defaults_to_current_time():
    start_time = datetime.now().replace(microsecond=0)
    assert (
        start_time
        <= build_parser().parse_args(["counter_purge", "in"]).now
        <= datetime.now()
    )


def test_purge_publishes_state_saves_output_and_logs_summary(
    spark, fleet_dir, tmp_path, out_dir, caplog
):
    save_dir = str(tmp_path / "deleted")
    options = [
        "--out-dir",
        out_dir,
        "--save",
        save_dir,
        "--batch-size",
        "4",
        "--max-iterations",
        "2",
    ]
    main(["counter_purge", fleet_dir, *options, "--now", "2024-02-01 12:00"], spark)
    assert (
        spark.read.parquet(save_dir).count()
        == Store(spark, out_dir).state["records_deleted"]
        == 8
    )
    assert "'records_deleted': 8" in caplog.text


def test_table_purge_supports_custom_epoch_and_time_unit(spark, tmp_path, out_dir):
    events_df = spark.range(30).selectExpr("id AS event_no", "id AS day")
    events_df.write.parquet(str(tmp_path / "in" / "events.parquet"))
    table_args = "--table events --id-col event_no --time-col day"
    time_args = "--epoch 2024-01-01 --tick-seconds 86400"
    options = [
        *table_args.split(),
        *time_args.split(),
        "--now",
        "2024-02-01 12:00",
        "--out-dir",
        out_dir,
    ]
    main(["table_purge", str(tmp_path / "in"), *options], spark)
    remaining_rows = Store(spark, out_dir).read("events").sort("day").collect()
    assert [row.day for row in remaining_rows] == list(range(16, 30))
