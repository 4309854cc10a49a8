"""Forecasts and recommendations based on backup, restore and counter history."""

from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backtrail.functions.times import MIN_RETENTION_DAYS, timestamp_literal
from backtrail.models import backup_advice, fleet_restore, growth, restore_time
from backtrail.models.log_loss import LossModel, count_logs_and_discards
from backtrail.models.restore_time import DurationModel
from backtrail.operators.catalog import Catalog
from backtrail.operators.chain import build_current_chains
from backtrail.operators.inventory import get_rpo_targets, get_server_placements
from backtrail.operators.validation import get_fulls_with_size
from backtrail.plans.defaults import (
    DURATION_HOLDOUT_START,
    RISK_HOLDOUT_START,
    SNAPSHOT_TIME,
)
from backtrail.sources.schemas import schema_ddl
from backtrail.sources.scratch import stage
from backtrail.sources.store import job_output
from backtrail.sources.tables import read_table


def restore_duration_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: datetime = DURATION_HOLDOUT_START,
) -> DataFrame:
    """Train a restore duration model and return its `predictions` for the holdout set.

    The commit state stores `model_error`, `baseline_error` and the model parameters. Load the
    model with `DurationModel(**store.state["model"])` to score new restores.
    """
    is_training = col("restore_date") < timestamp_literal(train_before)
    with job_output(spark, data_dir, out_dir) as store:
        restores = stage(
            _load_restore_history(spark, data_dir, Catalog.read(spark, data_dir))
        )
        model = DurationModel.train(restores.filter(is_training))
        scored = restores.filter(~is_training).withColumn(
            "predicted_seconds", model.seconds()
        )
        errors = restore_time.compute_holdout_errors(
            restores.filter(is_training), scored
        )
        actual = col("duration_seconds").alias("actual_seconds")
        predictions = scored.select(
            "restore_id", "backup_set_id", actual, "predicted_seconds"
        )
        return store.publish("predictions", predictions, model=asdict(model), **errors)


def restore_time_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each current plan's duration from size-to-time `curves` fitted on past restores."""
    catalog = Catalog.read(spark, data_dir)
    history = read_table(spark, data_dir, "restore_history")
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        commit.put(
            "curves", restore_time.fit_duration_curves(history, catalog.usable())
        )
        planned_backups = build_current_chains(catalog).backups
        commit.put(
            "estimates",
            restore_time.estimate_restore_durations(
                planned_backups, commit.read("curves")
            ),
        )
        return commit.read("estimates")


def full_size_forecast(
    spark: SparkSession,
    data_dir: str,
    days_ahead: int = 30,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Forecast each database's full backup size in `days_ahead` days, for capacity planning."""
    full_backups = get_fulls_with_size(Catalog.read(spark, data_dir))
    return growth.forecast_full_sizes(full_backups, now + timedelta(days=days_ahead))


def counter_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    days_ahead: int = MIN_RETENTION_DAYS,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Forecast the number of new readings per database and day, to size the nightly purge."""
    counters = read_table(spark, data_dir, "counter_samples")
    return growth.forecast_daily_readings(counters, now.date(), days_ahead)


def log_loss_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: datetime = RISK_HOLDOUT_START,
    days_ahead: int = 14,
) -> DataFrame:
    """Estimate the probability that a discarded log backup breaks each database's chain.

    The estimate covers the `days_ahead` days after the training cutoff. Publishes `risks` and the
    model, which can be loaded with `LossModel(**store.state["model"])`.
    """
    with job_output(spark, data_dir, out_dir) as store:
        log_counts = stage(
            count_logs_and_discards(Catalog.read(spark, data_dir), train_before)
        )
        model = LossModel.train(log_counts)
        risks = log_counts.withColumn("risk", model.risk(days_ahead)).drop("past_days")
        return store.publish("risks", risks, model=asdict(model))


def fleet_restore_schedule(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    wave_size: int = fleet_restore.WAVE_SIZE,
) -> DataFrame:
    """Publish a `schedule` that restores the most critical databases first, within resource limits.

    Limits come from `restore_capacities`. A resource with no entry defaults to one slot.
    """
    catalog = Catalog.read(spark, data_dir)
    placements = get_server_placements(
        read_table(spark, data_dir, "database_inventory")
    )
    try:
        capacities = read_table(spark, data_dir, "restore_capacities")
    except FileNotFoundError:
        capacities = spark.createDataFrame([], schema_ddl("restore_capacities"))
    with job_output(spark, data_dir, out_dir) as store:
        history = read_table(spark, data_dir, "restore_history")
        curves = restore_time.fit_duration_curves(history, catalog.usable())
        limits = fleet_restore.get_resource_limits(capacities)
        requirements = fleet_restore.compute_restore_requirements(
            build_current_chains(catalog), curves, placements, limits
        )
        return store.publish(
            "schedule", fleet_restore.schedule_restores(requirements, wave_size)
        )


def backup_schedule_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend backup intervals that meet each database's RPO with low restore time and volume."""
    usable_backups = Catalog.read(spark, data_dir).usable()
    return backup_advice.recommend_schedules(
        backup_advice.build_workload_profiles(usable_backups),
        get_rpo_targets(read_table(spark, data_dir, "database_inventory")),
        restore_time.fit_duration_curves(
            read_table(spark, data_dir, "restore_history"), usable_backups
        ),
    )


def _load_restore_history(
    spark: SparkSession, data_dir: str, catalog: Catalog
) -> DataFrame:
    return restore_time.join_restore_history(
        read_table(spark, data_dir, "restore_history"), catalog
    )
