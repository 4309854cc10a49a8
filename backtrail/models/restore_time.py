"""Predict restore durations from restore history."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    log1p,
    min_by,
    percentile_approx,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from backtrail.functions.labels import (
    DIFFERENTIAL,
    LOG,
    TAPE_CODES,
    URL_CODE,
    VIRTUAL_CODE,
)
from backtrail.operators.bases import BACKUP_COLUMNS
from backtrail.operators.catalog import Catalog
from backtrail.scaling.joins import lookup_join
from backtrail.sources.scratch import ensure_row_bound

# Backup columns the model requires, in addition to the device type.
BACKUP_FEATURE_COLUMNS = (
    "backup_type",
    "backup_size",
    "first_family_number",
    "last_family_number",
)

# A restore has a fixed overhead plus a time per byte. The size features have knots at these sizes,
# so that the fitted duration is flat for small backups and proportional to size for large ones.
_SIZE_KNOTS = {"64mb": 2**26, "512mb": 2**29, "4gb": 2**32}
_RIDGE_PENALTY = 0.003
_WEIGHT_DIGITS = 8
_LOG_SECONDS_RANGE = (0.0, 30.0)


@dataclass(frozen=True)
class DurationModel:
    """A ridge regression on the log of the duration in seconds, with JSON-serializable weights."""

    weights: Mapping[str, float]

    @classmethod
    def train(cls, restores: DataFrame) -> "DurationModel":
        """Fit on the rows of `join_restore_history` that have a positive duration."""
        features = _features()
        training, row_count = ensure_row_bound(
            restores.filter(F.col("duration_seconds") > 0).select(
                ln("duration_seconds").alias("label"),
                *(feature.alias(name) for name, feature in features.items()),
            )
        )
        if row_count == 0:
            return cls({"intercept": 0.0})
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training)
        model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(vectors)
        weights = {
            "intercept": model.intercept,
            **dict(zip(features, model.coefficients)),
        }
        # Round the weights because the last digits depend on the summation order across tasks.
        return cls(
            {
                name: round(float(value), _WEIGHT_DIGITS)
                for name, value in weights.items()
            }
        )

    def seconds(self) -> Column:
        """Predict the current row's restore duration, always finite and at least one second."""
        terms = {"intercept": lit(1.0), **_features()}
        log_seconds = sum(terms[name] * weight for name, weight in self.weights.items())
        lower_bound, upper_bound = _LOG_SECONDS_RANGE
        return exp(least(greatest(log_seconds, lit(lower_bound)), lit(upper_bound)))


def join_restore_history(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Join each restore of a known backup to the backup's size, type, stripes and `device_type`."""
    restored_backups = catalog.backups.select(*BACKUP_COLUMNS).join(
        history.select("backup_set_id").distinct(), "backup_set_id"
    )
    device_order = when(
        isnotnull("device_type"), struct("mirror", "family_sequence_number")
    )
    backup_features = (
        catalog.join_backup_media(restored_backups, catalog.media, "left")
        .groupBy("backup_set_id", *BACKUP_FEATURE_COLUMNS)
        .agg(min_by("device_type", device_order).alias("device_type"))
    )
    return lookup_join(
        history, backup_features, ["backup_set_id"], salt_by=["restore_id"]
    )


def compute_holdout_errors(
    training: DataFrame, scored: DataFrame
) -> dict[str, float | None]:
    """Compute the mean absolute log error of the predictions and of a training-median baseline."""
    has_label = F.col("duration_seconds") > 0
    median = (
        training.filter(has_label)
        .agg(percentile_approx("duration_seconds", 0.5))
        .scalar()
    )

    def mean_abs_log_error(prediction: Column) -> Column:
        return avg(F.abs(ln(prediction / F.col("duration_seconds"))))

    errors = (
        scored.filter(has_label)
        .withColumn("median", median)
        .agg(
            mean_abs_log_error(F.col("predicted_seconds")).alias("model_error"),
            mean_abs_log_error(F.col("median")).alias("baseline_error"),
        )
    )
    return errors.first().asDict()


def fit_duration_curves(history: DataFrame, usable_backups: DataFrame) -> DataFrame:
    """Fit a log-log regression of duration on size for each backup type whose sizes vary."""
    log_size = ln("backup_size")
    log_seconds = ln("duration_seconds")
    return (
        history.filter(F.col("duration_seconds") > 0)
        .join(usable_backups.filter(F.col("backup_size") > 0), "backup_set_id")
        .groupBy("backup_type")
        .agg(
            regr_intercept(log_seconds, log_size).alias("intercept"),
            regr_slope(log_seconds, log_size).alias("slope"),
            count("*").alias("restores"),
            (F.min("backup_size") < F.max("backup_size")).alias("sizes_differ"),
        )
        .filter("sizes_differ")
        .drop("sizes_differ")
    )


def estimate_restore_durations(planned: DataFrame, curves: DataFrame) -> DataFrame:
    """Estimate the restore time of each database's `planned` backups from `fit_duration_curves`."""
    seconds = exp(F.col("intercept") + F.col("slope") * ln("backup_size"))
    return (
        lookup_join(planned, curves, ["backup_type"], "left")
        .groupBy("db")
        .agg(
            coalesce(F.sum(seconds), lit(0.0)).alias("estimated_seconds"),
            count(seconds).alias("estimated_backups"),
            count_if(seconds.isNull()).alias("unknown_backups"),
        )
    )


def _features() -> dict[str, Column]:
    size = greatest(F.col("backup_size"), lit(0)).cast("double")
    stripes = F.col("last_family_number").cast("int") - F.col("first_family_number") + 1
    device_type = F.col("device_type")
    backup_type = F.col("backup_type")
    main_effects = {
        "log": backup_type == LOG,
        "differential": backup_type == DIFFERENTIAL,
        "tape": device_type.isin(*TAPE_CODES),
        "url": device_type == URL_CODE,
        "virtual": device_type == VIRTUAL_CODE,
        "stripes": ln(stripes),
    }
    # These features affect the time per byte, so they matter more as size dominates the overhead.
    size_weight = size / (size + _SIZE_KNOTS["64mb"])
    features = {
        "size_unknown": isnull("backup_size"),
        **{
            f"size_over_{name}": log1p(size / knot)
            for name, knot in _SIZE_KNOTS.items()
        },
        **main_effects,
        **{
            f"{name}_in_bulk": col.cast("double") * size_weight
            for name, col in main_effects.items()
        },
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }
