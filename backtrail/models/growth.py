"""Linear forecasts per database. Each fit uses sums, which allow partial aggregation."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    regr_intercept,
    sequence,
)

from backtrail.functions.times import DAY_SECONDS, timestamp_literal, seconds_between
from backtrail.operators.bases import recency
from backtrail.operators.counters import add_db_and_sample_day

MIN_FULL_DATES = 3
MIN_HISTORY_DAYS = 7


def forecast_full_sizes(fulls: DataFrame, forecast_time: datetime) -> DataFrame:
    """Forecast each database's full backup size at `forecast_time`, from `get_fulls_with_size`."""
    finish = col("backup_finish_date")
    days = (
        seconds_between(timestamp_literal(forecast_time), finish).cast("double")
        / DAY_SECONDS
    )
    return (
        fulls.groupBy("db")
        .agg(
            count("*").alias("fulls"),
            max_by("backup_size", recency()).alias("latest_bytes"),
            greatest(regr_intercept("backup_size", days), lit(0.0)).alias(
                "forecast_bytes"
            ),
            count_distinct(finish.cast("date")).alias("dates"),
        )
        .filter(col("dates") >= MIN_FULL_DATES)
        .drop("dates")
    )


def forecast_daily_readings(
    counters: DataFrame, today: date, days_ahead: int
) -> DataFrame:
    """Forecast each database's daily reading count from the complete days before `today`.

    Days without readings count as zero. They add nothing to the sums, so they need no rows.
    """
    day_offset = datediff("sample_day", lit(today)).cast("long")
    history = (
        add_db_and_sample_day(counters)
        .filter(isnotnull("db") & (day_offset < 0))
        .groupBy("db")
        .agg(
            (-F.min(day_offset)).alias("history_days"),
            count("*").alias("rows"),
            F.sum(day_offset).alias("day_sum"),
        )
        .filter(col("history_days") >= MIN_HISTORY_DAYS)
    )
    n = col("history_days")
    row_count = col("rows")
    mean_day = -(n + 1) / 2
    slope = (col("day_sum") - mean_day * row_count) / (n * (n * n - 1) / 12)
    prediction = row_count / n + slope * (
        datediff("forecast_day", lit(today)) - mean_day
    )
    horizon = sequence(lit(today), lit(today + timedelta(days=days_ahead - 1)))
    return history.withColumn("forecast_day", explode(horizon)).select(
        "db",
        "forecast_day",
        n.cast("int").alias("history_days"),
        greatest(prediction, lit(1.0)).alias("forecast_rows"),
    )
