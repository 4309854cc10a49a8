"""Summarize nightly restore planning and purge results per database."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from backtrail.functions.names import normalize_name


def count_readings_per_database(readings: DataFrame, count_column: str) -> DataFrame:
    """Return the reading count (as `count_column`) and `last_id` per `db`, including null."""
    return readings.groupBy(normalize_name("database_name").alias("db")).agg(
        count("*").alias(count_column), F.max(col("id").cast("long")).alias("last_id")
    )


def build_maintenance_report(
    backups: DataFrame,
    plan: DataFrame,
    script: DataFrame,
    deleted_counts: DataFrame,
    retained_readings: DataFrame,
) -> DataFrame:
    """Build one summary row per `db` that has backups or had readings.

    `deleted_counts` supplies `rows_deleted`. The counts are unioned and summed, which avoids a
    join and any special handling of a null `db`.
    """
    summaries = [
        backups.select("db").distinct(),
        plan.groupBy("db").agg(
            count("*").alias("plan_files"),
            max_by("physical_file_name", "bak_id").alias("last"),
        ),
        script.groupBy("db").agg(count("*").alias("statements")),
        deleted_counts,
        count_readings_per_database(retained_readings, "rows_left"),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    ).fillna(0)
    return combined.groupBy("db").agg(
        F.sum("plan_files").alias("plan_files"),
        F.sum("statements").alias("statements"),
        F.max("last").alias("last_file_name"),
        F.sum("rows_deleted").alias("rows_deleted"),
        F.sum("rows_left").alias("rows_left"),
    )
