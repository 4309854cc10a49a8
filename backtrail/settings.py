"""Tunable limits, read from the Spark session configuration."""

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.backtrail.taskRows"
BUCKET_ROWS_KEY = "spark.backtrail.bucketRows"


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast, or to keep in a group before splitting it."""
    return _get_int_conf(spark, TASK_ROWS_KEY, default=200_000, minimum=16)


def bucket_rows(spark: SparkSession) -> int:
    """Return the target rows per bucket of an upserted table. Upserts rewrite affected buckets."""
    return _get_int_conf(spark, BUCKET_ROWS_KEY, default=50_000, minimum=1)


def parallelism(spark: SparkSession) -> int:
    """Return the maximum number of tasks to use for a shuffle."""
    shuffle_partitions = _get_int_conf(
        spark, "spark.sql.shuffle.partitions", default=1, minimum=1
    )
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _get_int_conf(spark: SparkSession, key: str, default: int, minimum: int) -> int:
    value = int(spark.conf.get(key, str(default)))
    if value < minimum:
        raise ValueError(f"{key} must be at least {minimum}, not {value}")
    return value
