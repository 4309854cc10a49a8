"""Per-database policies from the inventory. With multiple entries, the strictest policy applies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from backtrail.functions.names import normalize_name


def get_rpo_targets(inventory: DataFrame) -> DataFrame:
    """Return the lowest recovery point objective (`rpo_minutes`) per registered `db`, or null."""
    return inventory.groupBy(normalize_name("database_name").alias("db")).agg(
        F.min("rpo_minutes").alias("rpo_minutes")
    )


def get_retention_policies(inventory: DataFrame) -> DataFrame:
    """Return the longest counter retention (`retention_days`) per registered `db`, or null."""
    return inventory.groupBy(normalize_name("database_name").alias("db")).agg(
        F.max("retention_days").alias("retention_days")
    )


def get_server_placements(inventory: DataFrame) -> DataFrame:
    """Return each distinct (`server`, `db`) pair with its lowest `rpo_minutes`."""
    return inventory.groupBy(
        normalize_name("server_name").alias("server"),
        normalize_name("database_name").alias("db"),
    ).agg(F.min("rpo_minutes").alias("rpo_minutes"))


def get_name_variants(
    spark: SparkSession, names: Sequence[str] | DataFrame
) -> DataFrame:
    """Map each distinct raw `database_name` in a list or DataFrame to its normalized `db`."""
    if not isinstance(names, DataFrame):
        names_array = lit([names] if isinstance(names, str) else list(names)).cast(
            "array<string>"
        )
        names = spark.tvf.explode(names_array).toDF("database_name")
    return (
        names.select("database_name", normalize_name("database_name").alias("db"))
        .dropna()
        .distinct()
    )
