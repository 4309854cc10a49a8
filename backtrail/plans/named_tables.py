"""Jobs that publish tables to the Spark session catalog instead of to directories."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from backtrail.functions.times import UNIX_SECONDS, TickScale
from backtrail.operators import scripts
from backtrail.operators.catalog import Catalog
from backtrail.operators.purge import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_ITERATIONS,
    TableLayout,
    purge,
)
from backtrail.operators.upkeep import (
    count_readings_per_database,
    build_maintenance_report,
)
from backtrail.plans.defaults import SNAPSHOT_TIME
from backtrail.settings import parallelism
from backtrail.sources import named
from backtrail.sources.catalog_layout import bucket_media, shard_backups
from backtrail.sources.scratch import scratch_scope, stage
from backtrail.sources.tables import conform_to_schema, read_table

log = logging.getLogger(__name__)


def organize_catalog(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    shards: int = 16,
    buckets: int | None = None,
) -> DataFrame:
    """Save the catalog as tables optimized for planning and return backup counts per database.

    Jobs read the tables as `tables:<namespace>`. `backup_sets` is split by database into `shards`
    partitions, and `backup_media` into `buckets` buckets (default: one per shuffle partition).
    Existing tables with these names are replaced. If `namespace` is omitted, a new one is created
    in the checkpoint directory.
    """
    backup_sets, media = (
        read_table(spark, data_dir, n) for n in ("backup_sets", "backup_media")
    )
    tables = {
        "backup_sets": shard_backups(backup_sets, shards),
        "backup_media": bucket_media(media, buckets or parallelism(spark)),
    }
    namespace = named.create_namespace(spark, namespace)
    named.replace_tables(
        {f"{namespace}.{name}": table for name, table in tables.items()}
    )
    log.info("the catalog is now in %s%s", named.NAMESPACE, namespace)
    return (
        Catalog.read(spark, named.NAMESPACE + namespace)
        .flagged.groupBy("db")
        .agg(count("*").alias("backups"), count_if("usable").alias("usable_backups"))
    )


def nightly_upkeep(
    spark: SparkSession,
    backup_sets: str,
    backup_media: str,
    counters: str,
    plan_table: str,
    script_table: str,
    databases: Sequence[str] | None = None,
    max_full_date: date | None = None,
    end: datetime | None = None,
    max_iterations: int = DEFAULT_ITERATIONS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    now: datetime = SNAPSHOT_TIME,
    clock: TickScale = UNIX_SECONDS,
) -> DataFrame:
    """Publish restore plans and scripts, purge the counters and return a per-database report.

    All tables are passed by name. `databases` and `max_full_date` configure planning, and the
    arguments after them configure the purge. The `counters` table is replaced by its retained rows,
    with the same columns and layout; its old files are not deleted. An unknown table or missing
    column raises before anything changes. The scripts are never executed. Logs `records_deleted`,
    the sum of `rows_deleted`.
    """
    table_names = backup_sets, backup_media, counters, plan_table, script_table
    if len({named.qualify_table_name(spark, name) for name in table_names}) < len(
        table_names
    ):
        raise ValueError(f"the tables must all be different: {', '.join(table_names)}")
    backups, media, raw_readings = (
        named.read_named_table(spark, name) for name in table_names[:3]
    )
    catalog = Catalog.of(backups, media)
    readings = conform_to_schema(raw_readings, "counter_samples")
    layouts = {name: named.get_table_layout(spark, name) for name in table_names[2:]}

    result = purge(
        readings, end, max_iterations, batch_size, now, TableLayout(clock=clock)
    )
    deleted_counts = stage(count_readings_per_database(result.deleted, "rows_deleted"))
    totals = deleted_counts.agg(zeroifnull(F.sum("rows_deleted")), F.max("last_id"))
    records_deleted, last_id = totals.first()
    with scratch_scope():
        plan, script = scripts.build_restore_outputs(
            catalog.only(databases), scripts.PLAN_AND_SCRIPT, max_full_date
        )
        tables = {
            plan_table: plan,
            script_table: script.select("db", "statement_no", "statement"),
        }
        if records_deleted:
            tables[counters] = raw_readings.filter(col("id").cast("long") > last_id)
        named.replace_tables({name: (df, layouts[name]) for name, df in tables.items()})
    log.info("purged %s: %s", counters, {"records_deleted": records_deleted})

    retained, plan, script = (
        named.read_named_table(spark, name) for name in table_names[2:]
    )
    return build_maintenance_report(
        catalog.backups, plan, script, deleted_counts, retained
    )
