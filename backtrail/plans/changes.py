"""Incrementally update the catalog and its restore plans from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when, zeroifnull

from backtrail.operators import feed
from backtrail.operators.catalog import Catalog
from backtrail.operators.chain import prune_catalog_for_chains
from backtrail.operators.plan import files_to_plan, get_chain_files
from backtrail.sources.scratch import ensure_row_bound, stage
from backtrail.sources.store import job_output
from backtrail.sources.tables import cast_lsns_to_string, read_table
from backtrail.sources.upsert import Upsert, resize_buckets

OUTPUT_FIELDS = (
    "database_name",
    "backup_type",
    "first_lsn",
    "last_lsn",
    "backup_finish_date",
)


def catalog_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the change feed and return each change with its status and main fields.

    Publishes parsed changes as `accepted` and rejected changes, in raw form, as `quarantine`.
    """
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        changes = _load_decoded_feed(spark, data_dir)
        commit.put("accepted", feed.filter_accepted_changes(changes))
        commit.put("quarantine", feed.filter_rejected_changes(changes))
    all_changes = store.read("accepted").unionByName(
        store.read("quarantine"), allowMissingColumns=True
    )
    file_count = when(col("status") == feed.UPSERT, zeroifnull(array_size("files")))
    return cast_lsns_to_string(
        all_changes.select(
            "change_id",
            "backup_set_id",
            "status",
            *OUTPUT_FIELDS,
            file_count.alias("file_count")
        )
    )


def catalog_feed_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the backup history.

    Publishes `backup_sets` with an `origin` column, and the rejected changes as `quarantine`.
    """
    backup_sets = read_table(spark, data_dir, "backup_sets")
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        changes = _load_decoded_feed(spark, data_dir)
        commit.put("backup_sets", feed.merge_backups(backup_sets, changes))
        commit.put("quarantine", feed.filter_rejected_changes(changes))
    output_columns = [
        "origin",
        "media_set_id",
        *feed.BACKUP_FIELDS,
        "server_name",
        "backup_size",
    ]
    return cast_lsns_to_string(
        store.read("backup_sets").select("backup_set_id", *output_columns)
    )


def media_feed_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the file lists from the feed's messages into the media catalog."""
    media = read_table(spark, data_dir, "backup_media")
    with job_output(spark, data_dir, out_dir) as store:
        merged = feed.merge_media(media, _load_decoded_feed(spark, data_dir))
        return store.publish("backup_media", merged)


def restore_plan_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild plans for databases affected by the feed and return the diff from the stored plans.

    The first run initializes `current_plan` from the catalog before any changes are applied.
    Reruns are idempotent and return an empty diff.
    """
    backup_sets = read_table(spark, data_dir, "backup_sets")
    media = read_table(spark, data_dir, "backup_media")
    with job_output(spark, data_dir, out_dir) as store:
        if "current_plan" not in store:
            with store.commit() as commit:
                initial_plans = _build_file_level_plan(Catalog.of(backup_sets, media))
                initial_plans, row_bound = ensure_row_bound(initial_plans)
                resize_buckets(commit, arriving=row_bound)
                Upsert(commit, initial_plans, ["db"]).append(
                    "current_plan", initial_plans
                )
        changes = _load_decoded_feed(spark, data_dir)
        affected_dbs = stage(feed.find_affected_databases(backup_sets, changes))
        merged_catalog = Catalog.of(
            feed.merge_backups(backup_sets, changes), feed.merge_media(media, changes)
        )
        new_plans = _build_file_level_plan(
            prune_catalog_for_chains(merged_catalog).only(affected_dbs)
        )
        with store.commit() as commit:
            upsert = Upsert(commit, affected_dbs, ["db"])
            stored_plans = upsert.read("current_plan")
            upsert.replace("current_plan", new_plans)
            commit.put(
                "differences",
                feed.diff_plans(stored_plans, upsert.read("current_plan")),
            )
            resize_buckets(commit)
        store.remove_superseded()
        return store.read("differences")


def _load_decoded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(feed.decode_changes(read_table(spark, data_dir, "catalog_feed")))


def _build_file_level_plan(catalog: Catalog) -> DataFrame:
    return files_to_plan(
        get_chain_files(catalog), also=["family_sequence_number", "mirror"]
    )
