"""End-to-end job that builds restore plans and scripts for selected databases from raw inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from backtrail.operators import feed, scripts
from backtrail.operators.branches import select_furthest_branch
from backtrail.operators.catalog import Catalog, scan_backup_sets
from backtrail.operators.chain import prune_catalog_for_chains, build_current_chains
from backtrail.operators.inventory import get_name_variants
from backtrail.operators.plan import steps_to_plan
from backtrail.operators.relocation import relocate
from backtrail.operators.storage import build_verified_catalog
from backtrail.scaling.blocks import coalesce_if_small
from backtrail.scaling.joins import lookup_join
from backtrail.sources.scratch import stage
from backtrail.sources.script_files import write_script
from backtrail.sources.store import job_output
from backtrail.sources.tables import read_rewrites, read_table


def recovery_kit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    databases: Sequence[str] | None = None,
) -> DataFrame:
    """Generate restore scripts for `databases` (default: the whole inventory) without running them.

    Merges the change feed into the catalog and uses only backups whose files exist. Files upserted
    by the feed are newer than the storage scan, so they are assumed to exist. Each plan follows a
    single branch and uses relocated paths and the caller's spelling of the database name.
    Publishes `script`, `script_text`, `plan`, the `unplanned` names and the feed's `quarantine`.
    """
    backup_sets, media, messages, storage_files = (
        read_table(spark, data_dir, table)
        for table in ("backup_sets", "backup_media", "catalog_feed", "storage_files")
    )
    requested = (
        read_table(spark, data_dir, "database_inventory")
        if databases is None
        else databases
    )
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        names = stage(get_name_variants(spark, requested))
        changes = stage(feed.decode_changes(messages))
        backups = scan_backup_sets(feed.merge_backups(backup_sets, changes))
        merged_catalog = Catalog(backups, feed.merge_media(media, changes))
        pruned_catalog = prune_catalog_for_chains(merged_catalog).only(names)
        files = _get_branch_files(
            build_verified_catalog(
                pruned_catalog, storage_files, trusted=isnotnull("change_id")
            )
        )
        relocated = relocate(
            files, "physical_device_name", read_rewrites(spark, data_dir)
        )
        files = coalesce_if_small(stage(relocated))
        commit.put("quarantine", feed.filter_rejected_changes(changes))
        commit.put("plan", steps_to_plan(files))
        commit.put(
            "unplanned",
            lookup_join(names, files, ["db"], "left_anti").select("database_name"),
        )
        return write_script(
            commit, scripts.build_striped_script_by_name(files, names), "database_name"
        )


def _get_branch_files(verified: Catalog) -> DataFrame:
    """Return the files of each database's selected branch, with their backup's `step_no`.

    Verified backups are all usable, so branch selection skips the media table. Only the selected
    backups are then joined to it and checked for skewed media sets.
    """
    chains = build_current_chains(
        Catalog(verified.backups, verified.media.limit(0), all_usable=True)
    )
    steps = select_furthest_branch(chains).select("backup_set_id", "step_no")
    backup_columns = (
        "db",
        "backup_type",
        "media_set_id",
        "first_family_number",
        "last_family_number",
    )
    selected = stage(
        verified.backups.join(steps, "backup_set_id").select(
            *steps.columns, *backup_columns
        )
    )
    return verified.with_backups(selected).files(selected)
