"""Build restore plans and scripts for each database in a catalog or for a table of requests."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backtrail.operators import plan, requests, scripts
from backtrail.operators.catalog import Catalog, list_files
from backtrail.operators.chain import build_current_chains
from backtrail.operators.inventory import get_server_placements, get_name_variants
from backtrail.operators.storage import build_verified_catalog
from backtrail.plans.defaults import MAX_FULL_DATE
from backtrail.scaling.blocks import coalesce_if_small
from backtrail.sources.scratch import stage
from backtrail.sources.script_files import write_script
from backtrail.sources.store import job_output
from backtrail.sources.tables import cast_lsns_to_string, read_rewrites, read_table


def restore_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    databases: Sequence[str] | None = None,
    max_full_date: date | None = None,
) -> DataFrame:
    """List each database's files in restore order: full, differential, then contiguous logs.

    Publishes the `plan` table and returns it as read back from the store.
    """
    with job_output(spark, data_dir, out_dir) as store:
        catalog = Catalog.read(spark, data_dir).only(databases)
        return store.publish("plan", plan.restore_plan(catalog, max_full_date))


def restore_plan_max_full_date(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    databases: Sequence[str] | None = None,
    max_full_date: date | None = MAX_FULL_DATE,
) -> DataFrame:
    """Build each database's plan from the latest full backup started by `max_full_date`.

    The cutoff applies only to the full backup. Its chain usually extends to the next full backup.
    """
    return restore_plan(spark, data_dir, out_dir, databases, max_full_date)


def restore_script(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    databases: Sequence[str] | None = None,
    max_full_date: date | None = None,
    keep_spelling: bool = False,
) -> DataFrame:
    """Generate each database's restore statements, ending with recovery, without executing them.

    With `keep_spelling`, each of `databases` gets a script under its name as given, even if it is
    missing from the catalog. Publishes the `script` table and the `script_text` text directory.
    """
    name_variants = _optional_name_spellings(spark, databases, keep_spelling)
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        catalog = Catalog.read(spark, data_dir).only(databases)
        script = scripts.build_restore_outputs(
            catalog, scripts.SCRIPT, max_full_date, names=name_variants
        ).script
        return write_script(commit, script.select("db", "statement_no", "statement"))


def relocated_plan_and_script(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    databases: Sequence[str] | None = None,
    max_full_date: date | None = None,
) -> DataFrame:
    """Publish the plan and script with rewritten paths, and return each statement with its file."""
    return relocated_outputs(
        spark, data_dir, out_dir, databases, max_full_date, scripts.PLAN_AND_SCRIPT
    )


def relocated_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    databases: Sequence[str] | None = None,
    max_full_date: date | None = None,
    output_mode: int = scripts.PLAN,
    keep_spelling: bool = False,
) -> DataFrame | None:
    """Publish the plan (mode 1), the script (2) or both (3), with `path_rewrites` applied.

    Both outputs derive from one plan and are committed together. Returns the script if there is
    one, otherwise the plan. Any other mode writes nothing and returns None. See `restore_script`
    for `keep_spelling`.
    """
    name_variants = _optional_name_spellings(spark, databases, keep_spelling)
    if output_mode not in scripts.PLAN_MODES + scripts.SCRIPT_MODES:
        return None
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        catalog = Catalog.read(spark, data_dir).only(databases)
        rewrites = read_rewrites(spark, data_dir)
        materialize = (
            partial(commit.keep, "plan") if output_mode in scripts.PLAN_MODES else stage
        )
        outputs = scripts.build_restore_outputs(
            catalog, output_mode, max_full_date, rewrites, name_variants, materialize
        )
        return (
            materialize(outputs.plan)
            if outputs.script is None
            else write_script(commit, outputs.script)
        )


def striped_restore_script(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    databases: Sequence[str] | None = None,
) -> DataFrame:
    """Generate one statement per backup, supporting striped, mirrored, tape and URL backups."""
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        catalog = Catalog.read(spark, data_dir).only(databases)
        return write_script(
            commit, scripts.build_striped_script(plan.get_chain_files(catalog))
        )


def server_recovery_runbook(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate one script per server to restore its registered databases, most sensitive first.

    Also publishes `unplanned`, the registered databases that cannot be restored.
    """
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        plans = stage(plan.restore_plan(Catalog.read(spark, data_dir)))
        placements = get_server_placements(
            read_table(spark, data_dir, "database_inventory")
        )
        commit.put(
            "unplanned",
            placements.join(plans.select("db").distinct(), "db", "left_anti"),
        )
        return write_script(
            commit, scripts.build_server_runbook(plans, placements), "server", "line_no"
        )


def requested_restore_plans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a plan for each plan request in `restore_requests`, overwriting previous results."""
    with job_output(spark, data_dir, out_dir) as store:
        calls, plans = _resolve_restore_calls(spark, data_dir, scripts.PLAN_MODES)
        return store.publish("plan", requests.join_plans_to_calls(calls, plans))


def requested_restore_scripts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each requested script, with rewritten paths and the database name as given."""
    with job_output(spark, data_dir, out_dir) as store, store.commit() as commit:
        calls, plans = _resolve_restore_calls(spark, data_dir, scripts.SCRIPT_MODES)
        script = requests.build_scripts_for_calls(
            calls, plans, read_rewrites(spark, data_dir)
        )
        return write_script(commit, script, "request_id")


def masked_restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plans with database names and file share hosts masked for external use."""
    return plan.mask_plan(plan.restore_plan(Catalog.read(spark, data_dir)))


def verified_restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build plans using only backups whose stripes all appear in the storage scan."""
    storage_files = read_table(spark, data_dir, "storage_files")
    return plan.restore_plan(
        build_verified_catalog(Catalog.read(spark, data_dir), storage_files)
    )


def usable_backup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file that a restore could use, with its restore and device labels."""
    return list_files(Catalog.read(spark, data_dir).files())


def restore_base_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's full, differential and first log backup, and the LSNs that link them."""
    chain_heads = build_current_chains(Catalog.read(spark, data_dir)).heads
    return cast_lsns_to_string(
        chain_heads.select(
            "db",
            "full_set_id",
            "full.checkpoint_lsn",
            col("diff.backup_set_id").alias("diff_set_id"),
            "base_lsn",
            col("first_log.backup_set_id").alias("first_log_set_id"),
            col("seed_lsn").alias("first_log_end_lsn"),
        )
    )


def restore_chain_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage, log level, LSNs and media numbers of each planned file."""
    planned_files = plan.get_planned_files(Catalog.read(spark, data_dir))
    return cast_lsns_to_string(plan.project_chain_columns(planned_files))


def restore_point_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full and differential backups a plan would use for any `max_full_date`."""
    diff_set_id = col("diff.backup_set_id").alias("diff_set_id")
    return requests.restore_points(Catalog.read(spark, data_dir)).select(
        "full_set_id", "db", "valid_from", "valid_to", diff_set_id
    )


def _resolve_restore_calls(
    spark: SparkSession, data_dir: str, output_modes: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the requests in `output_modes` with their full backups, and those backups' plans."""
    deduplicated_calls = requests.deduplicate_calls(
        read_table(spark, data_dir, "restore_requests")
    )
    filtered_calls = coalesce_if_small(
        stage(deduplicated_calls.filter(col("output_mode").isin(*output_modes)))
    )
    catalog = Catalog.read(spark, data_dir)
    filtered_catalog = catalog.named(filtered_calls)
    restore_points = coalesce_if_small(stage(requests.restore_points(filtered_catalog)))
    calls = requests.assign_fulls_to_calls(filtered_calls, restore_points)
    # The full backups already determine the logs, so filtering by database only helps prune shards.
    log_catalog = catalog if catalog.sharded is None else filtered_catalog
    return calls, requests.build_plans_per_full(log_catalog, restore_points, calls)


def _optional_name_spellings(
    spark: SparkSession, databases: Sequence[str] | None, keep_spelling: bool
) -> DataFrame | None:
    if keep_spelling and databases is None:
        raise ValueError("only the spelling of named databases can be kept")
    return get_name_variants(spark, databases) if keep_spelling else None
