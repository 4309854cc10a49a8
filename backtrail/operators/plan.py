"""Build restore plans: the files of each chain, numbered in restore order."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from backtrail.functions.paths import Rewrites, mask_share_host, replace_ignoring_case
from backtrail.operators.catalog import Catalog, file_label_columns
from backtrail.operators.chain import CHAIN_ORDER, FULL_STAGE, build_current_chains
from backtrail.operators.relocation import relocate
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import running_row_number, running, running_in_windows
from backtrail.sources.scratch import ensure_row_bound, inherit_row_bound, mark_as_view

FILE_ORDER = (*CHAIN_ORDER, "family_sequence_number", "mirror")
PLAN_COLUMNS = (
    "bak_id",
    "restore_order",
    "backup_set_id",
    "restore_type",
    "device_type",
    "physical_file_name",
)


def number_files(
    files: DataFrame,
    by: Sequence[str] = ("db",),
    order: Sequence[str] = FILE_ORDER,
    are_short: bool = False,
) -> DataFrame:
    """Add row numbers: `bak_id` within each chain and `restore_order` within each stripe number.

    Set `are_short` only if every chain fits in a single task; it skips the input size check.
    """
    row_numbers = {
        "bak_id": running_row_number(),
        "restore_order": running_row_number("family_sequence_number"),
    }
    numbered = (running_in_windows if are_short else running)(
        files, by, order, **row_numbers
    )
    downcast = numbered.withColumns(
        {name: col(name).cast("int") for name in row_numbers}
    )
    return mark_as_view(numbered, downcast)


def get_chain_files(catalog: Catalog, max_full_date: date | None = None) -> DataFrame:
    """Return the files in each database's restore chain, with all their metadata."""
    return build_current_chains(catalog, max_full_date).files


def get_planned_files(catalog: Catalog, max_full_date: date | None = None) -> DataFrame:
    """Return the result of `get_chain_files`, numbered in restore order."""
    return number_files(get_chain_files(catalog, max_full_date))


def files_to_plan(
    files: DataFrame,
    by: Sequence[str] = ("db",),
    also: Sequence[str] = (),
    are_short: bool = False,
) -> DataFrame:
    """Convert chain files to a restore plan, retaining any sort columns listed in `also`."""
    numbered = number_files(
        files.select(*by, *FILE_ORDER, *file_label_columns()), by, are_short=are_short
    )
    return mark_as_view(numbered, numbered.select(*by, *PLAN_COLUMNS, *also))


def steps_to_plan(files: DataFrame) -> DataFrame:
    """Build a restore plan like `files_to_plan`, for backups ordered by `step_no`."""
    numbered = number_files(
        files, order=["step_no", "family_sequence_number", "mirror"]
    )
    return numbered.select(
        "db", "bak_id", "restore_order", "backup_set_id", *file_label_columns()
    )


def restore_plan(catalog: Catalog, max_full_date: date | None = None) -> DataFrame:
    """Build each database's plan from its latest full started on or before `max_full_date`."""
    chains = build_current_chains(catalog, max_full_date)
    return files_to_plan(chains.files, are_short=chains.are_short)


def sort_plan(plan: DataFrame, by: str = "bak_id") -> DataFrame:
    """Sort each database's plan by `bak_id`, or by `restore_order` to match the restore scripts."""
    return plan.orderBy("db", by, "bak_id")


def project_chain_columns(files: DataFrame) -> DataFrame:
    """Select each numbered file's chain metadata. `checkpoint_lsn` is set only for the full."""
    return files.select(
        "db",
        "bak_id",
        "stage",
        "log_level",
        "backup_set_id",
        "media_set_id",
        "backup_type",
        "first_family_number",
        "last_family_number",
        "first_lsn",
        "last_lsn",
        "database_backup_lsn",
        when(col("stage") == FULL_STAGE, col("checkpoint_lsn")).alias("checkpoint_lsn"),
        "backup_finish_date",
        "family_sequence_number",
        "mirror",
        "physical_device_name",
        col("device_type").alias("device_code"),
    )


def relocate_plan(plan: DataFrame, rewrites: Rewrites) -> DataFrame:
    """Rewrite a plan's file paths to point to their new locations."""
    return relocate(plan, "physical_file_name", rewrites)


def mask_plan(plan: DataFrame) -> DataFrame:
    """Anonymize a plan for external sharing: alias databases as db1, db2, ... and mask share hosts."""
    plan, _ = ensure_row_bound(plan)
    databases = inherit_row_bound(plan, plan.select("db").distinct())
    positions = running(databases, [], ["db"], position=running_row_number())
    alias = concat(lit("db"), "position")
    path = replace_ignoring_case(col("physical_file_name"), col("db"), alias)
    masked_path = when(col("device_type") == "Disk", mask_share_host(path)).otherwise(
        path
    )
    return lookup_join(plan, positions, ["db"]).select(
        alias.alias("db_alias"),
        "bak_id",
        "restore_order",
        "restore_type",
        "device_type",
        masked_path.alias("masked_file_name"),
    )
