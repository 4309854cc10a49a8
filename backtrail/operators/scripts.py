"""Generate restore scripts from restore plans."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from backtrail.functions.labels import FULL, LOG, device_keyword
from backtrail.functions.paths import Rewrites
from backtrail.functions.statements import (
    device_clause,
    has_full_suffix,
    script_recovery,
    script_restore_database,
    script_restore_log,
    stop_option,
)
from backtrail.operators.catalog import Catalog
from backtrail.operators.chain import CHAIN_ORDER, build_current_chains
from backtrail.operators.plan import files_to_plan, relocate_plan
from backtrail.scaling.joins import join_many_to_many, lookup_join
from backtrail.scaling.running import (
    running_row_number,
    running,
    running_in_windows,
    running_sum,
)
from backtrail.sources.scratch import ensure_row_bound, inherit_row_bound, stage

# Output modes of a restore call.
PLAN, SCRIPT, PLAN_AND_SCRIPT = 1, 2, 3
PLAN_MODES = (PLAN, PLAN_AND_SCRIPT)
SCRIPT_MODES = (SCRIPT, PLAN_AND_SCRIPT)


class RestoreOutputs(NamedTuple):
    """The result of a restore call. Outputs that were not requested are None."""

    plan: DataFrame | None
    script: DataFrame | None


def build_restore_outputs(
    catalog: Catalog,
    output_mode: int = PLAN,
    max_full_date: date | None = None,
    rewrites: Rewrites = (),
    names: DataFrame | None = None,
    materialize_plan: Callable[[DataFrame], DataFrame] = stage,
) -> RestoreOutputs:
    """Build the plan, the script or both, resolving the chains once. Unknown modes return neither.

    By default, a script is generated for every `db` in the catalog. If `names` is given (see
    `get_name_variants`), one is generated per name variant, using that variant in its statements
    and as its `db`. A plan that is used more than once is first passed to `materialize_plan`.
    """
    if output_mode not in PLAN_MODES + SCRIPT_MODES:
        return RestoreOutputs(None, None)
    chains = build_current_chains(catalog, max_full_date)
    plan = relocate_plan(
        files_to_plan(chains.files, are_short=chains.are_short), rewrites
    )
    if output_mode == PLAN:
        return RestoreOutputs(plan, None)
    if chains.are_short and names is None:
        plan = plan if output_mode == SCRIPT else materialize_plan(plan)
        script = _build_script_single_pass(plan, catalog.databases)
    else:
        plan = materialize_plan(plan)
        script = build_restore_script(
            plan, catalog.databases if names is None else names
        )
    return RestoreOutputs(plan if output_mode in PLAN_MODES else None, script)


def number_statements(plan: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `statement_no`, ordering database files before log files and then by `restore_order`."""
    return running(plan, by, _statement_order(), statement_no=running_row_number())


def build_recovery_steps(
    targets: DataFrame, plan: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Assign each target the next `statement_no` after its plan, or 1 if it has no plan."""
    step_counts = inherit_row_bound(plan, plan.groupBy(*by).count())
    return lookup_join(targets, step_counts, by, "left").select(
        *targets.columns, (coalesce("count", lit(0)) + 1).alias("statement_no")
    )


def render_step_statement(db_name: Column) -> Column:
    """Render a plan row's restore statement, or the recovery statement if the row has no file.

    Every file is treated as a DISK device and gets its own statement, and its suffix determines
    whether it may overwrite the database. `build_striped_script` has none of these limitations.
    """
    path = col("physical_file_name")
    disk_clause = device_clause(lit("DISK"), path)
    return (
        when(path.isNull(), script_recovery(db_name))
        .when(col("restore_type") == "Log", script_restore_log(db_name, disk_clause))
        .otherwise(script_restore_database(db_name, disk_clause, has_full_suffix(path)))
    )


def build_restore_script(plan: DataFrame, databases: DataFrame) -> DataFrame:
    """Build one statement per plan row, plus a final recovery statement for each of `databases`.

    If `databases` has a `database_name` column, its value replaces `db`.
    """
    file_steps = number_statements(plan, ["db"])
    recovery_steps = build_recovery_steps(databases, plan, ["db"])
    name_column = "database_name" if "database_name" in databases.columns else "db"
    if name_column != "db":
        file_steps = join_many_to_many(file_steps, databases, ["db"])
    steps = file_steps.unionByName(recovery_steps, allowMissingColumns=True)
    return _render_statements(steps.withColumn("db", col(name_column)))


def build_striped_script(files: DataFrame) -> DataFrame:
    """Build a script from chain files, with one statement per backup listing all its stripes."""
    backups = _build_device_lists(files, ["db", *CHAIN_ORDER, "backup_type"])
    numbered = running(backups, ["db"], CHAIN_ORDER, statement_no=running_row_number())
    recovery_steps = numbered.groupBy("db").agg((count("*") + 1).alias("statement_no"))
    return numbered.unionByName(recovery_steps, allowMissingColumns=True).select(
        "db",
        col("statement_no").cast("int"),
        "backup_set_id",
        _render_backup_statement(),
    )


def build_striped_script_by_name(files: DataFrame, names: DataFrame) -> DataFrame:
    """Build a script like `build_striped_script` for each `database_name` of a `db`.

    `files` must have a `step_no` column. A name with no files still gets a recovery statement.
    """
    backups = _build_device_lists(
        files, ["db", "step_no", "backup_set_id", "backup_type"]
    )
    numbered = backups.withColumnRenamed("step_no", "statement_no")
    backups, _ = ensure_row_bound(inherit_row_bound(files, numbered))
    recovery_steps = build_recovery_steps(names, backups, ["db"])
    steps = join_many_to_many(backups, names, ["db"]).unionByName(
        recovery_steps, allowMissingColumns=True
    )
    statement_no = col("statement_no").cast("int")
    statement = _render_backup_statement("database_name")
    return steps.select("database_name", statement_no, "backup_set_id", statement)


def build_point_in_time_script(catalog: Catalog, steps: DataFrame) -> DataFrame:
    """Build the script for `build_point_in_time_steps`, stopping every log at the requested time.

    Only scripts that reach the stop time end with a recovery statement. The others leave the
    database in the restoring state, since recovery would prevent applying late-arriving logs.
    """
    steps = stage(steps)
    recovery_steps = steps.filter("reaches_stop").select(
        "request_id", "db", (col("step_no") + 1).alias("step_no")
    )
    stop_clause = when(
        col("backup_type") == LOG, stop_option(col("stop_at"))
    ).otherwise("")
    return (
        _with_devices(catalog, steps)
        .unionByName(recovery_steps, allowMissingColumns=True)
        .select(
            "request_id",
            col("step_no").alias("statement_no"),
            concat(_render_backup_statement(), stop_clause).alias("statement"),
        )
    )


def build_standby_script(catalog: Catalog, steps: DataFrame) -> DataFrame:
    """Build the script for `build_standby_steps`, restoring to the standby without recovery."""
    statement = script_restore_log(col("destination"), col("devices"))
    return _with_devices(catalog, stage(steps)).select(
        "destination",
        col("step_no").alias("statement_no"),
        statement.alias("statement"),
    )


def build_server_runbook(plan: DataFrame, placements: DataFrame) -> DataFrame:
    """Combine each server's database scripts into one numbered runbook, lowest RPO first.

    Only the databases are sorted; line numbers are then offset by the cumulative line count of
    the preceding databases.
    """
    line_counts = inherit_row_bound(
        plan, plan.groupBy("db").agg((count("*") + 1).alias("lines"))
    )
    offsets = running(
        lookup_join(placements, line_counts, ["db"]),
        ["server"],
        [col("rpo_minutes").asc_nulls_last(), "db"],
        lines_before=running_sum("lines", inclusive=False),
    )
    return join_many_to_many(
        build_restore_script(plan, line_counts.select("db")), offsets, ["db"]
    ).select(
        "server",
        (col("lines_before") + col("statement_no")).alias("line_no"),
        "db",
        "statement",
    )


def _build_script_single_pass(plan: DataFrame, databases: DataFrame) -> DataFrame:
    """Build the same script as `build_restore_script` in one pass by sorting recovery rows last.

    Each database's plan must fit in a single task.
    """
    steps = plan.unionByName(databases, allowMissingColumns=True)
    order_by = [isnull("bak_id"), *_statement_order()]
    return _render_statements(
        running_in_windows(steps, ["db"], order_by, statement_no=running_row_number())
    )


def _statement_order() -> list[Column | str]:
    return [col("restore_type") == "Log", "restore_order", "bak_id"]


def _render_statements(steps: DataFrame) -> DataFrame:
    return steps.select(
        "db",
        col("statement_no").cast("int"),
        render_step_statement(col("db")).alias("statement"),
        "bak_id",
        "restore_order",
        "physical_file_name",
    )


def _build_device_lists(files: DataFrame, backup_key: Sequence[str]) -> DataFrame:
    """Build each backup's `devices` list, keeping only the lowest-numbered mirror per stripe."""
    clause = device_clause(
        device_keyword(col("device_type")), col("physical_device_name")
    )
    stripe = struct("family_sequence_number", "mirror", clause.alias("clause"))

    def is_lowest_mirror(current: Column, index: Column) -> Column:
        previous = get("stripes", index - 1)
        return ~current["family_sequence_number"].eqNullSafe(
            previous["family_sequence_number"]
        )

    devices = array_join(F.filter("stripes", is_lowest_mirror)["clause"], ", ")
    return (
        files.groupBy(*backup_key)
        .agg(sort_array(collect_list(stripe)).alias("stripes"))
        .select(*backup_key, devices.alias("devices"))
    )


def _with_devices(catalog: Catalog, steps: DataFrame) -> DataFrame:
    backups = catalog.regular.join(
        steps.select("backup_set_id").distinct(), "backup_set_id"
    )
    return lookup_join(
        steps,
        _build_device_lists(catalog.files(backups), ["backup_set_id"]),
        ["backup_set_id"],
    )


def _render_backup_statement(name_column: str = "db") -> Column:
    db_name = col(name_column)
    backup_type = col("backup_type")
    devices = col("devices")
    return (
        when(backup_type.isNull(), script_recovery(db_name))
        .when(backup_type == LOG, script_restore_log(db_name, devices))
        .otherwise(script_restore_database(db_name, devices, backup_type == FULL))
        .alias("statement")
    )
