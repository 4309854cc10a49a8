"""Process restore calls in bulk. Calls that start from the same full backup share one plan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lead, lit, struct, unix_date

from backtrail.functions.labels import DIFFERENTIAL, FULL
from backtrail.functions.names import normalize_name
from backtrail.functions.paths import Rewrites
from backtrail.operators.bases import (
    CHAIN_INPUT_COLUMNS,
    filter_max_full_date,
    add_full_checkpoint_lsn,
    get_latest_diff,
    backup_struct,
    recency,
)
from backtrail.operators.catalog import Catalog, filter_backup_type
from backtrail.operators.chain import build_chains_from_pairs, union_chain
from backtrail.operators.plan import PLAN_COLUMNS, files_to_plan, relocate_plan
from backtrail.operators.scripts import (
    PLAN,
    PLAN_MODES,
    SCRIPT_MODES,
    number_statements,
    build_recovery_steps,
    render_step_statement,
)
from backtrail.scaling.blocks import coalesce_if_small
from backtrail.scaling.joins import join_many_to_many, lookup_join
from backtrail.scaling.running import join_max_as_of
from backtrail.sources.scratch import (
    ensure_row_bound,
    inherit_row_bound,
    stage,
    mark_as_view,
)

_CHAIN_KEY = ["full_set_id"]
_UNBOUNDED_DAY = 2**31 - 1

# These columns are not used to select logs and do not appear in a plan.
_UNUSED_LOG_COLUMNS = ("checkpoint_lsn", "backup_size")


def deduplicate_calls(requests: DataFrame) -> DataFrame:
    """Return the distinct calls that name a database, adding `db` and defaulting `output_mode`."""
    return (
        requests.filter(col("database_name").isNotNull())
        .fillna(PLAN, ["output_mode"])
        .distinct()
        .withColumn("db", normalize_name("database_name"))
    )


def build_full_validity_ranges(fulls: DataFrame) -> DataFrame:
    """Return the dates `valid_from` to `valid_to` when each `full` is the most recently started.

    The window input has one row per database and day, so the number of days bounds partition size.
    """
    daily_latest = (
        filter_max_full_date(fulls)
        .groupBy("db", col("backup_start_date").cast("date").alias("valid_from"))
        .agg(F.max(struct(recency(), backup_struct().alias("full"))).alias("best"))
    )
    window = Window.partitionBy("db").orderBy("valid_from")
    return (
        daily_latest.withColumn("best_so_far", F.max("best").over(window))
        .filter(col("best.full.backup_set_id") == col("best_so_far.full.backup_set_id"))
        .select(
            "db",
            "best.full",
            col("best.full.backup_set_id").alias("full_set_id"),
            "valid_from",
            date_sub(lead("valid_from").over(window), 1).alias("valid_to"),
        )
    )


def restore_points(catalog: Catalog) -> DataFrame:
    """Return the catalog's full backup validity ranges, each with its latest `diff` or null.

    On both sides of the join, the number of days bounds the rows per join key. A large catalog is
    scanned only once for both full and differential backups.
    """
    if catalog.shuffles_media and not catalog.all_usable:
        backups = filter_backup_type(catalog.regular, FULL, DIFFERENTIAL)
        catalog = catalog.with_backups(stage(backups.select(*CHAIN_INPUT_COLUMNS)))
        catalog = Catalog(
            stage(catalog.usable(FULL, DIFFERENTIAL)), catalog.media, all_usable=True
        )
    validity_ranges = add_full_checkpoint_lsn(
        build_full_validity_ranges(catalog.usable(FULL))
    )
    diffs = get_latest_diff(catalog.usable(DIFFERENTIAL))
    return validity_ranges.join(diffs, ["db", "checkpoint_lsn"], "left")


def assign_fulls_to_calls(calls: DataFrame, points: DataFrame) -> DataFrame:
    """Assign each call the `full_set_id` of the restore point for its database and date, or null."""
    day = coalesce(unix_date("max_full_date"), lit(_UNBOUNDED_DAY))
    entries = points.select(
        "db",
        unix_date("valid_from").alias("day"),
        struct("valid_from", "full_set_id").alias("entry"),
    )
    dated_calls = mark_as_view(calls, calls.withColumn("day", day))
    joined = join_max_as_of(
        dated_calls, mark_as_view(points, entries), ["db"], "day", "entry"
    )
    assigned = joined.select(
        "request_id", "database_name", "output_mode", "entry.full_set_id"
    )
    return ensure_row_bound(inherit_row_bound(joined, assigned))[0]


def build_plans_per_full(
    catalog: Catalog, points: DataFrame, requested_fulls: DataFrame
) -> DataFrame:
    """Build a plan, keyed by `full_set_id`, for each restore point in `requested_fulls`."""
    pairs = lookup_join(points, requested_fulls, _CHAIN_KEY, "left_semi").select(
        "db", "full", "diff"
    )
    pairs = (
        coalesce_if_small(stage(pairs))
        if catalog.shuffles_media
        else inherit_row_bound(points, pairs)
    )
    schema = catalog.backups.schema
    null_cols = {
        name: lit(None).cast(schema[name].dataType) for name in _UNUSED_LOG_COLUMNS
    }
    chains = build_chains_from_pairs(
        catalog.with_backups(catalog.backups.withColumns(null_cols)), pairs
    )
    tails = lookup_join(
        chains.tails, chains.heads, ["db", "seed_lsn"], salt_by=["backup_set_id"]
    )
    files = chains.catalog.files(union_chain(chains.heads, tails, _CHAIN_KEY))
    return files_to_plan(files, _CHAIN_KEY, are_short=chains.are_short)


def join_plans_to_calls(calls: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the plan rows for each call from `assign_fulls_to_calls` that requests a plan."""
    plan_calls = inherit_row_bound(
        calls, calls.filter(col("output_mode").isin(*PLAN_MODES))
    )
    return join_many_to_many(plans, plan_calls, _CHAIN_KEY).select(
        "request_id", "database_name", *PLAN_COLUMNS
    )


def build_scripts_for_calls(
    calls: DataFrame, plans: DataFrame, rewrites: Rewrites
) -> DataFrame:
    """Build the statements for each call that requests a script, using its database name as given."""
    script_calls = inherit_row_bound(
        calls, calls.filter(col("output_mode").isin(*SCRIPT_MODES))
    )
    script_plans, _ = ensure_row_bound(
        inherit_row_bound(
            plans, lookup_join(plans, script_calls, _CHAIN_KEY, "left_semi")
        )
    )
    files = join_many_to_many(
        relocate_plan(number_statements(script_plans, _CHAIN_KEY), rewrites),
        script_calls,
        _CHAIN_KEY,
    )
    steps = files.unionByName(
        build_recovery_steps(script_calls, script_plans, _CHAIN_KEY),
        allowMissingColumns=True,
    )
    return steps.select(
        "request_id",
        col("statement_no").cast("int"),
        render_step_statement(col("database_name")).alias("statement"),
    )
