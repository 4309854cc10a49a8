"""Roll a database forward through its log backups, regardless of their base full backup.

At a given LSN, the next log is the one that contains it and has the highest `last_lsn`. This is
independent of the starting point, so it is computed once per LSN and shared by all traversals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from backtrail.functions.labels import DIFFERENTIAL, FULL, LOG
from backtrail.functions.names import normalize_name
from backtrail.functions.times import epoch_micros
from backtrail.operators.bases import (
    CHAIN_INPUT_COLUMNS,
    get_latest_full,
    get_latest_full_and_diff,
    lowest_id_tiebreaker,
    backup_struct,
    recency,
    add_base_lsn,
)
from backtrail.operators.catalog import Catalog, filter_backup_type
from backtrail.operators.tail import filter_empty_logs
from backtrail.scaling.graph import Graph, traverse
from backtrail.scaling.joins import join_many_to_many, lookup_join
from backtrail.scaling.running import join_max_as_of, running_max, running
from backtrail.sources.scratch import (
    ensure_row_bound,
    inherit_row_bound,
    stage,
    mark_as_view,
)


def roll_forward(logs: DataFrame, start_points: DataFrame) -> DataFrame:
    """Return one row per start point and applied log, with `step`, `backup_set_id` and `finished`.

    Each start point has a `db` and a `start` LSN. If it has a `deadline`, traversal stops after the
    first log that finished at or after that time. `deadline` and `finished` are in `epoch_micros`.
    """
    start_points, _ = ensure_row_bound(start_points)
    edges, _ = ensure_row_bound(_find_next_logs(logs, start_points))
    has_deadline = "deadline" in start_points.columns
    output_cols = ["step", "backup_set_id", "finished"]
    # A traversal can start mid-log. After the first step, a history without forks is a linear path.
    start_edges = mark_as_view(edges, edges.withColumnRenamed("position", "start"))
    first_steps = stage(
        lookup_join(start_points, start_edges, ["db", "start"]).withColumn(
            "step", lit(1)
        )
    )
    active = (
        first_steps.filter("finished IS NULL OR finished < deadline")
        if has_deadline
        else first_steps
    )
    frontier = active.select(
        "db",
        col("last_lsn").alias("start"),
        struct(*start_points.columns).alias("walker"),
        *["deadline"] * has_deadline,
    )
    log_edges = mark_as_view(edges, edges.filter("follows_log"))
    clock_col = "finished" if has_deadline else None
    graph = Graph(
        log_edges, ["db"], "position", "last_lsn", clock=clock_col, rising=True
    )
    later_steps = join_many_to_many(
        traverse(graph, mark_as_view(first_steps, frontier)), frontier, ["db", "start"]
    )
    if has_deadline:
        later_steps = later_steps.filter(col("clock_before") < col("deadline"))
    later_steps = later_steps.withColumn("step", col("step") + 1).select(
        "walker.*", *output_cols
    )
    return first_steps.select(*start_points.columns, *output_cols).union(later_steps)


def build_point_in_time_steps(catalog: Catalog, calls: DataFrame) -> DataFrame:
    """Return the point-in-time restore steps for each call that has a `stop_at`."""

    def key_by_finish_time(
        backups: DataFrame, output_col: str, *keys: Column
    ) -> DataFrame:
        candidate = struct(recency(), backup_struct().alias("backup"))
        return backups.select(
            "db",
            *keys,
            col("backup_finish_date").alias("stop_at"),
            candidate.alias(output_col),
        )

    valid_calls = calls.select("request_id", "db", "stop_at").dropna()
    fulls = key_by_finish_time(catalog.usable(FULL), "full")
    with_full = (
        join_max_as_of(valid_calls, fulls, ["db"], "stop_at", "full")
        .filter(col("full").isNotNull())
        .withColumn("full", col("full.backup"))
        .withColumn("lineage", col("full.checkpoint_lsn"))
    )
    lineage = col("database_backup_lsn").alias("lineage")
    diffs = key_by_finish_time(catalog.usable(DIFFERENTIAL), "diff", lineage)
    with_diff = join_max_as_of(with_full, diffs, ["db", "lineage"], "stop_at", "diff")
    bases = with_diff.withColumns(
        {"diff": col("diff.backup"), "deadline": epoch_micros(col("stop_at"))}
    )
    reaches_stop = coalesce(col("finished") >= col("deadline"), lit(False))
    return _build_steps_from_pairs(
        catalog, bases, "request_id", "stop_at", "deadline"
    ).select(
        *valid_calls.columns,
        "step_no",
        "backup_set_id",
        "backup_type",
        reaches_stop.alias("reaches_stop"),
    )


def build_fallback_steps(catalog: Catalog) -> DataFrame:
    """Return the steps that restore each database without its latest full backup."""
    backups = stage(catalog.usable(FULL, DIFFERENTIAL).select(*CHAIN_INPUT_COLUMNS))
    latest_full_ids = get_latest_full(filter_backup_type(backups, FULL)).select(
        "full.backup_set_id"
    )
    fallback_backups = lookup_join(
        backups,
        inherit_row_bound(backups, latest_full_ids),
        ["backup_set_id"],
        "left_anti",
    )
    steps = _build_steps_from_pairs(catalog, get_latest_full_and_diff(fallback_backups))
    return steps.select("db", "step_no", "backup_set_id", "backup_type")


def build_standby_steps(catalog: Catalog, history: DataFrame) -> DataFrame:
    """Return the pending logs for each destination whose latest restore ran without recovery."""
    latest_restore = max_by(struct("backup_set_id", "with_recovery"), "restore_id")
    standbys = (
        history.filter(col("destination_name").isNotNull())
        .groupBy(normalize_name("destination_name").alias("destination"))
        .agg(latest_restore.alias("last"))
        .filter(~col("last.with_recovery"))
        .select("destination", "last.backup_set_id")
    )
    start_points = standbys.join(catalog.backups, "backup_set_id").select(
        "destination", "db", col("last_lsn").alias("start")
    )
    return roll_forward(catalog.usable(LOG), start_points).select(
        "destination", col("step").cast("int").alias("step_no"), "db", "backup_set_id"
    )


def build_base_steps(bases: DataFrame) -> DataFrame:
    """Explode each row into steps for its `full_set_id` and `diff_set_id`, skipping null ids."""
    steps = [
        struct(
            lit(step_no).alias("step_no"),
            col(id_col).alias("backup_set_id"),
            lit(backup_type).alias("backup_type"),
        )
        for step_no, id_col, backup_type in (
            (1, "full_set_id", FULL),
            (2, "diff_set_id", DIFFERENTIAL),
        )
    ]
    return bases.select("*", inline(array(*steps))).filter(
        col("backup_set_id").isNotNull()
    )


def number_log_steps(logs: DataFrame) -> DataFrame:
    """Offset each log's `step` to a `step_no` that continues the `build_base_steps` numbering."""
    base_step_count = when(col("diff_set_id").isNull(), 1).otherwise(2)
    return logs.withColumns(
        {
            "step_no": (col("step") + base_step_count).cast("int"),
            "backup_type": lit(LOG),
        }
    )


def _build_steps_from_pairs(
    catalog: Catalog, pairs: DataFrame, *passthrough_cols: str
) -> DataFrame:
    start_points = stage(
        add_base_lsn(pairs).select(
            "db",
            *passthrough_cols,
            col("full.backup_set_id").alias("full_set_id"),
            col("diff.backup_set_id").alias("diff_set_id"),
            col("base_lsn").alias("start"),
        )
    )
    log_steps = number_log_steps(roll_forward(catalog.usable(LOG), start_points))
    return build_base_steps(start_points).unionByName(
        log_steps, allowMissingColumns=True
    )


def _find_next_logs(logs: DataFrame, start_points: DataFrame) -> DataFrame:
    """Return the next log at each candidate LSN `position`; `follows_log` marks where a log ends."""
    earliest_starts = inherit_row_bound(
        start_points, start_points.groupBy("db").agg(F.min("start").alias("earliest"))
    )
    candidate = struct(
        "last_lsn",
        lowest_id_tiebreaker(),
        epoch_micros(col("backup_finish_date")).alias("finished"),
    )
    candidate_logs = lookup_join(
        filter_empty_logs(logs).select("db", "first_lsn", candidate.alias("offer")),
        earliest_starts,
        ["db"],
    ).filter(col("offer.last_lsn") > col("earliest"))
    endpoints = candidate_logs.withColumn(
        "position", explode(array("first_lsn", "offer.last_lsn"))
    ).select(
        "db",
        "position",
        when(col("position") == col("first_lsn"), col("offer")).alias("offer"),
        (col("position") > col("first_lsn")).alias("follows_log"),
    )
    start_positions = start_points.select("db", col("start").alias("position")).dropna()
    positions = (
        endpoints.unionByName(start_positions, allowMissingColumns=True)
        .groupBy("db", "position")
        .agg(F.max("offer").alias("offer"), F.max("follows_log").alias("follows_log"))
    )
    with_best_log = running(positions, ["db"], ["position"], best=running_max("offer"))
    edges = with_best_log.filter(col("best.last_lsn") > col("position")).select(
        "db",
        "position",
        "follows_log",
        "best.last_lsn",
        bitwise_not("best.inverse_id").alias("backup_set_id"),
        "best.finished",
    )
    return inherit_row_bound(with_best_log, edges)
