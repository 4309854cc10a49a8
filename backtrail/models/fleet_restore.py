"""Schedule restores for the whole fleet after a site failure.

Each restore holds one slot on its server, on each of its storage hosts and, if it uses tapes, in
the tape library. Running sums per resource, ordered by strictest RPO first, give each database a
due time: its estimated completion if resources were scheduled independently. Databases are batched
into waves by due time. The waves are scheduled in parallel, each in its own task, and then offset
by a running sum of their durations so that they run sequentially.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from backtrail.functions.labels import TAPE_CODES
from backtrail.functions.names import normalize_name
from backtrail.functions.paths import extract_storage_host
from backtrail.models.restore_time import estimate_restore_durations
from backtrail.operators.chain import Chains
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import (
    running_max,
    running_row_number,
    running,
    running_sum,
)
from backtrail.sources.scratch import ensure_row_bound, inherit_row_bound, stage

TAPE_LIBRARY = "tape library"
SPARE_SERVER = "spare"

# Slots are idle at the end of each wave, so smaller waves give a longer schedule.
WAVE_SIZE = 512

# Extrapolating a curve can give unrealistic durations. Cap them at about half a million years so
# that the sums still fit in 64 bits.
MAX_DURATION_SECONDS = 2**44

_RESTORE_COLUMNS = ("db", "rpo_minutes", "server", "duration_seconds")


def get_resource_limits(capacities: DataFrame) -> DataFrame:
    """Return the minimum positive `slots` and `bytes_per_second` per `resource`, or null."""
    min_limits = (
        F.min(when(col(name) > 0, col(name))).alias(name)
        for name in ("slots", "bytes_per_second")
    )
    resource = concat_ws(" ", normalize_name("kind"), normalize_name("resource")).alias(
        "resource"
    )
    return capacities.groupBy(resource).agg(*min_limits)


def compute_restore_requirements(
    chains: Chains, curves: DataFrame, placements: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return `rpo_minutes`, `server`, `duration_seconds` and resource `needs` per planned `db`.

    The target server comes from the registration with the strictest RPO and defaults to the spare
    server. The duration is the greater of the curve estimate and the transfer time on the slowest
    resource. A resource without a recorded limit has one slot and unlimited throughput.
    """
    planned = stage(chains.backups)
    sizes = planned.groupBy("db").agg(F.sum("backup_size").alias("bytes"))
    target_server = min_by(
        "server", struct(isnull("rpo_minutes"), "rpo_minutes", "server")
    )
    targets = placements.groupBy("db").agg(
        target_server.alias("server"), F.min("rpo_minutes").alias("rpo_minutes")
    )
    restores = (
        estimate_restore_durations(planned, curves)
        .join(sizes, "db")
        .join(targets, "db", "left")
    )
    restores = stage(restores.fillna(SPARE_SERVER, ["server"]))

    host = concat(lit("host "), extract_storage_host(col("physical_device_name")))
    tape = when(col("device_type").isin(*TAPE_CODES), TAPE_LIBRARY)
    sources = chains.catalog.files(planned).select("db", explode(array(host, tape)))
    servers = restores.select("db", concat(lit("server "), "server").alias("resource"))
    requirements = (
        lookup_join(
            servers.union(sources).dropna().distinct(), limits, ["resource"], "left"
        )
        .fillna(1, ["slots"])
        .groupBy("db")
        .agg(
            sort_array(collect_list(struct("resource", "slots"))).alias("needs"),
            F.min("bytes_per_second").alias("speed"),
        )
    )
    duration = greatest(lit(1.0), "estimated_seconds", col("bytes") / col("speed"))
    with_duration = restores.join(requirements, "db").withColumn(
        "duration_seconds", duration
    )
    return with_duration.select(*_RESTORE_COLUMNS, "needs")


def schedule_restores(requirements: DataFrame, wave_size: int = WAVE_SIZE) -> DataFrame:
    """Assign each restore a `start_second` and `end_second` without exceeding resource limits.

    Takes the output of `compute_restore_requirements`. Of two databases that need the same
    resources, the one with the stricter RPO never starts later.
    """
    if wave_size < 1:
        raise ValueError(f"a wave needs at least one database, not {wave_size}")
    ranked = running(
        _add_due_times(requirements),
        [],
        ["due", *_priority_order()],
        rank=running_row_number(),
    )
    scheduled = stage(
        _schedule_within_waves(
            ranked.withColumn("wave", expr(f"(rank - 1) div {wave_size}"))
        )
    )
    durations = scheduled.groupBy("wave").agg(
        F.max(col("delay") + _capped_duration_seconds()).alias("length")
    )
    wave_offset = running_sum("length", inclusive=False)
    waves = running(
        inherit_row_bound(scheduled, durations), [], ["wave"], opens_at=wave_offset
    )
    start = col("opens_at") + col("delay")
    return lookup_join(scheduled, waves, ["wave"]).select(
        *_RESTORE_COLUMNS,
        start.alias("start_second"),
        (start + _capped_duration_seconds()).alias("end_second"),
    )


def _add_due_times(requirements: DataFrame) -> DataFrame:
    """Add `due`, non-decreasing in priority order among databases with the same `needs`."""
    requirements, _ = ensure_row_bound(requirements)
    usage = requirements.select(*_RESTORE_COLUMNS, inline("needs"))
    queued = running(
        usage,
        ["resource"],
        _priority_order(),
        work=running_sum(_capped_duration_seconds()),
    )
    due = F.max(greatest("duration_seconds", col("work") / col("slots"))).alias("due")
    with_due = inherit_row_bound(
        requirements, requirements.join(queued.groupBy("db").agg(due), "db")
    )
    return running(with_due, ["needs"], _priority_order(), due=running_max("due"))


def _schedule_within_waves(waves: DataFrame) -> DataFrame:
    """Add each restore's `delay` in its wave, choosing greedily by earliest start, then priority."""

    def schedule_wave(wave: pa.Table) -> pa.Table:
        wave = wave.sort_by(
            [(name, "ascending") for name in ("rpo_minutes", "seconds", "db")]
        )
        needs = wave["needs"].to_pylist()
        durations = wave["seconds"].to_pylist()
        rows_by_resource, free_at = {}, {}
        for index, row_needs in enumerate(needs):
            for need in row_needs:
                rows_by_resource.setdefault(need["resource"], []).append(index)
                free_at[need["resource"]] = np.zeros(
                    min(need["slots"], len(wave)), np.int64
                )
        delays = np.zeros(len(wave), np.int64)
        pending = np.ones(len(wave), bool)
        while pending.any():
            next_index = np.flatnonzero(pending)[delays[pending].argmin()]
            pending[next_index] = False
            for need in needs[next_index]:
                slots = free_at[need["resource"]]
                consumers = rows_by_resource[need["resource"]]
                slots[slots.argmin()] = delays[next_index] + durations[next_index]
                delays[consumers] = np.maximum(
                    delays[consumers], slots.min() * pending[consumers]
                )
        return wave.drop_columns("needs").append_column("delay", [delays])

    restores = waves.select(
        *_RESTORE_COLUMNS, "wave", _capped_duration_seconds().alias("seconds"), "needs"
    )
    schema = restores.drop("needs").schema.toNullable().add("delay", "long")
    return restores.groupBy("wave").applyInArrow(schedule_wave, schema)


def _capped_duration_seconds() -> Column:
    return least(ceil("duration_seconds"), lit(MAX_DURATION_SECONDS))


def _priority_order() -> list[Column]:
    return [col("rpo_minutes").asc_nulls_last(), _capped_duration_seconds(), col("db")]
