"""Compute the end LSN and tail metrics of many chains without enumerating each chain's logs.

Normally each full backup starts its own lineage, and each tail is traversed directly. When many
chains share one long lineage, that would visit its logs once per chain. Such a lineage is split
into sections at LSNs that every path must pass through. Each chain is traversed only to the end
of its section, and the resulting segments are merged by pointer doubling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
    zeroifnull,
)

from backtrail.functions.labels import DIFFERENTIAL, FULL
from backtrail.operators.bases import (
    join_diff_to_full,
    get_latest_full,
    backup_struct,
    recency,
)
from backtrail.operators.catalog import Catalog
from backtrail.operators.chain import Chains, build_chains_from_pairs
from backtrail.operators.tail import (
    LINEAGE_KEY,
    filter_empty_logs,
    join_log_anchor,
    log_chain,
)
from backtrail.scaling.graph import Graph, traverse
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import (
    running_max,
    running_row_number,
    running,
    running_sum,
)
from backtrail.sources.scratch import stage, stage_if_nonempty, mark_as_view

# A lineage shared by more than this many chains is split into sections.
MAX_DIRECT_CHAINS = 16


def compute_chain_reach(chains: Chains) -> DataFrame:
    """Return one row per chain with its backup set ids, tail size and end LSN."""
    return _add_tail_metrics(chains).select(
        "full_set_id",
        "db",
        col("diff.backup_set_id").alias("diff_set_id"),
        col("first_log.backup_set_id").alias("first_log_set_id"),
        "tail_logs",
        "tail_depth",
        "end_lsn",
    )


def list_differential_candidates(catalog: Catalog) -> DataFrame:
    """Return the differentials of each latest full, ranked newest first, with their chain sizes."""
    fulls = stage(get_latest_full(catalog.usable(FULL)))
    diffs = join_diff_to_full(catalog.usable(DIFFERENTIAL), fulls)
    candidates = diffs.select(
        "db", backup_struct().alias("diff"), recency().alias("recency")
    )
    ranked = running(
        candidates, ["db"], [desc("recency")], choice_no=running_row_number()
    )
    chains = build_chains_from_pairs(catalog, lookup_join(ranked, fulls, ["db"]))
    sizes = (
        zeroifnull(f"{name}.backup_size") for name in ("full", "diff", "first_log")
    )
    return _add_tail_metrics(chains).select(
        col("diff.backup_set_id").alias("diff_set_id"),
        "db",
        "full_set_id",
        col("choice_no").cast("int"),
        (isnotnull("first_log").cast("int") + col("tail_logs")).alias("logs"),
        sum(sizes, col("tail_bytes")).alias("restore_bytes"),
        "end_lsn",
    )


def _add_tail_metrics(chains: Chains) -> DataFrame:
    """Add `tail_logs`, `tail_bytes`, `tail_depth` and `end_lsn` to the chain heads."""
    tail_metrics = (
        _compute_tails_per_lineage(chains)
        .groupBy("db", "seed_lsn")
        .agg(
            F.sum("logs").alias("tail_logs"),
            F.sum("bytes").alias("tail_bytes"),
            F.max("depth").cast("int").alias("tail_depth"),
            F.max("end_lsn").alias("tail_end"),
        )
    )
    return (
        lookup_join(chains.heads, tail_metrics, ["db", "seed_lsn"], "left")
        .fillna(0, ["tail_logs", "tail_bytes", "tail_depth"])
        .withColumn(
            "end_lsn",
            greatest("full.last_lsn", "diff.last_lsn", "seed_lsn", "tail_end"),
        )
    )


def _compute_tails_per_lineage(chains: Chains) -> DataFrame:
    projected = chains.logs.select(
        *LINEAGE_KEY, "first_lsn", "last_lsn", "backup_set_id", "backup_size"
    )
    logs = mark_as_view(chains.logs, projected)
    seeds = (
        join_log_anchor(logs, chains.seeds)
        .select(*LINEAGE_KEY, "first_lsn", "seed_lsn")
        .distinct()
    )
    shared_lineages = stage_if_nonempty(
        seeds.dropna()
        .groupBy(*LINEAGE_KEY)
        .count()
        .filter(col("count") > MAX_DIRECT_CHAINS)
    )
    if shared_lineages is None:
        return _pieces(log_chain(logs, chains.seeds))
    direct_tails = _pieces(
        log_chain(
            lookup_join(logs, shared_lineages, LINEAGE_KEY, "left_anti"), chains.seeds
        )
    )
    sections = _assign_sections(
        lookup_join(filter_empty_logs(logs), shared_lineages, LINEAGE_KEY, "left_semi"),
        seeds,
    )
    return direct_tails.unionByName(
        _merge_segments(_pieces(_traverse_sections(sections)))
    )


def _assign_sections(logs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add `section`, starting a new one at the first LSN at or after each seed that no log spans."""
    with_running_stats = running(
        lookup_join(logs, seeds, [*LINEAGE_KEY, "first_lsn"], "left"),
        LINEAGE_KEY,
        ["first_lsn"],
        reach=running_max("last_lsn", inclusive=False),
        seeds_passed=running_sum(isnotnull("seed_lsn").cast("int")),
    )
    is_boundary = isnull("reach") | (col("reach") <= col("first_lsn"))
    section_no = when(is_boundary, col("seeds_passed"))
    return stage(
        running(
            with_running_stats,
            LINEAGE_KEY,
            ["first_lsn", "reach"],
            section=running_max(section_no),
        )
    )


def _traverse_sections(sections: DataFrame) -> DataFrame:
    """Traverse like `log_chain` from every seed and section start, staying within each section."""
    section_key = [*LINEAGE_KEY, "section"]
    seeds = sections.select(*section_key, col("seed_lsn").alias("start")).dropna()
    starts = seeds.union(sections.groupBy(*section_key).agg(F.min("first_lsn")))
    traversed = traverse(
        Graph(sections, section_key, "first_lsn", "last_lsn", rising=True), starts
    )
    return traversed.withColumns({"seed_lsn": col("start"), "log_level": col("step")})


def _pieces(tails: DataFrame) -> DataFrame:
    """Aggregate `logs`, `bytes`, `depth`, `end_lsn` and `end_level` per lineage and seed."""
    return tails.groupBy(*LINEAGE_KEY, "seed_lsn").agg(
        count("*").alias("logs"),
        zeroifnull(F.sum("backup_size")).alias("bytes"),
        F.max("log_level").alias("depth"),
        F.max("last_lsn").alias("end_lsn"),
        min_by("log_level", struct(-col("last_lsn"), "log_level")).alias("end_level"),
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Repeatedly extend each segment with the one starting at its end LSN (pointer doubling)."""
    end_level = col("end_level")
    while True:
        segments = stage(segments)
        successors = segments.select(
            *LINEAGE_KEY, col("seed_lsn").alias("end_lsn"), struct("*").alias("next")
        )
        joined = lookup_join(
            segments,
            mark_as_view(segments, successors),
            [*LINEAGE_KEY, "end_lsn"],
            "left",
        )
        if joined.filter(isnotnull("next")).isEmpty():
            return segments
        segments = joined.select(
            *LINEAGE_KEY,
            "seed_lsn",
            (col("logs") + zeroifnull("next.logs")).alias("logs"),
            (col("bytes") + zeroifnull("next.bytes")).alias("bytes"),
            greatest("depth", end_level + col("next.depth")).alias("depth"),
            coalesce("next.end_lsn", "end_lsn").alias("end_lsn"),
            (end_level + zeroifnull("next.end_level")).alias("end_level"),
        )
