"""Restore chains: a full backup, its latest differential, the first log and later logs (the tail)."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, isnotnull, isnull

from backtrail.functions.labels import DIFFERENTIAL, FULL, LOG
from backtrail.operators.bases import (
    BACKUP_COLUMNS,
    CHAIN_INPUT_COLUMNS,
    first_log,
    get_first_log_per_base,
    get_latest_full_and_diff,
    filter_logs_from_base,
    add_base_lsn,
    with_latest_diff,
)
from backtrail.operators.catalog import Catalog, filter_backup_type
from backtrail.operators.tail import filter_later_lineages, log_chain
from backtrail.scaling.blocks import split_oversized, coalesce_if_small
from backtrail.scaling.joins import lookup_join
from backtrail.sources.scratch import (
    ensure_row_bound,
    inherit_row_bound,
    stage,
    mark_as_view,
)

# Stages 2 and 3 are the differential and the first log.
FULL_STAGE, TAIL_STAGE = 1, 4
CHAIN_ORDER = ("stage", "log_level", "backup_set_id")


@dataclass(frozen=True)
class Chains:
    """A set of restore chains, each identified by its full backup.

    `bases` has one row per chain: `db`, the `full` and `diff` backups, and `base_lsn`.
    `first_logs` has the `first_log` per `db` and `base_lsn`; `bases` also has that column
    unless `one_per_database` is set. `logs` holds the candidate logs for the tails, which are
    computed lazily. `catalog` provides the media for all of these backups.
    """

    catalog: Catalog
    bases: DataFrame
    first_logs: DataFrame
    logs: DataFrame
    one_per_database: bool = False

    @cached_property
    def seeds(self) -> DataFrame:
        """First logs with `seed_lsn`, the LSN where each log ends and its tail must start."""
        seeds = self.first_logs.withColumn("seed_lsn", col("first_log.last_lsn"))
        return mark_as_view(self.first_logs, seeds)

    @cached_property
    def heads(self) -> DataFrame:
        """Bases with their `full_set_id`, `first_log` and `seed_lsn` columns."""
        bases_with_id = self.bases.withColumn("full_set_id", col("full.backup_set_id"))
        if not self.one_per_database:
            return mark_as_view(
                self.bases,
                bases_with_id.withColumn("seed_lsn", col("first_log.last_lsn")),
            )
        return inherit_row_bound(
            self.bases,
            lookup_join(bases_with_id, self.seeds, ["db", "base_lsn"], "left"),
        )

    @cached_property
    def tails(self) -> DataFrame:
        """Tail logs per `db` and `seed_lsn`; chains with the same seed LSN share a tail."""
        return log_chain(self.logs, self.seeds, self.one_per_database)

    @cached_property
    def backups(self) -> DataFrame:
        """One row per `db` and backup, with `stage` and `log_level`. Assumes one chain per database."""
        heads = self.bases.unionByName(self.first_logs, allowMissingColumns=True)
        return union_chain(heads, self.tails)

    @cached_property
    def files(self) -> DataFrame:
        """The usable files of `backups`."""
        return self.catalog.files(self.backups)

    @cached_property
    def are_short(self) -> bool:
        """Whether each chain fits in a single task, regardless of the number of chains."""
        return split_oversized(self.logs, ["db"])[1] is None


def prune_catalog_for_chains(catalog: Catalog) -> Catalog:
    """Drop the backups and columns that chains never read, to reduce the data staged."""
    return catalog.with_backups(catalog.regular.select(*CHAIN_INPUT_COLUMNS))


def get_current_bases(catalog: Catalog, max_full_date: date | None = None) -> DataFrame:
    """Return the latest `full` started by `max_full_date`, its `diff` and `base_lsn` per `db`."""
    usable = catalog.usable(FULL, DIFFERENTIAL, columns=CHAIN_INPUT_COLUMNS)
    return coalesce_if_small(
        stage(add_base_lsn(get_latest_full_and_diff(usable, max_full_date)))
    )


def build_current_chains(catalog: Catalog, max_full_date: date | None = None) -> Chains:
    """Build each database's chain from its latest full backup started by `max_full_date`."""
    bases = get_current_bases(catalog, max_full_date)
    catalog, logs = _get_candidate_logs(
        catalog, bases, _get_logs_from_base(catalog, bases)
    )
    first_logs, _ = ensure_row_bound(inherit_row_bound(logs, first_log(logs)))
    return Chains(catalog, bases, first_logs, logs, one_per_database=True)


def build_chains_from_fulls(catalog: Catalog, fulls: DataFrame) -> Chains:
    """Build a chain for each (`db`, `full`) row; a database may have any number of chains."""
    return build_chains_from_pairs(
        catalog, stage(with_latest_diff(fulls, catalog.usable(DIFFERENTIAL)))
    )


def build_chains_from_pairs(catalog: Catalog, pairs: DataFrame) -> Chains:
    """Build a chain for each (`db`, `full`, `diff`) row; `diff` may be null."""
    bases, _ = ensure_row_bound(mark_as_view(pairs, add_base_lsn(pairs)))
    min_base_lsns = inherit_row_bound(
        bases, bases.groupBy("db").agg(F.min("base_lsn").alias("base_lsn"))
    )
    logs_from_base = _get_logs_from_base(catalog, min_base_lsns)
    if catalog.shuffles_media:
        logs_from_base = filter_later_lineages(logs_from_base, bases)
    catalog, logs = _get_candidate_logs(catalog, bases, logs_from_base)
    matched_logs = inherit_row_bound([bases, logs], get_first_log_per_base(logs, bases))
    join_keys = ["db", "base_lsn"]
    bases = coalesce_if_small(
        stage(lookup_join(bases, matched_logs, join_keys, "left"))
    )
    first_logs = (
        bases.select(*join_keys, "first_log").filter(isnotnull("first_log")).distinct()
    )
    return Chains(
        catalog, bases, ensure_row_bound(inherit_row_bound(bases, first_logs))[0], logs
    )


def union_chain(
    heads: DataFrame, tails: DataFrame, by: Sequence[str] = ("db",)
) -> DataFrame:
    """Union the four stages of each chain into one row per backup; `by` is the chain key."""
    head_backups = (
        heads.selectExpr(*by, "posexplode(array(`full`, diff, first_log))")
        .filter("col IS NOT NULL")
        .selectExpr(*by, "col.*", f"pos + {FULL_STAGE} AS stage")
    )
    tail_backups = tails.selectExpr(
        *by, *BACKUP_COLUMNS, f"{TAIL_STAGE} AS stage", "log_level"
    )
    return head_backups.unionByName(tail_backups, allowMissingColumns=True)


def _get_logs_from_base(catalog: Catalog, min_base_lsns: DataFrame) -> DataFrame:
    return filter_logs_from_base(
        filter_backup_type(catalog.regular, LOG), min_base_lsns
    )


def _get_candidate_logs(
    catalog: Catalog, bases: DataFrame, logs: DataFrame
) -> tuple[Catalog, DataFrame]:
    """Return a catalog for downstream steps and the usable subset of `logs`.

    Most logs end before the base, so `logs` is prefiltered to skip their media lookup. `base_lsn`
    is never null here; referencing it stops the optimizer from running the lookup before that
    filter. If each join would shuffle the media, it is first pruned to match `bases` and `logs`.
    """
    if catalog.shuffles_media:
        base_backups = bases.select("db", inline(array_compact(array("full", "diff"))))
        required_backups = logs.unionByName(base_backups, allowMissingColumns=True)
        catalog = catalog.with_backups(required_backups).narrowed()
        logs = filter_backup_type(catalog.backups, LOG)
        if catalog.all_usable:
            return catalog, coalesce_if_small(mark_as_view(catalog.backups, logs))
    return catalog, coalesce_if_small(
        stage(logs.filter(catalog.has_kept_file() | isnull("base_lsn")))
    )
