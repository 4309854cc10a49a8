"""Streaming jobs that incrementally maintain tables from backup records.

No job uses a watermark, because a backup recorded weeks late can still close a gap. Where
possible, state is stored as a compact aggregate that late-arriving rows are merged into.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, shiftright, struct
from pyspark.sql.streaming import DataStreamWriter

from backtrail.functions.labels import LOG
from backtrail.operators.activity import merge_windows, to_backup_windows
from backtrail.operators.bases import CHAIN_INPUT_COLUMNS
from backtrail.operators.catalog import Catalog, list_files
from backtrail.operators.chain import build_current_chains
from backtrail.operators.horizon import live_backups, merge_new_backups
from backtrail.operators.log_health import covered_stretches, find_gaps_between_ranges
from backtrail.operators.plan import files_to_plan
from backtrail.operators.tail import filter_empty_logs
from backtrail.scaling.blocks import coalesce_if_small
from backtrail.sources.scratch import ensure_row_bound, stage, mark_as_view
from backtrail.sources.store import Commit, Store
from backtrail.sources.upsert import Upsert, resize_buckets
from backtrail.streaming.sink import commit_each_batch

USABLE_FILES = "usable_files"
SEEN_BACKUPS = "seen_backups"
SEEN_MEDIA = "seen_media"
USABLE_BACKUPS = "usable_backups"
LIVE_BACKUPS = "live_backups"
PLAN = "plan"
COVERED_INTERVALS = "covered_stretches"
ALERTS = "open_alerts"
WINDOWS = "backup_windows"

_RANGE_BITS = 14
_MATCH_COLUMNS = (
    "backup_set_id",
    "db",
    "backup_type",
    "is_copy_only",
    "media_set_id",
    "first_family_number",
    "last_family_number",
)


def match_files(
    backup_sets: DataFrame, backup_media: DataFrame, store: Store
) -> DataStreamWriter:
    """Append each usable file to `usable_files` once both its backup and media rows have arrived.

    Either side can arrive arbitrarily late, so both are stored as tables rather than join state.
    They are partitioned by media set id range, and a batch reads only the ranges it has rows in.
    """
    id_range = shiftright("media_set_id", _RANGE_BITS)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        backups, media = (
            batch_df.filter(isnotnull(side))
            .select(f"{side}.*")
            .withColumn("id_range", id_range)
            for side in ("backup", "stripe")
        )
        affected_ranges = backups.select("id_range").union(media.select("id_range"))
        range_upsert = Upsert(
            commit, mark_as_view(batch_df, affected_ranges), ["id_range"]
        )
        range_upsert.append(SEEN_MEDIA, media)
        files = Catalog(backups, range_upsert.read(SEEN_MEDIA)).files()
        if SEEN_BACKUPS in commit:
            files = files.union(Catalog(range_upsert.read(SEEN_BACKUPS), media).files())
        range_upsert.append(SEEN_BACKUPS, backups)
        commit.append(USABLE_FILES, list_files(files))

    catalog = Catalog.of(backup_sets, backup_media)
    combined = catalog.regular.select(
        struct(*_MATCH_COLUMNS).alias("backup")
    ).unionByName(
        catalog.kept_media.select(struct("*").alias("stripe")), allowMissingColumns=True
    )
    return commit_each_batch(combined, store, process_batch)


def maintain_plans(
    backup_sets: DataFrame, store: Store, media: DataFrame
) -> DataStreamWriter:
    """Maintain the restore plan for all backups seen in `plan`, replanning only affected databases.

    Each backup's usability is checked once, on arrival, and only selected backups are looked up in
    the media again. A database is planned from its `live_backups`, which start at its current full
    backup. The history in `usable_backups` is read only when a chain's start moves before them.
    """
    catalog = Catalog.of(backup_sets, media)

    def read_history(databases: DataFrame) -> DataFrame:
        """Read the databases' usable backups as of the last commit, excluding the current batch."""
        return Upsert(Commit(store), databases, ["db"]).read(USABLE_BACKUPS)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        if USABLE_BACKUPS in commit and LIVE_BACKUPS not in commit:
            raise ValueError(
                f"this store has no {LIVE_BACKUPS}; replay the stream into a new one"
            )
        resize_buckets(commit, arriving=ensure_row_bound(batch_df)[1])
        usable = catalog.with_backups(batch_df).usable_by_exclusion()
        new_backups = Upsert(commit, batch_df, ["db"]).keep(USABLE_BACKUPS, usable)
        if LIVE_BACKUPS in commit:
            # Stage the affected databases, since every read of a stored table needs them.
            db_upsert = Upsert(
                commit,
                coalesce_if_small(stage(new_backups.select("db").distinct())),
                ["db"],
            )
            backups = merge_new_backups(
                db_upsert.read(LIVE_BACKUPS), new_backups, read_history
            )
        else:
            db_upsert = Upsert(commit, new_backups, ["db"])
            backups = new_backups
        chains = build_current_chains(Catalog(backups, media, all_usable=True))
        db_upsert.replace(LIVE_BACKUPS, live_backups(backups, chains.bases))
        db_upsert.replace(PLAN, files_to_plan(chains.files, are_short=chains.are_short))

    return commit_each_batch(
        catalog.regular.select(*CHAIN_INPUT_COLUMNS), store, process_batch
    )


def maintain_gap_alerts(
    backup_sets: DataFrame, store: Store, media: DataFrame
) -> DataStreamWriter:
    """Maintain the current log gaps in `open_alerts`, storing only covered intervals as state."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        logs = filter_empty_logs(Catalog.of(batch_df, media).narrowed().usable(LOG))
        new_intervals = stage(logs.select("db", "first_lsn", "last_lsn"))
        db_upsert = Upsert(commit, new_intervals, ["db"])
        db_upsert.merge(COVERED_INTERVALS, new_intervals, covered_stretches)
        db_upsert.replace(
            ALERTS, find_gaps_between_ranges(db_upsert.read(COVERED_INTERVALS))
        )

    return commit_each_batch(backup_sets, store, process_batch)


def maintain_windows(backup_sets: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain `backup_windows`. A late-arriving backup can merge two stored windows into one."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        new_windows = mark_as_view(batch_df, to_backup_windows(batch_df))
        Upsert(commit, new_windows, ["server"]).merge(
            WINDOWS, new_windows, merge_windows
        )

    return commit_each_batch(backup_sets, store, process_batch)
