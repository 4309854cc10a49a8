"""Backup catalog access and filters for the backups and files a restore can use."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    rtrim,
    when,
    xxhash64,
)

from backtrail.functions.labels import (
    CHAIN_TYPES,
    LOG,
    NULL_DEVICES,
    label_device_type,
    label_restore_type,
    normalize_backup_type,
)
from backtrail.functions.names import normalize_name
from backtrail.operators.inventory import get_name_variants
from backtrail.scaling.blocks import is_bucketed, is_estimated_small
from backtrail.scaling.bloom import apply_bloom_filter
from backtrail.scaling.joins import HotIds, lookup_join
from backtrail.settings import task_rows
from backtrail.sources.catalog_layout import DB_KEY, shard_filter, is_sharded
from backtrail.sources.scratch import (
    ensure_row_bound_with_range,
    inherit_row_bound,
    stage,
    value_range,
)
from backtrail.sources.tables import conform_to_schema, read_any_table

Databases = Sequence[str] | DataFrame | None

FILE_KEY = ("backup_set_id", "family_sequence_number", "mirror")

# Maximum number of database or media set keys to inline in a predicate for file skipping.
_SMALL_KEY_SET_THRESHOLD = 1_000

_STRIPE_RANGE_COLUMNS = ("media_set_id", "first_family_number", "last_family_number")


def scan_backup_sets(source: DataFrame) -> DataFrame:
    """Return backup history with a `db` key and `backup_type` normalized to one uppercase letter."""
    if is_sharded(source):
        backups = conform_to_schema(source, "backup_sets", DB_KEY).withColumnRenamed(
            DB_KEY, "db"
        )
        return backups.withColumn("backup_type", normalize_backup_type("backup_type"))
    return conform_to_schema(source, "backup_sets").withColumns(
        {
            "backup_type": normalize_backup_type("backup_type"),
            "db": normalize_name("database_name"),
        }
    )


def scan_media_families(source: DataFrame) -> DataFrame:
    """Return media set files and devices, conformed to the `backup_media` schema."""
    return conform_to_schema(source, "backup_media")


def filter_database(backups: DataFrame, databases: Databases) -> DataFrame:
    """Filter by normalized database name or by a DataFrame of `db` keys; None keeps all rows."""
    if databases is None:
        return backups
    if isinstance(databases, DataFrame):
        return lookup_join(
            backups, databases, ["db"], "left_semi", salt_by=["backup_set_id"]
        )
    if isinstance(databases, str):
        databases = [databases]
    return backups.filter(
        col("db").isin([normalize_name(lit(name)) for name in databases])
    )


def filter_copy_only(backups: DataFrame) -> DataFrame:
    """Drop backups where `is_copy_only` is true or null."""
    return backups.filter(~col("is_copy_only"))


def filter_backup_type(backups: DataFrame, *backup_types: str) -> DataFrame:
    """Keep the backups of the given types."""
    return backups.filter(col("backup_type").isin(*backup_types))


def filter_null_device(media: DataFrame) -> DataFrame:
    """Drop files with a null-device or missing path. Only very short paths need normalizing."""
    path = col("physical_device_name")
    is_long_path = octet_length(rtrim(path)) > max(map(len, NULL_DEVICES))
    return media.filter(is_long_path | ~normalize_name(path).isin(*NULL_DEVICES))


def file_label_columns() -> list[Column]:
    """Return the restore type, device type and file name columns for a restore listing."""
    return [
        label_restore_type(col("backup_type")).alias("restore_type"),
        label_device_type(col("device_type")).alias("device_type"),
        col("physical_device_name").alias("physical_file_name"),
    ]


def list_files(files: DataFrame) -> DataFrame:
    """Project joined backup and media rows to a labelled file listing."""
    return files.select(*FILE_KEY, "db", "backup_type", *file_label_columns())


@dataclass(frozen=True)
class Catalog:
    """Backup history, as returned by `scan_backup_sets`, and its media.

    `all_usable` indicates that every backup is already known to be usable, which avoids a join.
    `sharded` is the source table of `backups` when that table is sharded by database.
    """

    backups: DataFrame
    media: DataFrame
    all_usable: bool = False
    sharded: DataFrame | None = None

    @classmethod
    def of(cls, backup_sets: DataFrame, backup_media: DataFrame) -> "Catalog":
        """Build a catalog from any two DataFrames that have the declared schema columns."""
        backups = scan_backup_sets(backup_sets)
        media = scan_media_families(backup_media)
        return cls(
            backups, media, sharded=backup_sets if is_sharded(backup_sets) else None
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Catalog":
        """Read a catalog from a directory or namespace."""
        tables = ("backup_sets", "backup_media")
        return cls.of(*(read_any_table(spark, data_dir, table) for table in tables))

    def with_backups(self, backups: DataFrame) -> "Catalog":
        """Return a catalog with a subset of the backups and the same media."""
        return Catalog(backups, self.media, self.all_usable)

    def named(self, databases: Databases) -> "Catalog":
        """Filter the catalog as in `filter_database`, pruning shards where possible."""
        if databases is None:
            return self
        if self.sharded is not None and (keys := self._few_keys(databases)) is not None:
            return self.with_backups(
                scan_backup_sets(self.sharded.filter(shard_filter(keys)))
            )
        return self.with_backups(filter_database(self.backups, databases))

    def only(self, databases: Databases) -> "Catalog":
        """Filter by database with `named`, then prune the media with `narrowed`."""
        return self if databases is None else self.named(databases).narrowed()

    def narrowed(self) -> "Catalog":
        """Prune a large media table to roughly the referenced sets, once and without a shuffle.

        For a few backups, the media set ids become a predicate that skips buckets and row groups.
        Larger id sets are broadcast, and the largest use a Bloom filter. The Bloom filter is skipped
        for bucketed media, which joins never shuffle. The broadcast and Bloom filter paths scan only
        the referenced id range, so queries on recent backups skip older media files.
        """
        if is_estimated_small(self.backups) and is_estimated_small(self.media):
            return self
        (backups, row_bound), pruned_media = (
            ensure_row_bound_with_range(self.backups, "media_set_id"),
            None,
        )
        if row_bound <= min(_SMALL_KEY_SET_THRESHOLD, task_rows(backups.sparkSession)):
            media_set_ids = [
                row.media_set_id for row in backups.select("media_set_id").collect()
            ]
            pruned_media = self.media.filter(
                col("media_set_id").isin(list(set(media_set_ids)))
            )
        elif row_bound <= task_rows(backups.sparkSession):
            pruned_media = lookup_join(
                self._spanned_media(backups), backups, ["media_set_id"], "left_semi"
            )
        elif self.shuffles_media:
            pruned_media = apply_bloom_filter(
                self._spanned_media(backups), backups, "media_set_id"
            )
        return Catalog(
            backups,
            self.media if pruned_media is None else stage(pruned_media),
            self.all_usable,
        )

    @cached_property
    def shuffles_media(self) -> bool:
        """Whether the media table is large and unbucketed, so each large join would shuffle it."""
        return not is_estimated_small(self.media) and not is_bucketed(
            self.media, "media_set_id"
        )

    @cached_property
    def databases(self) -> DataFrame:
        """Distinct non-null `db` keys that have a backup of any type."""
        return self.backups.select("db").dropna().distinct()

    @cached_property
    def regular(self) -> DataFrame:
        """Backups eligible for a restore chain, whether or not they have a usable file."""
        return self.backups.filter(_is_regular())

    @cached_property
    def kept_media(self) -> DataFrame:
        """Media rows that reference a real file or device."""
        return filter_null_device(self.media)

    @cached_property
    def flagged(self) -> DataFrame:
        """All backups with a boolean `usable` column."""
        is_usable = coalesce(_is_regular(), lit(False)) & self.has_kept_file()
        return self.backups.withColumn("usable", is_usable)

    def usable(self, *backup_types: str, columns: Sequence[str] = ()) -> DataFrame:
        """Return one row per regular backup that has a file, optionally filtered by type.

        Most media rows belong to log backups. When logs are not requested, a Bloom filter drops
        those rows before the shuffle. `columns`, if given, must include the media set id and family
        range. That projection is staged first so the Bloom filter, hot key detection and join share
        one scan of the history.
        """
        backups = (
            filter_backup_type(self.regular, *backup_types)
            if backup_types
            else self.regular
        )
        backups = backups.select(*columns) if columns else backups
        if (
            backup_types
            and LOG not in backup_types
            and not self.all_usable
            and self.shuffles_media
        ):
            catalog = self
            filter_keys = backups.select("media_set_id")
            if columns:
                backups = filter_keys = stage(backups)
                catalog = self.with_backups(backups)
            pruned_media = apply_bloom_filter(
                self.kept_media, filter_keys, "media_set_id"
            )
            return backups.filter(
                catalog.has_file(
                    self.kept_media if pruned_media is None else pruned_media
                )
            )
        return backups.filter(self.has_kept_file())

    def usable_by_exclusion(self) -> DataFrame:
        """Return usable backups via an anti join, for when all columns are needed (e.g. a new batch).

        Only key columns are joined to the media. Stripe ranges without a file are then excluded,
        and as long as there are few of them, the full backup rows are not shuffled.
        """
        stripes = self.kept_media.select("media_set_id", "family_sequence_number")
        key_catalog = Catalog(self.backups, stripes).narrowed()
        backups = key_catalog.regular.dropna(subset=_STRIPE_RANGE_COLUMNS)
        unmatched = backups.filter(~key_catalog.has_file(key_catalog.media)).select(
            *_STRIPE_RANGE_COLUMNS
        )
        unmatched = inherit_row_bound(key_catalog.backups, unmatched)
        usable = lookup_join(
            backups,
            unmatched,
            _STRIPE_RANGE_COLUMNS,
            "left_anti",
            salt_by=["backup_set_id"],
        )
        return usable.select(*backups.columns)

    def discarded(self, *backup_types: str) -> DataFrame:
        """Return regular backups of the given types that have no usable file."""
        return filter_backup_type(self.regular, *backup_types).filter(
            ~self.has_kept_file()
        )

    def has_kept_file(self) -> Column:
        """Return a predicate that is true when a regular backup has a usable file."""
        return lit(True) if self.all_usable else self.has_file(self.kept_media)

    def files(self, backups: DataFrame | None = None) -> DataFrame:
        """Return one row per usable file of `backups`, which defaults to all regular backups."""
        return self.join_backup_media(
            self.regular if backups is None else backups, self.kept_media
        )

    def join_backup_media(
        self, backups: DataFrame, media: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join backups to media rows on media set id and family number range."""
        if not self._has_busy_bucket(media):
            return _join_stripes(backups, media, self._busy_sets, how)
        is_hot = col("media_set_id").isin(self._busy_sets.ids)
        hot_joined = _join_stripes(
            backups.filter(is_hot), media.filter(is_hot), self._busy_sets, how
        )
        other_backups = backups.filter(~is_hot | is_hot.isNull())
        return _join_stripes(other_backups, media, HotIds(), how).union(hot_joined)

    def has_file(self, media: DataFrame) -> Column:
        """Return a predicate that is true when `join_backup_media` would match the backup."""
        hot_sets = self._busy_sets
        if not self._has_busy_bucket(media):
            return _has_stripe(media, hot_sets, _outer_column)

        def redistribute_hot_keys(name: str) -> Column:
            """Return the outer column, replacing hot set ids with hashes to avoid bucketed join skew."""
            column = _outer_column(name)
            hashed_id = xxhash64(_outer_column("backup_set_id"))
            if name != "media_set_id":
                return column
            return when(column.isin(hot_sets.ids), hashed_id).otherwise(column)

        is_hot = col("media_set_id").isin(hot_sets.ids)
        has_hot_stripe = _has_stripe(media.filter(is_hot), hot_sets, _outer_column)
        return when(is_hot, has_hot_stripe).otherwise(
            _has_stripe(media, HotIds(), redistribute_hot_keys)
        )

    @cached_property
    def _busy_sets(self) -> HotIds:
        """Hot join keys: media sets that hold a large share of the backups."""
        return HotIds.of(self.backups, "media_set_id")

    def _spanned_media(self, backups: DataFrame) -> DataFrame:
        min_id, max_id = value_range(backups, "media_set_id")
        return self.media.filter(col("media_set_id").between(lit(min_id), lit(max_id)))

    def _has_busy_bucket(self, media: DataFrame) -> bool:
        """Return whether hot sets need a separate join because salting would shuffle bucketed media."""
        return bool(self._busy_sets.ids) and is_bucketed(media, "media_set_id")

    def _few_keys(self, databases: Sequence[str] | DataFrame) -> list[str] | None:
        if not isinstance(databases, DataFrame):
            databases = get_name_variants(self.backups.sparkSession, databases)
        keys = (
            databases.select("db")
            .dropna()
            .distinct()
            .take(_SMALL_KEY_SET_THRESHOLD + 1)
        )
        return (
            [key for (key,) in keys] if len(keys) <= _SMALL_KEY_SET_THRESHOLD else None
        )


def _join_stripes(
    backups: DataFrame, media: DataFrame, hot_sets: HotIds, how: str
) -> DataFrame:
    joined = backups.join(
        _alias_stripes(media, hot_sets), _is_stripe_of(col, hot_sets), how
    )
    return joined.drop("_stripe_set_id", "_stripe_salt")


def _has_stripe(
    media: DataFrame, hot_sets: HotIds, backup_col: Callable[[str], Column]
) -> Column:
    return (
        _alias_stripes(media, hot_sets)
        .filter(_is_stripe_of(backup_col, hot_sets))
        .exists()
    )


def _alias_stripes(media: DataFrame, hot_sets: HotIds) -> DataFrame:
    """Salt hot sets and rename the join key. The alias hides the original name from subqueries."""
    if hot_sets.ids:
        media = media.withColumn(
            "_stripe_salt", hot_sets.every_salt(col("media_set_id"))
        )
    return media.withColumnRenamed("media_set_id", "_stripe_set_id").alias("stripes")


def _is_stripe_of(backup_col: Callable[[str], Column], hot_sets: HotIds) -> Column:
    in_range = col("family_sequence_number").between(
        backup_col("first_family_number"), backup_col("last_family_number")
    )
    condition = (col("_stripe_set_id") == backup_col("media_set_id")) & in_range
    if hot_sets.ids:
        salt = hot_sets.one_salt(
            backup_col("media_set_id"), backup_col("backup_set_id")
        )
        condition &= col("_stripe_salt") == salt
    return condition


def _is_regular() -> Column:
    return (
        isnotnull("db") & ~col("is_copy_only") & col("backup_type").isin(*CHAIN_TYPES)
    )


def _outer_column(name: str) -> Column:
    return col(name).outer()
