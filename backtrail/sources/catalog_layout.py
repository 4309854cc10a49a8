"""Storage layout for the backup catalog that reduces scans and shuffles during planning.

Database names are compared in normalized form, which file statistics do not cover. Backups are
therefore stored with the normalized name as `DB_KEY`, partitioned by its hash and sorted by it: a
query for one database reads one partition and skips most of its row groups. Media are bucketed by
media set, so joins do not shuffle them.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, zeroifnull

from backtrail.functions.names import normalize_name
from backtrail.sources.named import TableLayout

DB_KEY, DB_SHARD = "db_key", "db_shard"

# With n shards, shard ids start at n. A reader can therefore filter on a name's shard for every
# possible shard count, which also finds rows that were appended with a different count.
_SHARD_COUNTS = [2**exponent for exponent in range(15)]


def shard_backups(
    backup_sets: DataFrame, num_shards: int
) -> tuple[DataFrame, TableLayout]:
    """Return the sharded, sorted backups and their layout. A very large database spans several files."""
    if num_shards not in _SHARD_COUNTS:
        raise ValueError(
            f"shards must be a power of two up to {_SHARD_COUNTS[-1]}, not {num_shards}"
        )
    db_key = normalize_name("database_name")
    sort_columns = [DB_SHARD, DB_KEY, "backup_set_id"]
    shard_id = num_shards + zeroifnull(crc32(db_key.cast("binary"))) % num_shards
    sharded = backup_sets.withColumns({DB_KEY: db_key, DB_SHARD: shard_id.cast("int")})
    sorted_backups = sharded.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_backups, TableLayout(partition_columns=[DB_SHARD])


def bucket_media(
    backup_media: DataFrame, num_buckets: int
) -> tuple[DataFrame, TableLayout]:
    """Return the repartitioned media and a layout that writes one sorted file per bucket."""
    bucket_columns = ["media_set_id"]
    layout = TableLayout(
        bucket_columns=bucket_columns,
        sort_columns=bucket_columns,
        num_buckets=num_buckets,
    )
    return backup_media.repartition(num_buckets, *bucket_columns), layout


def is_sharded(backup_sets: DataFrame) -> bool:
    """Return whether the table has the columns added by `shard_backups`."""
    return {DB_KEY, DB_SHARD} <= set(backup_sets.columns)


def shard_filter(db_keys: Sequence[str]) -> Column:
    """Build a predicate on normalized database names that can be pushed down to the scan."""
    key_hashes = [zlib.crc32(db_key.encode()) for db_key in db_keys]
    shard_ids = {
        num_shards + key_hash % num_shards
        for key_hash in key_hashes
        for num_shards in _SHARD_COUNTS
    }
    return col(DB_SHARD).isin(sorted(shard_ids)) & col(DB_KEY).isin(list(db_keys))
