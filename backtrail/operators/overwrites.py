"""Detect backup files that were overwritten by a later backup to the same path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, struct, when

from backtrail.functions.labels import DISK_CODES, URL_CODE
from backtrail.functions.names import normalize_name
from backtrail.operators.catalog import FILE_KEY, Catalog
from backtrail.scaling.joins import lookup_join
from backtrail.scaling.running import running_min, running
from backtrail.sources.scratch import inherit_row_bound, stage

_FINISH_COLUMN = "backup_finish_date"


def find_overwritten_files(catalog: Catalog, planned: DataFrame) -> DataFrame:
    """Return each overwritten file with the first later backup to its path from another media set.

    Backups in the same media set append rather than overwrite. The overwriting backup is the next
    writer to the path or, if that is in the file's own media set, the first subsequent writer from
    a different set. Both are running minima, which avoids a pairwise self-join of writers and
    scales to any number of writes per path.
    """
    files = stage(_find_files_on_reused_paths(catalog))
    writer = col("writer")
    with_next_writer = running(
        files, ["path"], [writer.desc()], following=running_min(writer, False)
    )
    media_set_change = when(
        col("following.media_set_id") != writer["media_set_id"], col("following")
    )
    writes_by_time = with_next_writer.groupBy("path", _FINISH_COLUMN).agg(
        F.min(writer).alias("next"), F.min(media_set_change).alias("takeover")
    )
    running_minima = {
        name: running_min(name, inclusive=False) for name in ("next", "takeover")
    }
    later_writes = running(
        inherit_row_bound(files, writes_by_time),
        ["path"],
        [desc(_FINISH_COLUMN)],
        **running_minima,
    )

    is_append = col("next.media_set_id") == writer["media_set_id"]
    overwriter = when(is_append, col("takeover")).otherwise(col("next"))
    in_plan = planned.select("backup_set_id", lit(True).alias("in_plan"))
    return (
        lookup_join(files, later_writes, ["path", _FINISH_COLUMN])
        .filter(overwriter.isNotNull())
        .join(in_plan, "backup_set_id", "left")
        .select(
            *FILE_KEY,
            "db",
            "path",
            overwriter["backup_set_id"].alias("overwritten_by"),
            overwriter[_FINISH_COLUMN].alias("overwritten_at"),
            isnotnull("in_plan").alias("in_plan"),
        )
    )


def _find_files_on_reused_paths(catalog: Catalog) -> DataFrame:
    """Return the disk and URL files of finished backups whose path is used by multiple media sets."""
    can_be_overwritten = col("device_type").isin(*DISK_CODES, URL_CODE)
    media = catalog.kept_media.filter(can_be_overwritten).withColumn(
        "path", normalize_name("physical_device_name")
    )
    is_reused = (F.min("media_set_id") < F.max("media_set_id")).alias("is_reused")
    reused_paths = media.groupBy("path").agg(is_reused).filter("is_reused")
    finished = catalog.backups.filter(isnotnull(_FINISH_COLUMN))
    writer = struct(_FINISH_COLUMN, "backup_set_id", "media_set_id").alias("writer")
    files = catalog.join_backup_media(
        finished, lookup_join(media, reused_paths, ["path"], "left_semi")
    )
    return files.select(*FILE_KEY, "db", "path", _FINISH_COLUMN, writer)
