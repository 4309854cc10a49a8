"""Strictly decode catalog change messages and merge the valid ones into the catalog.

Parsing fields directly into typed columns would accept `12` for `"12"` and could not distinguish a
malformed value from a missing one. Instead, every JSON string, including keys, is prefixed and the
declared fields are parsed as text: prefixed values were strings, and the others are raw JSON.
Undeclared fields are never decoded, so unknown keys may hold any value.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from backtrail.functions.names import normalize_name
from backtrail.operators.catalog import FILE_KEY
from backtrail.operators.storage import MEDIA_KEY
from backtrail.scaling.blocks import broadcast_if_small
from backtrail.scaling.bloom import apply_bloom_filter
from backtrail.scaling.joins import lookup_join
from backtrail.settings import task_rows
from backtrail.sources.schemas import LSN_TYPE
from backtrail.sources.scratch import ensure_row_bound, inherit_row_bound, stage

UPSERT, DELETE = "upsert", "delete"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_PREFIX = "_"
_STRING_REST_PATTERN = r'(?:[^"\\]++|\\.)*+"'
# The parser rejects very long numbers. Truncating to 40 digits keeps them valid and still out of range.
_EXCESS_DIGITS_PATTERN = rf'("{_STRING_REST_PATTERN})|([0-9]{{40}})[0-9]++'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_LSN_PATTERN = r"\A[0-9]{1,25}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
)

Decoder = Callable[[Column], Column]


def _decode_string(value: Column) -> Column:
    return when(
        value.startswith(_STRING_PREFIX), substr(value, lit(len(_STRING_PREFIX) + 1))
    )


def _decode_boolean(value: Column) -> Column:
    return when(value.isin("true", "false"), value == "true")


def _decode_byte(value: Column) -> Column:
    number = regexp_extract(value, _INTEGER_PATTERN, 0).try_cast("smallint")
    return when(number.between(0, 255), number)


def _decode_lsn(value: Column) -> Column:
    return regexp_extract(_decode_string(value), _LSN_PATTERN, 0).try_cast(LSN_TYPE)


def _time(value: Column) -> Column:
    return regexp_extract(_decode_string(value), _TIMESTAMP_PATTERN, 0).try_cast(
        "timestamp_ntz"
    )


# Declared payload fields and their decoders. A decoder returns null for a malformed value.
BACKUP_FIELDS: Mapping[str, Decoder] = {
    "database_name": _decode_string,
    "backup_type": _decode_string,
    "is_copy_only": _decode_boolean,
    "first_family_number": _decode_byte,
    "last_family_number": _decode_byte,
    "first_lsn": _decode_lsn,
    "last_lsn": _decode_lsn,
    "database_backup_lsn": _decode_lsn,
    "checkpoint_lsn": _decode_lsn,
    "backup_start_date": _time,
    "backup_finish_date": _time,
}
FILE_FIELDS: Mapping[str, Decoder] = {
    "family_sequence_number": _decode_byte,
    "mirror": _decode_byte,
    "physical_device_name": _decode_string,
    "device_type": _decode_byte,
}
REQUIRED_BACKUP_FIELDS = ("database_name", "first_family_number", "last_family_number")
REQUIRED_FILE_FIELDS = ("family_sequence_number", "mirror")


def decode_changes(feed: DataFrame) -> DataFrame:
    """Deduplicate and decode changes, adding a validation `status`.

    Typed fields and `files` are populated only for accepted upserts. The raw `payload` is retained
    only for rejected changes.
    """
    body = col("body")
    entries = col("entries")
    files_json = _get_raw_field(col("body"), "files")
    raw_entries = when(
        files_json.startswith("["), from_json(files_json, "array<string>")
    )
    decoded = (
        feed.distinct()
        .transform(_parse_payload)
        .withColumn("entries", transform(raw_entries, _parse_file_entry))
        .select(
            "*",
            *_decode_fields(body, BACKUP_FIELDS),
            transform(
                entries, lambda entry: struct(_decode_fields(entry, FILE_FIELDS))
            ).alias("files"),
        )
    )
    is_malformed = _any(
        *(
            isnull(name) & _get_raw_field(body, name).isNotNull()
            for name in BACKUP_FIELDS
        ),
        files_json.isNotNull() & entries.isNull(),
        array_contains(zip_with(entries, "files", _is_malformed_file), True),
    )
    has_missing_field = _any(
        *(isnull(name) for name in REQUIRED_BACKUP_FIELDS),
        *(
            exists(f"files.{name}", lambda value: value.isNull())
            for name in REQUIRED_FILE_FIELDS
        ),
    )
    status = (
        when(col("op") == DELETE, DELETE)
        .when(~col("op").eqNullSafe(UPSERT), "bad_op")
        .when(body.isNull(), "bad_json")
        .when(is_malformed, "bad_value")
        .when(has_missing_field, "missing_field")
        .when(col("first_lsn") > col("last_lsn"), "inverted")
        .otherwise(UPSERT)
    )
    is_upsert = col("status") == UPSERT
    return decoded.withColumn("status", status).select(
        *feed.drop("payload").columns,
        "status",
        when(~_is_accepted(), col("payload")).alias("payload"),
        *(when(is_upsert, col(name)).alias(name) for name in (*BACKUP_FIELDS, "files")),
    )


def filter_accepted_changes(changes: DataFrame) -> DataFrame:
    """Return the valid upserts and deletes from decoded changes."""
    return inherit_row_bound(
        changes, changes.filter(_is_accepted()).drop("op", "payload")
    )


def filter_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return rejected changes in their raw form, with the rejection reason in `status`."""
    return inherit_row_bound(
        changes, changes.filter(~_is_accepted()).drop(*BACKUP_FIELDS, "files")
    )


def latest_per_backup(changes: DataFrame) -> DataFrame:
    """Return the row with the highest `change_id` for each backup."""
    latest = max_by(struct(*changes.columns), "change_id").alias("change")
    return changes.groupBy("backup_set_id").agg(latest).select("change.*")


def merge_backups(backup_sets: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest accepted change per backup to `backup_sets` and add each row's `origin`.

    The table is only filtered against the changes, so a small feed never shuffles it. A large feed
    shuffles it once: a Bloom filter selects the rows to update, and the join drops false positives.
    """
    latest, row_bound = ensure_row_bound(
        inherit_row_bound(changes, latest_per_backup(filter_accepted_changes(changes)))
    )
    join_keys = ["backup_set_id"]
    update_columns = ["media_set_id", *BACKUP_FIELDS]
    unchanged = lookup_join(backup_sets, latest, join_keys, "left_anti").withColumn(
        "origin", lit("kept")
    )
    preserved_values = backup_sets.drop(*update_columns)
    is_large = row_bound > task_rows(changes.sparkSession)
    existing = (
        apply_bloom_filter(preserved_values, latest, "backup_set_id")
        if is_large
        else None
    )
    if existing is None:
        existing = lookup_join(preserved_values, latest, join_keys, "left_semi")
    upserted = (
        latest.filter(col("status") == UPSERT)
        .select(*join_keys, *update_columns)
        .join(existing.withColumn("origin", lit("updated")), join_keys, "left")
        .fillna("inserted", ["origin"])
    )
    return unchanged.unionByName(upserted)


def merge_media(backup_media: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert accepted file entries into `backup_media`, adding the latest `change_id` or null."""
    latest_entry = F.max(
        struct("change_id", "pos", "col.physical_device_name", "col.device_type")
    )
    upserts = stage(
        changes.select("change_id", "media_set_id", posexplode("files"))
        .groupBy("media_set_id", "col.family_sequence_number", "col.mirror")
        .agg(latest_entry.alias("entry"))
        .select(
            *MEDIA_KEY,
            "entry.physical_device_name",
            "entry.device_type",
            "entry.change_id",
        )
    )
    unchanged = lookup_join(backup_media, upserts, MEDIA_KEY, "left_anti")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def find_affected_databases(backup_sets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each `db` that an accepted change references by name, backup set or media set.

    A single scan of the history matches both ids. Only `media_set_id` can be a hot key.
    """
    accepted = filter_accepted_changes(ensure_row_bound(changes)[0])
    media_sets, backups = (
        inherit_row_bound(
            accepted, accepted.select(key).distinct().withColumn(flag, lit(True))
        )
        for key, flag in (
            ("media_set_id", "shares_media"),
            ("backup_set_id", "is_changed"),
        )
    )
    backup_databases = backup_sets.select(
        "backup_set_id", "media_set_id", "database_name"
    )
    affected = (
        lookup_join(backup_databases, media_sets, ["media_set_id"], "left")
        .join(broadcast_if_small(backups), "backup_set_id", "left")
        .filter("shares_media OR is_changed")
    )
    names = accepted.select("database_name").union(affected.select("database_name"))
    return names.select(normalize_name("database_name").alias("db")).dropna().distinct()


def diff_plans(old_plan: DataFrame, new_plan: DataFrame) -> DataFrame:
    """Return the files added, removed, or changed in position or path between two plans."""

    def project_for_diff(plan: DataFrame, name: str) -> DataFrame:
        return plan.select(
            "db", *FILE_KEY, struct("bak_id", "physical_file_name").alias(name)
        )

    difference = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") != col("new"), "changed")
    )
    return (
        project_for_diff(old_plan, "old")
        .join(project_for_diff(new_plan, "new"), ["db", *FILE_KEY], "full")
        .filter(difference.isNotNull())
        .select(
            "db",
            *FILE_KEY,
            difference.alias("difference"),
            col("old.bak_id").alias("old_bak_id"),
            col("new.bak_id").alias("new_bak_id"),
            col("old.physical_file_name").alias("old_file_name"),
            col("new.physical_file_name").alias("new_file_name"),
        )
    )


def _parse_payload(feed: DataFrame) -> DataFrame:
    """Add `body`: the payload's declared fields, or null unless it is exactly one JSON object.

    The parser ignores trailing content after its first value. To detect it, the payload is wrapped
    in an array followed by a sentinel, which is the second element only if the payload is a single
    value. The sentinel's key has no prefix, so a payload cannot spoof it.
    """
    truncated = regexp_replace("payload", _EXCESS_DIGITS_PATTERN, "$1$2")
    prefixed = regexp_replace(
        truncated, f'"({_STRING_REST_PATTERN})', f'"{_STRING_PREFIX}$1'
    )
    wrapped = concat(lit('{"items":['), prefixed, lit(',{"guard":true}]}'))
    item_schema = (
        f"struct<{_build_string_schema([*BACKUP_FIELDS, 'files'])}, guard boolean>"
    )
    parsed = from_json(
        wrapped, f"items array<{item_schema}>, corrupt string", _STRICT_JSON
    )
    is_valid = isnull("parsed.corrupt") & get("parsed.items", 1)["guard"]
    body = when(is_valid, get("parsed.items", 0))
    return feed.withColumn("parsed", parsed).withColumn("body", body).drop("parsed")


def _parse_file_entry(raw: Column) -> Column:
    return when(raw.startswith("{"), from_json(raw, _build_string_schema(FILE_FIELDS)))


def _build_string_schema(names: Iterable[str]) -> str:
    return ", ".join(f"{_STRING_PREFIX}{name} string" for name in names)


def _get_raw_field(record: Column, name: str) -> Column:
    return record[_STRING_PREFIX + name]


def _decode_fields(record: Column, fields: Mapping[str, Decoder]) -> list[Column]:
    return [
        decode(_get_raw_field(record, name)).alias(name)
        for name, decode in fields.items()
    ]


def _is_malformed_file(entry: Column, decoded: Column) -> Column:
    """Check whether a file entry is not a JSON object or has a value that failed to decode."""
    failures = (
        decoded[name].isNull() & _get_raw_field(entry, name).isNotNull()
        for name in FILE_FIELDS
    )
    return _any(entry.isNull(), *failures)


def _is_accepted() -> Column:
    return col("status").isin(UPSERT, DELETE)


def _any(*conditions: Column) -> Column:
    return reduce(or_, conditions)
