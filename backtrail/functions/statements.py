"""Generate SQL restore statements. The library never executes them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    lower,
    regexp_replace,
    replace,
    right,
    when,
)

from backtrail.functions.names import quote_identifier, quote_string_literal

# Statement templates.
RESTORE_DATABASE = "restore database %s from %s with NORECOVERY%s"
RESTORE_LOG = "restore log %s from %s with NORECOVERY"
RECOVER = "RESTORE DATABASE %s WITH RECOVERY"
DEVICE = "%s = %s"
REPLACE_OPTION = " , REPLACE"
STOP_OPTION = " , STOPAT = %s"
FULL_SUFFIX = "bak"


def device_clause(keyword: Column, path: Column) -> Column:
    """Build the clause for one backup device, such as `DISK = 'x.bak'`."""
    return format_string(DEVICE, keyword, quote_string_literal(path))


def has_full_suffix(path: Column) -> Column:
    """Return whether the path ends with the full backup suffix."""
    return lower(right(path, lit(len(FULL_SUFFIX)))) == FULL_SUFFIX


def script_restore_database(
    database: Column, devices: Column, overwrite: Column
) -> Column:
    """Build the statement that restores a full or differential backup."""
    option = when(overwrite, REPLACE_OPTION).otherwise("")
    return format_string(RESTORE_DATABASE, quote_identifier(database), devices, option)


def script_restore_log(database: Column, devices: Column) -> Column:
    """Build the statement that restores a log backup."""
    return format_string(RESTORE_LOG, quote_identifier(database), devices)


def stop_option(stop_at: Column) -> Column:
    """Build the STOPAT option for a point-in-time restore, in locale-independent ISO 8601."""
    iso = replace(stop_at.cast("string"), lit(" "), lit("T"))
    return format_string(
        STOP_OPTION, quote_string_literal(regexp_replace(iso, r"(\.\d{3})\d+", "$1"))
    )


def script_recovery(database: Column) -> Column:
    """Build the statement that completes a restore and brings the database online."""
    return format_string(RECOVER, quote_identifier(database))
