"""Backup type and device codes used in the catalog, and their display labels."""

from pyspark.sql import Column
from pyspark.sql.functions import upper, when

from backtrail.functions.names import normalize_name

# Backup type codes. Partial backups cover only some data files and are not part of restore chains.
FULL, DIFFERENTIAL, LOG = "D", "I", "L"
CHAIN_TYPES = (FULL, DIFFERENTIAL, LOG)
PARTIAL_TYPES = ("F", "G", "P", "Q")

# Device type codes.
DISK_CODES = (2, 102)
TAPE_CODES = (5, 105)
VIRTUAL_CODE = 7
URL_CODE = 9

# Backups written to these devices are discarded.
NULL_DEVICES = ("nul", "nul:")


def normalize_backup_type(backup_type: Column | str) -> Column:
    """Return the backup type as a single uppercase letter, or null if it is unrecognized."""
    normalized = normalize_name(backup_type)
    known_types = [code.lower() for code in CHAIN_TYPES + PARTIAL_TYPES]
    return when(normalized.isin(known_types), upper(normalized))


def label_restore_type(backup_type: Column) -> Column:
    """Return `Database` for full or differential backups, `Log` for log backups, otherwise null."""
    return when(backup_type.isin(FULL, DIFFERENTIAL), "Database").when(
        backup_type == LOG, "Log"
    )


def label_device_type(code: Column) -> Column:
    """Map a device code to `Disk` or `Tape`, or null for any other device."""
    return when(code.isin(*DISK_CODES), "Disk").when(code.isin(*TAPE_CODES), "Tape")


def device_keyword(code: Column) -> Column:
    """Map a device code to its keyword in a restore statement."""
    return (
        when(code.isin(*TAPE_CODES), "TAPE")
        .when(code == URL_CODE, "URL")
        .when(code == VIRTUAL_CODE, "VIRTUAL_DEVICE")
        .otherwise("DISK")
    )
