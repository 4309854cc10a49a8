"""A shorthand notation for backup histories in tests. All databases and paths are synthetic.

`L3(150,200)` is log backup 3 with that LSN interval. Backup n starts on 2024-01-n, takes five
minutes, has one disk stripe and has a `database_backup_lsn` of 100. Options: `b=` overrides that
LSN, `day=` overrides the day, `size=` size in bytes, `x2` two stripes, `co` copy-only,
`nul` written to the NUL device, `nostart` null start date.
"""

import re
from datetime import datetime, timedelta
from decimal import Decimal

from tests.fleet import LSN_BASE

IDS_PER_DATABASE = 100

_SUFFIXES = {"D": "bak", "I": "dif", "L": "trn"}


def catalog_rows(histories: dict[str, str]) -> dict[str, list[dict]]:
    """Parse each database's shorthand history into rows for both catalog tables."""
    tables = {"backup_sets": [], "backup_media": []}
    for index, (name, history) in enumerate(histories.items()):
        for backup_type, number, args in re.findall(r"([DIL])(\d+)\((.*?)\)", history):
            first, last, *flags = args.split(",")
            options = {
                key: value for key, _, value in (flag.partition("=") for flag in flags)
            }
            set_id = index * IDS_PER_DATABASE + int(number)
            stripes = 2 if "x2" in options else 1
            start = datetime(2024, 1, int(options.get("day", number)))
            tables["backup_sets"].append(
                {
                    "backup_set_id": set_id,
                    "media_set_id": set_id,
                    "database_name": name,
                    "backup_type": backup_type,
                    "is_copy_only": "co" in options,
                    "first_family_number": 1,
                    "last_family_number": stripes,
                    "first_lsn": lsn(first),
                    "last_lsn": lsn(last),
                    "database_backup_lsn": lsn(options.get("b", 100)),
                    "checkpoint_lsn": lsn(first),
                    "backup_start_date": None if "nostart" in options else start,
                    "backup_finish_date": start + timedelta(minutes=5),
                    "backup_size": int(options.get("size", 1)),
                }
            )
            for stripe in range(1, stripes + 1):
                path = f"/backups/{name}/{number}_{stripe}.{_SUFFIXES[backup_type]}"
                tables["backup_media"].append(
                    {
                        "media_set_id": set_id,
                        "family_sequence_number": stripe,
                        "mirror": 0,
                        "physical_device_name": "NUL" if "nul" in options else path,
                        "device_type": 2,
                    }
                )
    return tables


def lsn(offset: int | str) -> Decimal | None:
    """Convert a shorthand offset to an LSN, or to None if the offset is `null`."""
    return None if offset == "null" else Decimal(LSN_BASE + int(offset))


def numbers(rows, db: str, order_by: str) -> list[int]:
    """Return the shorthand numbers of one database's backups, sorted by the `order_by` column."""
    db_rows = sorted(
        (row for row in rows if row.db == db), key=lambda row: row[order_by]
    )
    return [row.backup_set_id % IDS_PER_DATABASE for row in db_rows]
