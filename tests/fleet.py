"""Dirty test data for a small database fleet. All names, paths and messages are synthetic.

Values are drawn from narrow ranges so that ties, forks, merges, overlaps and exact boundaries
occur frequently, and every nullable column is sometimes null.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from backtrail.functions.times import EPOCH
from backtrail.operators.feed import BACKUP_FIELDS, FILE_FIELDS
from backtrail.plans.defaults import SNAPSHOT_TIME
from backtrail.sources.schemas import LSN_TYPE, TABLE_SCHEMAS

# Exceeds 64 bits, to expose any intermediate cast to long or double.
LSN_BASE = 10**22
ID_BASE = 5 * 10**9

DATABASE_NAMES = (
    "Sales",
    "Owl's [1]",
    " lead",
    "Dépôt",
    "9lives",
    "СКЛАД",
    "",
    "plain_name",
)
BACKUP_FOLDERS = (
    "\\\\Vault-A\\sql",
    "\\\\vault-b\\sql (old)",
    "E:\\Backup",
    "https://Blob/x",
    "\\\\.\\T",
)
PATH_REWRITE_RULES = (
    ("\\\\VAULT-a\\", "\\\\new$1\\"),
    (" (OLD)", ""),
    ("", "never"),
    ("new$1\\sql", "newer\\sql"),
    (".FULL", ".bak"),
    ("dépôt", "DÉPÔT"),
    ("e:\\backup", "E:\\Backup"),
)
CAPACITIES = (
    (1, "host", "VAULT-A ", 1, None),
    (2, "Host", "vault-a", 5, 2),
    (3, "host", "vault-b", 0, -1),
    (4, "server", "sql-a", 3, None),
)
NEVER_BACKED_UP = {
    "inventory_id": 1,
    "database_name": "Forgotten",
    "server_name": "sql-a",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    LSN_TYPE: pa.decimal128(25, 0),
}
_HISTORY_DAYS = 40


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the table's declared schema, filling missing columns with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


class Fleet:
    """Generated rows for all input tables. The first database and first media set are hot keys."""

    def __init__(self, seed: int, size: int = 30):
        self._random = random.Random(seed)
        self._ids = iter(
            self._random.sample(range(ID_BASE, ID_BASE + 10**6), 400 * size)
        )
        self.backups: list[dict] = []
        self.media: list[dict] = []
        for name in DATABASE_NAMES:
            self._add_history(
                name, size * len(DATABASE_NAMES) if name == DATABASE_NAMES[0] else size
            )
        self.tables = {
            "backup_sets": self.backups,
            "backup_media": self.media,
            "counter_samples": self._readings(20 * size),
            "restore_requests": self._repeated(
                [self._restore_call() for _ in range(3 * size)]
            ),
            "purge_requests": [self._purge_call() for _ in range(16)],
            "path_rewrites": [
                {"rule_id": rule_id, "old_text": old, "new_text": new}
                for rule_id, (old, new) in enumerate(PATH_REWRITE_RULES)
            ],
            "catalog_feed": self._repeated([self._change() for _ in range(4 * size)]),
            "restore_history": [self._restore() for _ in range(4 * size)],
            "database_inventory": [
                NEVER_BACKED_UP,
                *(self._registration() for _ in range(14)),
            ],
            "storage_files": self._repeated(self._scan()),
            "restore_capacities": [
                dict(zip(TABLE_SCHEMAS["restore_capacities"], row))
                for row in CAPACITIES
            ],
        }
        for rows in self.tables.values():
            self._random.shuffle(rows)

    def _one(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, value, null_rate: float = 0.03):
        return None if self._chance(null_rate) else value

    def _spelled(self, name: str) -> str:
        return self._one(name, name, name.upper(), name.lower() + "  ")

    def _name(self) -> str:
        return self._spelled(
            self._one(*DATABASE_NAMES, DATABASE_NAMES[0], DATABASE_NAMES[0], "unknown")
        )

    def _time(self, progress: float | None = None) -> datetime:
        fraction = self._random.random() if progress is None else progress
        half_days = int((1 - fraction) * _HISTORY_DAYS * 2)
        jitter = timedelta(seconds=self._one(0, 0, 0, 0.5, -0.5, 600))
        return SNAPSHOT_TIME - timedelta(hours=12 * half_days) + jitter

    def _repeated(self, rows: list[dict]) -> list[dict]:
        return rows + [row for row in rows if self._chance(0.2)]

    def _add_history(self, name: str, count: int) -> None:
        current_lsn, base_lsn = 10, 0
        for i in range(count):
            full_rate = 6 / count if i < 0.7 * count else 0
            is_full = i == 0 or self._chance(full_rate)
            backup_type = (
                "D" if is_full else "I" if self._chance(2 * full_rate) else "L"
            )
            if backup_type == "L":
                step = self._one(0, 1, 2, 2, 2, 3)
                lsn_ranges = [(current_lsn, current_lsn + step)]
                current_lsn += step
                while self._chance(0.3):
                    start = current_lsn - self._one(step, step, 1, 4)
                    lsn_ranges.append(
                        (start, start + self._one(step, 1, 2, 4, 6, 9, -1))
                    )
                current_lsn += 5 * self._chance(1 / count)
            else:
                lsn_ranges = [
                    (current_lsn, current_lsn + self._one(0, 1, 2))
                ] * self._one(1, 1, 2)
            for first, last in lsn_ranges:
                backup_lsn = self._one(0, None) if self._chance(1 / count) else base_lsn
                self._add_backup(
                    name, backup_type, first, last, backup_lsn, i / count, 0.6 / count
                )
            if is_full and self._chance(0.6):
                base_lsn = current_lsn

    def _add_backup(
        self, name, backup_type, first, last, base_lsn, progress, error_rate
    ) -> None:
        def to_lsn(offset: int | None) -> Decimal | None:
            return (
                None
                if offset is None
                else self._maybe(Decimal(LSN_BASE + offset), error_rate)
            )

        shared_media = None
        if self.media and self._chance(0.3):
            shared_media = self._one(self.media[0], self._one(*self.media))
        media_set_id = shared_media["media_set_id"] if shared_media else next(self._ids)
        num_families = self._one(1, 1, 1, 2, 3)
        start = self._time(progress)
        size = self._maybe(self._one(0, -5, 100, 200, 200, 400, 900, 10**12))
        finish = start + timedelta(hours=self._one(0, 0, 12, 60, -1))
        type_code = (
            self._one("F", "x", None)
            if self._chance(error_rate)
            else self._spelled(backup_type)
        )
        self.backups.append(
            {
                "backup_set_id": next(self._ids),
                "media_set_id": media_set_id,
                "database_name": self._maybe(self._spelled(name), error_rate),
                "backup_type": type_code,
                "is_copy_only": self._maybe(self._chance(error_rate), error_rate),
                "first_family_number": 2 if self._chance(error_rate) else 1,
                "last_family_number": num_families,
                "first_lsn": to_lsn(first),
                "last_lsn": to_lsn(last),
                "database_backup_lsn": to_lsn(base_lsn),
                "checkpoint_lsn": to_lsn(first),
                "backup_start_date": self._maybe(start),
                "backup_finish_date": self._maybe(finish),
                "server_name": self._maybe(self._spelled(self._one("sql-a", "sql-b"))),
                "backup_size": size,
                "compressed_backup_size": self._maybe(size),
            }
        )
        for family in range(
            1, 1 if shared_media else num_families + self._one(1, 1, 1, 2)
        ):
            for mirror in range(self._one(1, 1, 1, 2, 1 if family == 1 else 0)):
                file = self._file(name, family, mirror, error_rate)
                self.media.append(file | {"media_set_id": media_set_id})

    def _file(self, name: str, family: int, mirror: int, error_rate: float) -> dict:
        suffix = self._one("bak", "BAK", "trn", "full", "bak ")
        folder = self._one(*BACKUP_FOLDERS)
        number = self._random.randrange(200)
        path = f"{folder}\\{name}\\{name.upper()}_{number}.{suffix}"
        if self._chance(3 * error_rate):
            path = self._one("NUL", "Nul: ", None)
        return {
            "family_sequence_number": family,
            "mirror": mirror,
            "physical_device_name": path,
            "device_type": self._one(2, 2, 2, 102, 5, 105, 7, 9, None),
        }

    def _readings(self, count: int) -> list[dict]:
        rows, row_id = [], -40
        for i in range(count):
            row_id += self._one(1, 1, 2, 7, 10**10)
            delay_seconds = self._one(0, 0, 0, 0, 60, 61, 86_400, 400_000)
            tick = int((self._time(i / count) - EPOCH).total_seconds()) - delay_seconds
            new_reading = {
                "tick": self._maybe(tick),
                "database_name": self._maybe(self._name()),
                "object_name": self._maybe(self._one("dbo.t", "dbo.T")),
                "counter_name": self._one("size_kb", "row_count"),
            }
            value = self._one(
                None, 0.0, 1.5, 7.0, -3.0, 1e9, float("nan"), float("-inf")
            )
            reading = (
                self._one(*rows[-5:]) if rows and self._chance(0.1) else new_reading
            )
            rows.append(reading | {"id": row_id, "counter_value": value})
        return rows

    def _restore_call(self) -> dict:
        return {
            "request_id": next(self._ids),
            "requested_at": SNAPSHOT_TIME,
            "database_name": self._maybe(self._name()),
            "output_mode": self._one(None, 1, 2, 3, 3, 0, 4),
            "max_full_date": self._maybe(self._time().date(), 0.3),
            "stop_at": self._maybe(self._time(), 0.3),
        }

    def _purge_call(self) -> dict:
        return {
            "purge_id": next(self._ids),
            "run_at": self._time(self._random.uniform(0.35, 1)),
            "end_datetime": self._maybe(self._time(), 0.3),
            "max_iterations": self._one(None, 0, -1, 1, 2, 3, 2**31 - 1),
            "batch_size": self._one(None, 0, -2, 1, 7, 20, 2**31 - 1),
        }

    def _change(self) -> dict:
        backup = self._one(*self.backups)
        body = {
            name: _as_json(backup[name]) for name in BACKUP_FIELDS if self._chance(0.98)
        }
        files = [
            self._file("sent", self._one(1, 2), 0, 0.02)
            for _ in range(self._one(0, 1, 2, 3))
        ]
        body.update(files=self._maybe(files), note={"any": [1, "thing"]})
        bad_value = self._one(
            "n/a", 256, -1, 1.5, True, "7", 7, "2024-02-30 00:00:00.000", [], None
        )
        if self._chance(0.15):
            body[self._one(*BACKUP_FIELDS, "files")] = bad_value
        elif files and self._chance(0.15):
            files[0][self._one(*FILE_FIELDS)] = bad_value
        text = json.dumps(body)
        malformed = self._one(
            text[:-5], text + "}", text * 2, f"[{text}]", "", "null", "down", None
        )
        return {
            "change_id": next(self._ids),
            "changed_at": self._time(),
            "op": self._one(*["upsert"] * 12, "delete", "delete", "UPSERT", None),
            "backup_set_id": self._one(
                backup["backup_set_id"], self._random.randrange(20)
            ),
            "media_set_id": self._one(
                backup["media_set_id"], self._random.randrange(20)
            ),
            "payload": malformed if self._chance(0.15) else text,
        }

    def _restore(self) -> dict:
        return {
            "restore_id": next(self._ids),
            "restore_date": self._maybe(self._time()),
            "destination_name": self._maybe(
                self._spelled(f"Copy{self._random.randrange(50)}")
            ),
            "backup_set_id": self._one(*self.backups)["backup_set_id"]
            + self._chance(0.05),
            "with_recovery": self._one(False, False, False, True, None),
            "duration_seconds": self._one(None, 0, 2, 3, 5, 40, 900),
        }

    def _registration(self) -> dict:
        return {
            "inventory_id": next(self._ids),
            "database_name": self._name(),
            "server_name": self._spelled(self._one("sql-a", "sql-b")),
            "rpo_minutes": self._one(None, -1, 0, 10, 720, 720, 2_880, 2**31 - 1),
            "retention_days": self._one(None, 3, 16, 25, 2**31 - 1),
        }

    def _scan(self) -> list[dict]:
        paths = [
            row["physical_device_name"] for row in self.media if self._chance(0.95)
        ]
        return [
            {
                "file_path": self._spelled(path),
                "size_bytes": self._one(None, *[10, 20] * 8, 0),
                "modified_at": self._maybe(self._time()),
            }
            for path in [
                *filter(None, paths),
                "E:\\left\\over",
                "E:\\left\\over",
                "stray",
            ]
        ]


def _as_json(value):
    if isinstance(value, datetime):
        return value.isoformat(" ", "milliseconds")
    return str(value) if isinstance(value, Decimal) else value
