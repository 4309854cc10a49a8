"""Input table schemas, declared as mappings from column name to data type."""

# Log sequence numbers overflow 64 bits and would lose precision as doubles.
LSN_TYPE = "decimal(25,0)"

TABLE_SCHEMAS = {
    "backup_sets": {
        "backup_set_id": "bigint",
        "media_set_id": "bigint",
        "database_name": "string",
        "backup_type": "string",
        "is_copy_only": "boolean",
        "first_family_number": "smallint",
        "last_family_number": "smallint",
        "first_lsn": LSN_TYPE,
        "last_lsn": LSN_TYPE,
        "database_backup_lsn": LSN_TYPE,
        "checkpoint_lsn": LSN_TYPE,
        "backup_start_date": "timestamp_ntz",
        "backup_finish_date": "timestamp_ntz",
        "server_name": "string",
        "backup_size": "bigint",
        "compressed_backup_size": "bigint",
        "description": "string",
    },
    "backup_media": {
        "media_set_id": "bigint",
        "family_sequence_number": "smallint",
        "mirror": "smallint",
        "physical_device_name": "string",
        "device_type": "smallint",
    },
    "counter_samples": {
        "id": "bigint",
        "tick": "bigint",
        "database_name": "string",
        "object_name": "string",
        "counter_name": "string",
        "counter_value": "double",
    },
    "restore_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "database_name": "string",
        "output_mode": "int",
        "max_full_date": "date",
        "stop_at": "timestamp_ntz",
    },
    "purge_requests": {
        "purge_id": "bigint",
        "run_at": "timestamp_ntz",
        "end_datetime": "timestamp_ntz",
        "max_iterations": "int",
        "batch_size": "int",
    },
    "path_rewrites": {
        "rule_id": "bigint",
        "old_text": "string",
        "new_text": "string",
    },
    "catalog_feed": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "op": "string",
        "backup_set_id": "bigint",
        "media_set_id": "bigint",
        "payload": "string",
    },
    "restore_history": {
        "restore_id": "bigint",
        "restore_date": "timestamp_ntz",
        "destination_name": "string",
        "backup_set_id": "bigint",
        "with_recovery": "boolean",
        "duration_seconds": "int",
    },
    "database_inventory": {
        "inventory_id": "bigint",
        "database_name": "string",
        "server_name": "string",
        "rpo_minutes": "int",
        "retention_days": "int",
    },
    "storage_files": {
        "file_path": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
    },
    "restore_capacities": {
        "capacity_id": "bigint",
        "kind": "string",
        "resource": "string",
        "slots": "int",
        "bytes_per_second": "bigint",
    },
}

# Alternative column names used in direct server exports.
EXPORT_COLUMN_NAMES = {"backup_type": "type", "tick": "timestamp"}


def schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table].items())
