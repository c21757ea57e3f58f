"""Readers and writers: Parquet tables, declared schemas and the output store."""

from gridcast.sources.tables import read_table, read_trips, TRIP_SCHEMA, FEED_SCHEMA, AUDIT_SCHEMA
from gridcast.sources.store import store_root, new_run_dir, write_partitioned, DatedTable

__all__ = [
    "read_table",
    "read_trips",
    "TRIP_SCHEMA",
    "FEED_SCHEMA",
    "AUDIT_SCHEMA",
    "store_root",
    "new_run_dir",
    "write_partitioned",
    "DatedTable",
]
