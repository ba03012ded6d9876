"""Declared schemas, typed reads and writers."""

from acctwarden.sources.tables import (
    read_table, scan_table, scan_jdbc_table, evolve_schema, distinct_requests, conform,
)
from acctwarden.sources.sinks import write_table, write_json_lines, materialize, work_dir

__all__ = [
    "read_table", "scan_table", "scan_jdbc_table", "evolve_schema", "distinct_requests",
    "conform", "write_table", "write_json_lines", "materialize", "work_dir",
]
