"""Sources and sinks: stored tables, raw JSON Lines files and job outputs."""

from velostat.sources.stores import DayStore, RegistryStore, RetentionStore, duration_store, trip_store
from velostat.sources.tables import read_table, stream_table, table_path
from velostat.sources.trip_lines import (
    parse_trip_lines,
    quarantined_lines,
    read_trip_line_files,
    validate_trip_lines,
)

__all__ = [
    "DayStore",
    "RegistryStore",
    "RetentionStore",
    "duration_store",
    "parse_trip_lines",
    "quarantined_lines",
    "read_table",
    "read_trip_line_files",
    "stream_table",
    "table_path",
    "trip_store",
    "validate_trip_lines",
]
