"""Declared schemas, column sets and the constants of the retention model.

All tables are read with these schemas, never inferred, so a missing or
all-NULL column keeps its type and a day without data still has the full shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# The configured trip column set, in its configured order.
TRIP_COLUMNS = [
    "user_id",
    "subscriber_type",
    "duration_sec",
    "start_station_id",
    "zip_code",
    "end_station_id",
    "start_timestamp",
]

# The registry's columns: one row per rider with the first time they were seen.
REGISTRY_COLUMNS = ["user_id", "first_timestamp"]

# The default grouping keys of the mean-duration metric.
DURATION_KEYS = [
    "user_id",
    "subscriber_type",
    "start_station_id",
    "zip_code",
    "end_station_id",
]

# Retention lags in days, the stage each lag reads, and the pending flag value.
RETENTION_LAGS = (1, 3, 7)
PREVIOUS_STAGE = {1: 0, 3: 1, 7: 3}
SEED_STAGE = 0
PENDING = -1

PARTITION_COLUMN = "start_date"


def flag_column(lag: int) -> str:
    """Name of the retention flag for a lag, e.g. ``day_3_retention``."""
    if lag not in RETENTION_LAGS:
        raise ValueError(f"retention lag must be one of {RETENTION_LAGS}, got {lag!r}")
    return f"day_{lag}_retention"


FLAG_COLUMNS = [flag_column(n) for n in RETENTION_LAGS]


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


_S, _D, _TS, _DATE = T.StringType(), T.DoubleType(), T.TimestampNTZType(), T.DateType()

# Trips as filed per day (the stored fact table).
TRIPS = _fields(
    [
        ("trip_id", T.LongType()),
        ("start_date", _DATE),
        ("user_id", _S),
        ("subscriber_type", _S),
        ("start_station_id", _S),
        ("end_station_id", _S),
        ("zip_code", _S),
        ("start_timestamp", _TS),
        ("duration_sec", _D),
        ("end_timestamp", _TS),
        ("bike_id", T.IntegerType()),
        ("start_station_name", _S),
        ("end_station_name", _S),
    ]
)

# One typed trip record: the filing day and the configured trip columns.
TRIP_RECORD = _fields(
    [
        ("start_date", _DATE),
        ("user_id", _S),
        ("subscriber_type", _S),
        ("duration_sec", _D),
        ("start_station_id", _S),
        ("zip_code", _S),
        ("end_station_id", _S),
        ("start_timestamp", _TS),
    ]
)

# Raw JSON Lines as physical lines of daily files.
TRIP_LINES = _fields(
    [
        ("start_date", _DATE),
        ("source_file", _S),
        ("line_no", T.IntegerType()),
        ("line", _S),
    ]
)

# Lines that cannot become trips, kept with their file and line number.
QUARANTINE = T.StructType(TRIP_LINES.fields + [T.StructField("status", _S, True)])

REGISTRY = _fields([("user_id", _S), ("first_timestamp", _TS)])


def duration_schema(keys: Sequence[str] = DURATION_KEYS) -> T.StructType:
    """Mean durations by day and by the given trip columns."""
    return T.StructType([TRIPS[c] for c in ("start_date", *keys)] + [T.StructField("avg_duration_sec", _D, True)])


def retention_schema(keys: Sequence[str] = DURATION_KEYS) -> T.StructType:
    """Duration rows with the retention flags."""
    return T.StructType(duration_schema(keys).fields + [T.StructField(f, T.IntegerType(), True) for f in FLAG_COLUMNS])


def state_schema(keys: Sequence[str] = DURATION_KEYS) -> T.StructType:
    """Stored retention stages: one partition per (stage, cohort day)."""
    day, *rest = retention_schema(keys).fields
    return T.StructType([day, T.StructField("stage", T.IntegerType(), True), *rest])


DURATION, RETENTION, RETENTION_STATE = duration_schema(), retention_schema(), state_schema()

TABLE_SCHEMAS = {
    "trips": TRIPS,
    "trip_lines": TRIP_LINES,
    "registry": REGISTRY,
    "retention_state": RETENTION_STATE,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
