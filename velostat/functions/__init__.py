"""Column expressions built from Spark's own functions (no Python UDFs)."""

from velostat.functions.dates import (
    calendar_day,
    cohort_day,
    days_between,
    pending_or,
    user_age_days,
)
from velostat.functions.parsing import (
    BLANK_LINE,
    duration_value,
    is_blank,
    is_json_object,
    parse_trip_line,
    timestamp_value,
    trip_line_status,
)

__all__ = [
    "BLANK_LINE",
    "calendar_day",
    "cohort_day",
    "days_between",
    "duration_value",
    "is_blank",
    "is_json_object",
    "parse_trip_line",
    "pending_or",
    "timestamp_value",
    "trip_line_status",
    "user_age_days",
]
