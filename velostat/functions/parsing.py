"""Parsing raw JSON Lines trip records with built-in expressions.

Every field is first read as text with ``from_json`` (a JSON string keeps its
value, a number keeps its literal text), then typed with patterns and
``try_cast`` so that one bad value nulls one field instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.schemas import TRIP_COLUMNS

CORRUPT = "_corrupt_record"

# Fields read from each object, all as text; other keys are dropped.
RAW_FIELDS = [
    "user_id",
    "subscriber_type",
    "duration_sec",
    "start_station_id",
    "zip_code",
    "end_station_id",
    "start_timestamp",
]
RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RAW_FIELDS + [CORRUPT]]
)
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# A line that is empty or holds only white space.
BLANK_LINE = r"(?U)^[\s\x1c-\x1f]*$"
# Accepted start times: date, space or 'T', time, up to six fractional digits,
# optional zone offset (ignored: the wall clock is kept).
TIMESTAMP_FORM = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}(:?\d{2})?)?\z"
# A decimal number as written in JSON or inside a JSON string.
NUMBER_FORM = r"^-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: Column | str) -> Column:
    return _col(line).rlike(BLANK_LINE)


def raw_fields(line: Column | str) -> Column:
    """The line's object as a struct of text fields plus a corrupt-record marker."""
    return F.from_json(_col(line), RAW_SCHEMA, JSON_OPTIONS)


def is_json_object(line: Column | str, raw: Column) -> Column:
    """True when the whole line is one well-formed JSON object.

    The JSON functions stop after the first value of a text.  Placed in an array
    and in an object, the line must still be one value that closes before the end.
    """
    line = _col(line)
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    inside = F.json_object_keys(F.concat(F.lit('{"v":'), line, F.lit("}"))).isNotNull()
    return F.coalesce(alone, F.lit(False)) & inside & F.json_object_keys(line).isNotNull() & raw[CORRUPT].isNull()


def timestamp_value(text: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of an accepted start-time text, else NULL."""
    wall = F.concat_ws(
        " ",
        F.regexp_extract(text, TIMESTAMP_FORM, 1),
        F.regexp_extract(text, TIMESTAMP_FORM, 2),
    )
    return F.when(text.rlike(TIMESTAMP_FORM), wall.try_cast(T.TimestampNTZType()))


def duration_value(text: Column) -> Column:
    """DOUBLE of a JSON number or a numeric string, else NULL."""
    return F.when(text.rlike(NUMBER_FORM), text.try_cast(T.DoubleType()))


def parse_trip_line(line: Column | str, raw: Column | None = None, ok: Column | None = None) -> list[Column]:
    """The configured trip columns parsed from one raw line.

    A line that is not a JSON object yields all NULLs.  ``raw`` and ``ok`` are the
    line's :func:`raw_fields` and :func:`is_json_object`, where they are known.
    """
    raw = raw_fields(line) if raw is None else raw
    ok = is_json_object(line, raw) if ok is None else ok
    typed = {
        "duration_sec": duration_value(raw["duration_sec"]),
        "start_timestamp": timestamp_value(raw["start_timestamp"]),
    }
    out = []
    for name in TRIP_COLUMNS:
        value = typed.get(name, raw[name])
        out.append(F.when(ok, value).alias(name))
    return out


def trip_line_status(line: Column | str, raw: Column | None = None, ok: Column | None = None) -> Column:
    """Verdict for one raw line: blank, not_object, bad_timestamp, bad_duration or ok."""
    raw = raw_fields(line) if raw is None else raw
    ok = is_json_object(line, raw) if ok is None else ok
    ts_text, dur_text = raw["start_timestamp"], raw["duration_sec"]
    return (
        F.when(is_blank(line), "blank")
        .when(~ok, "not_object")
        .when(ts_text.isNotNull() & ~ts_text.rlike(TIMESTAMP_FORM), "bad_timestamp")
        .when(dur_text.isNotNull() & ~dur_text.rlike(NUMBER_FORM), "bad_duration")
        .otherwise("ok")
    )
