"""Loading raw JSON Lines trip files into typed day partitions.

Lines that are blank or not JSON objects are quarantined with their file and
line number; every other line becomes one typed trip, repeats kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.dates import calendar_day
from velostat.operators.aggregation import distinct_rows
from velostat.operators.projection import select_column_set
from velostat.plans.common import trips_of
from velostat.schemas import QUARANTINE, TRIP_COLUMNS, TRIP_RECORD, TRIPS, column_names
from velostat.session import new_work_dir
from velostat.sources.stores import DayStore, trip_store
from velostat.sources.tables import read_table
from velostat.sources.trip_lines import (
    UNREADABLE,
    parse_and_judge,
    parse_trip_lines,
    quarantined_lines,
    validate_trip_lines,
)


def ingest_lines(lines: DataFrame, trips: DayStore, quarantine: DayStore | None = None) -> DataFrame:
    """Parse raw lines, replace the days they cover in ``trips``, quarantine the rest."""
    judged = parse_and_judge(lines).persist()  # parsed once for both tables
    trips.write_days(judged.where(F.col("status") != "blank").select(*column_names(TRIP_RECORD)))
    if quarantine is not None:
        quarantine.write_days(judged.where(F.col("status").isin(UNREADABLE)).select(*column_names(QUARANTINE)))
    judged.unpersist()
    return trips.read()


# Entry points over a folder of stored tables -------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_lines")


def daily_trips_scan(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2026, 6, 3)) -> DataFrame:
    """One day's raw lines parsed into the configured trip columns."""
    lines = _lines(spark, tables_dir).where(F.col("start_date") == F.lit(day))
    return parse_trip_lines(lines, with_day=False)


def trip_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every raw line into typed trips by day; returns the stored trips."""
    work = new_work_dir(spark, "ingest")
    typed = trip_store(spark, f"{work}/trips", TRIP_RECORD)
    quarantine = DayStore(spark, f"{work}/quarantine", QUARANTINE, dedupe=False)
    return ingest_lines(_lines(spark, tables_dir), typed, quarantine)


def trip_line_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every raw line; unreadable lines are written to a quarantine."""
    lines = _lines(spark, tables_dir)
    quarantine = DayStore(spark, f"{new_work_dir(spark, 'quarantine')}/quarantine", QUARANTINE, dedupe=False)
    quarantine.write_days(quarantined_lines(lines))
    return validate_trip_lines(lines)


def missing_partition_scan(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2026, 5, 8),
                           last: dt.date = dt.date(2026, 5, 12)) -> DataFrame:
    """Trips of a day range from a day-partitioned store; absent days read as empty."""
    trips = trips_of(spark, tables_dir).where(F.col("start_date").between(F.lit(first), F.lit(last)))
    store = trip_store(spark, f"{new_work_dir(spark, 'trips')}/trips")
    store.write_days(trips)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return store.read_days(days).select("start_date", *TRIP_COLUMNS)


def column_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured trip column set of every trip."""
    return select_column_set(trips_of(spark, tables_dir))


def deduplicated_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips without whole-row repeats."""
    return distinct_rows(trips_of(spark, tables_dir)).select(*column_names(TRIPS))


def late_filed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips filed under a day other than their start's date, with days off."""
    trips = trips_of(spark, tables_dir).where(F.col("start_timestamp").isNotNull())
    late = F.datediff("start_date", calendar_day("start_timestamp"))
    return trips.select("trip_id", "start_date", "start_timestamp", late.alias("days_late")).where(
        F.col("days_late") != 0
    )


# The same results stated as SQL (DuckDB), over views named like the stored tables ------------

_TS_FORM = r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}(:?\d{2})?)?"
_NUMBER_FORM = r"-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"

# Lines as JSON objects, NULL where the line is not one.
_OBJECTS = """
objects AS (
  SELECT *, CASE WHEN json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' THEN line END AS j
  FROM trip_lines
)"""

PARSED_TRIP_LINES_SQL = f"""
WITH {_OBJECTS}
SELECT start_date,
  j->>'$.user_id' AS user_id,
  j->>'$.subscriber_type' AS subscriber_type,
  CASE WHEN regexp_full_match(j->>'$.duration_sec', '{_NUMBER_FORM}')
       THEN TRY_CAST(j->>'$.duration_sec' AS DOUBLE) END AS duration_sec,
  j->>'$.start_station_id' AS start_station_id,
  j->>'$.zip_code' AS zip_code,
  j->>'$.end_station_id' AS end_station_id,
  CASE WHEN regexp_full_match(j->>'$.start_timestamp', '{_TS_FORM}')
       THEN TRY_CAST(regexp_extract(j->>'$.start_timestamp', '{_TS_FORM}', 1) || ' ' ||
                     regexp_extract(j->>'$.start_timestamp', '{_TS_FORM}', 2) AS TIMESTAMP) END
       AS start_timestamp
FROM objects
WHERE NOT regexp_full_match(line, '\\s*')
"""

TRIPS_OF_ONE_RAW_DAY_SQL = f"""
SELECT user_id, subscriber_type, duration_sec, start_station_id, zip_code, end_station_id, start_timestamp
FROM ({PARSED_TRIP_LINES_SQL}) WHERE start_date = DATE '2026-06-03'
"""

TRIP_LINE_VERDICTS_SQL = f"""
WITH {_OBJECTS}
SELECT source_file, line_no,
  CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
       WHEN j IS NULL THEN 'not_object'
       WHEN j->>'$.start_timestamp' IS NOT NULL
            AND NOT regexp_full_match(j->>'$.start_timestamp', '{_TS_FORM}') THEN 'bad_timestamp'
       WHEN j->>'$.duration_sec' IS NOT NULL
            AND NOT regexp_full_match(j->>'$.duration_sec', '{_NUMBER_FORM}') THEN 'bad_duration'
       ELSE 'ok' END AS status
FROM objects
"""

TRIPS_OF_DAY_RANGE_SQL = """
SELECT start_date, user_id, subscriber_type, duration_sec, start_station_id, zip_code, end_station_id,
       start_timestamp
FROM trips WHERE start_date BETWEEN DATE '2026-05-08' AND DATE '2026-05-12'
"""

TRIP_COLUMN_SET_SQL = """
SELECT user_id, subscriber_type, duration_sec, start_station_id, zip_code, end_station_id, start_timestamp
FROM trips
"""

DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM trips"

LATE_FILED_TRIPS_SQL = """
SELECT trip_id, start_date, start_timestamp, CAST(start_date - CAST(start_timestamp AS DATE) AS INTEGER) AS days_late
FROM trips
WHERE start_timestamp IS NOT NULL AND CAST(start_timestamp AS DATE) <> start_date
"""
