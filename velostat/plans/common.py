"""Helpers shared by the job plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.schemas import TRIPS
from velostat.sources.tables import read_table


# The filing days that the stored trips cover; callers with other data pass their own dates.
FIRST_LOADED_DAY = dt.date(2026, 4, 1)
LAST_LOADED_DAY = dt.date(2026, 5, 31)
# The days delivered as raw lines after them.
FIRST_RAW_DAY = dt.date(2026, 6, 1)
LAST_RAW_DAY = dt.date(2026, 6, 14)


def loaded_day_range(trips: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last filing day present in trips (one small aggregate job)."""
    row = trips.agg(F.min("start_date").alias("lo"), F.max("start_date").alias("hi")).first()
    return row["lo"], row["hi"]


def filing_days(trips: DataFrame) -> set[dt.date]:
    """The days under which trips are filed (one row a day; reads one column)."""
    return {r["start_date"] for r in trips.select("start_date").distinct().collect()}


def trips_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips", TRIPS)


def filed_on(trips: DataFrame, day: dt.date) -> DataFrame:
    """Trips filed under one day (pushed down to the scan as a filter)."""
    return trips.where(F.col("start_date") == F.lit(day))


def filed_through(trips: DataFrame, day: dt.date) -> DataFrame:
    return trips.where(F.col("start_date") <= F.lit(day))


def as_date(value: dt.date | str) -> dt.date:
    """Validate a run date given as a date or ``YYYY-MM-DD`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
