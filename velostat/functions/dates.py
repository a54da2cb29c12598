"""Calendar arithmetic on wall-clock timestamps (TIMESTAMP_NTZ, no time zone)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from velostat.schemas import PENDING


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts: Column | str) -> Column:
    """The calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` (dates)."""
    return F.datediff(_col(later), _col(earlier))


def user_age_days(start_ts: Column | str, first_ts: Column | str) -> Column:
    """Age of a rider on a trip: calendar days from first seen to the trip.

    23:59 on one day to 00:01 on the next is one day.  NULL if either side is.
    """
    return days_between(calendar_day(start_ts), calendar_day(first_ts))


def cohort_day(filing_day: Column | str, age: Column | str) -> Column:
    """The cohort day a returning trip updates: its filing day minus the age."""
    return F.date_sub(_col(filing_day), _col(age))


def pending_or(cohort: Column | str, lag: int, as_of: dt.date | None, value: Column) -> Column:
    """``-1`` when the run date cohort + lag lies after ``as_of``, else ``value``."""
    if as_of is None:
        return value.cast("int")
    return (
        F.when(F.date_add(_col(cohort), lag) > F.lit(as_of), F.lit(PENDING))
        .otherwise(value)
        .cast("int")
    )
