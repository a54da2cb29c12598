"""Retention building blocks.

A rider returns at lag N for cohort day C when a trip filed under C + N starts
exactly N calendar days after the rider's first-seen day.  Trips are first
reduced to distinct (rider, filing day, trip day) facts, so a rider with
millions of trips contributes a handful of rows to every later join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.dates import calendar_day, cohort_day, days_between, pending_or
from velostat.operators.aggregation import earliest_per_user
from velostat.schemas import DURATION_KEYS, RETENTION_LAGS, flag_column


def rider_days(trips: DataFrame) -> DataFrame:
    """Distinct (user_id, start_date, trip_day) with the day's earliest start.

    Pre-aggregates trips of known riders before any shuffle join.  The filing
    day is never NULL; stating it keeps every use of this plan identical, so
    Spark reuses one shuffle for all of them.
    """
    return (
        trips.where(F.col("user_id").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("user_id", "start_date", calendar_day("start_timestamp").alias("trip_day"))
        .agg(F.min("start_timestamp").alias("first_timestamp"))
    )


def first_seen_from_days(registry: DataFrame, days: DataFrame) -> DataFrame:
    """Earliest non-null time per known rider over the registry and pre-aggregated rider days."""
    activity = days.select("user_id", "first_timestamp").unionByName(
        registry.where(F.col("user_id").isNotNull()).select("user_id", "first_timestamp")
    )
    return earliest_per_user(activity)


def first_seen_by_filing_day(registry: DataFrame, days: DataFrame) -> DataFrame:
    """First-seen day as a daily run on each filing day sees it.

    For every (user_id, start_date) with trips: the calendar day of the earliest
    non-null time among the registry value and the rider's trips filed on or
    before start_date.  The window runs over one row per rider and filing day.
    """
    per_day = days.groupBy("user_id", "start_date").agg(F.min("first_timestamp").alias("day_first"))
    upto = Window.partitionBy("user_id").orderBy("start_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_day.withColumn("seen", F.min("day_first").over(upto))
    registered = registry.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("first_timestamp").alias("registered")
    )
    return running.join(registered, "user_id", "left").select(
        "user_id", "start_date", calendar_day(F.least("seen", "registered")).alias("first_day")
    )


def returning_users(days: DataFrame, seen: DataFrame, lags: Sequence[int] = RETENTION_LAGS) -> DataFrame:
    """Distinct (user_id, cohort_date, lag) of riders returning exactly ``lag`` days later.

    ``seen`` is either per rider (user_id, first_timestamp) or per rider and
    filing day (user_id, start_date, first_day) from :func:`first_seen_by_filing_day`.
    """
    if "first_day" in seen.columns:
        aged = days.join(seen, ["user_id", "start_date"])
    else:
        aged = days.join(
            seen.where(F.col("first_timestamp").isNotNull()).select(
                "user_id", calendar_day("first_timestamp").alias("first_day")
            ),
            "user_id",
        )
    return (
        aged.withColumn("lag", days_between("trip_day", "first_day"))
        .where(F.col("lag").isin(list(lags)))
        .select("user_id", cohort_day("start_date", "lag").alias("cohort_date"), F.col("lag").cast("int"))
        .distinct()
    )


def retention_hits(returners: DataFrame, lags: Sequence[int] = RETENTION_LAGS) -> DataFrame:
    """One row per (user_id, cohort_date) with hit_N = 1 when the rider returned at lag N."""
    return returners.groupBy("user_id", "cohort_date").agg(
        *[F.max(F.when(F.col("lag") == n, 1).otherwise(0)).alias(f"hit_{n}") for n in lags]
    )


def apply_retention_flags(rows: DataFrame, hits: DataFrame, lags: Sequence[int] = RETENTION_LAGS,
                          as_of: dt.date | None = None) -> DataFrame:
    """Set ``day_N_retention`` on rows whose start_date is the cohort day.

    1 where the rider returned at lag N, 0 elsewhere (NULL riders never match),
    and -1 where the run date start_date + N lies after ``as_of``.
    """
    columns = rows.columns
    right = hits.withColumnRenamed("cohort_date", "start_date")
    joined = rows.join(right, ["user_id", "start_date"], "left")
    flags = {
        flag_column(n): pending_or("start_date", n, as_of, F.coalesce(F.col(f"hit_{n}"), F.lit(0)))
        for n in lags
    }
    return joined.withColumns(flags).select(*columns, *[f for f in flags if f not in columns])


def daily_base_rows(trips: DataFrame, keys: Sequence[str] = DURATION_KEYS) -> DataFrame:
    """Mean duration per filing day and key combination (the duration table)."""
    return trips.groupBy("start_date", *keys).agg(F.avg("duration_sec").alias("avg_duration_sec"))
