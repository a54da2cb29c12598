"""How long riders stay: return rates for every lag, lifetimes, and the weekly flow of riders.

Each rider's days (or weeks) with a trip are kept as the bits of a few numbers.
One grouped aggregate builds them, together with the first and last time seen,
so a rider with very many trips costs each task one row and nothing is joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.dates import calendar_day
from velostat.plans.common import FIRST_LOADED_DAY, LAST_LOADED_DAY, trips_of
from velostat.plans.registry import read_registry_table
from velostat.schemas import RETENTION_LAGS

WORD_BITS = 63


def rider_bits(trips: DataFrame, registry: DataFrame, place: Column, n_places: int) -> DataFrame:
    """Per rider the first and last time seen, and ``bits``: those at ``place`` of any trip are set.

    ``place`` is a number from 0 to below ``n_places``, null for trips that don't
    count.  Riders without any time are left out.
    """
    rides = trips.select("user_id", F.col("start_timestamp").alias("seen"), place.cast("int").alias("place"))
    known = registry.select("user_id", F.col("first_timestamp").alias("seen"), F.lit(None).cast("int").alias("place"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % WORD_BITS)
    word = F.floor(F.col("place") / WORD_BITS)
    words = [F.coalesce(F.bit_or(F.when(word == n, bit)), F.lit(0)) for n in range(n_places // WORD_BITS + 1)]
    return (rides.unionByName(known).where(F.col("user_id").isNotNull() & F.col("seen").isNotNull()).groupBy("user_id")
            .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"), F.array(*words).alias("bits")))


def bit_at(place: Column) -> Column:
    """1 where the bit at ``place`` is set, else 0."""
    word = F.get("bits", F.floor(place / WORD_BITS).cast("int"))
    return F.call_function("shiftright", word, (place % WORD_BITS).cast("int")).bitwiseAND(F.lit(1).cast("long"))


def _as_rows(totals: DataFrame, keys: Sequence, key: str) -> DataFrame:
    """One row per key from the single row of totals, whose columns are structs named after the keys' places."""
    entries = F.array(*[F.struct(F.lit(k).alias(key), F.col(f"at_{i}").alias("totals")) for i, k in enumerate(keys)])
    return totals.select(F.explode(entries).alias("entry")).select(f"entry.{key}", "entry.totals.*")


def retention_curve(trips: DataFrame, registry: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For each lag the riders first seen from ``first`` on, and how many ride again exactly that many days later.

    A ride counts on the day of its start if it was filed under that day.  Riders
    count for a lag if the day it leads to is at most ``last``.
    """
    n_days = (last - first).days + 1
    day = calendar_day("start_timestamp")
    on_time = (F.col("start_date") == day) & day.between(F.lit(first), F.lit(last))
    riders = rider_bits(trips, registry, F.when(on_time, F.datediff(day, F.lit(first))), n_days)
    new = riders.withColumn("day", F.datediff(calendar_day("first_seen"), F.lit(first))).where(F.col("day").between(0, n_days - 1))
    lags = range(1, n_days)
    totals = new.agg(*[F.struct(
        F.count_if(F.col("day") + n < n_days).alias("new_users"),
        F.sum(F.when(F.col("day") + n < n_days, bit_at(F.col("day") + n))).alias("returning_users")).alias(f"at_{i}")
        for i, n in enumerate(lags)])
    return _as_rows(totals, lags, "lag").where("new_users > 0").withColumn("return_rate", F.col("returning_users") / F.col("new_users"))


def rider_lifetimes(trips: DataFrame, registry: DataFrame, first: dt.date, last: dt.date,
                    lags: Sequence[int] = RETENTION_LAGS) -> DataFrame:
    """Per day on which riders were first seen, the mean days to their last trip, and how many stayed for each lag or longer."""
    riders = rider_bits(trips, registry, F.lit(None), 0)
    days = F.datediff(calendar_day("last_seen"), calendar_day("first_seen"))
    lived = riders.select(calendar_day("first_seen").alias("cohort_date"), days.alias("days")).where(
        F.col("cohort_date").between(F.lit(first), F.lit(last)))
    stayed = {f"day_{n}_plus_users": F.when(F.date_add("cohort_date", n) <= F.lit(last), F.col(f"day_{n}_plus_users")) for n in lags}
    return lived.groupBy("cohort_date").agg(
        F.count("*").alias("new_users"), F.avg("days").alias("avg_lifetime_days"),
        *[F.count_if(F.col("days") >= n).alias(f"day_{n}_plus_users") for n in lags]).withColumns(stayed)


def weekly_flow(trips: DataFrame, registry: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per week the active riders, split into new, kept and revived ones, and those lost since the week before.

    Weeks run from Monday to Sunday.  Those are returned that lie within ``first``
    and ``last`` together with the week before.
    """
    monday = first + dt.timedelta(days=-first.weekday() % 7)
    n_weeks = ((last - monday).days + 1) // 7
    week_of = lambda day: F.floor(F.datediff(day, F.lit(monday)) / 7)
    week = week_of(calendar_day("start_timestamp"))
    riders = rider_bits(trips, registry, F.when(week.between(0, n_weeks - 1), week), n_weeks).withColumn(
        "first_week", week_of(calendar_day("first_seen")))
    weeks, totals = range(1, n_weeks), []
    for i, n in enumerate(weeks):
        now, before, new = bit_at(F.lit(n)) == 1, bit_at(F.lit(n - 1)) == 1, F.col("first_week") == n
        totals.append(F.struct(
            F.count_if(now).alias("active_riders"), F.count_if(now & new).alias("new_riders"), F.count_if(now & before).alias("kept_riders"),
            F.count_if(now & ~before & ~new).alias("revived_riders"), F.count_if(~now & before).alias("lost_riders")).alias(f"at_{i}"))
    return _as_rows(riders.agg(*totals), [monday + dt.timedelta(weeks=n) for n in weeks], "week")


# Entry points over a folder of stored tables -------------------------------

def return_rates_by_lag(spark: SparkSession, tables_dir: str, first: dt.date = FIRST_LOADED_DAY, last: dt.date = LAST_LOADED_DAY) -> DataFrame:
    """Where retention levels off: the return rate of new riders for every lag that the loaded days allow."""
    return retention_curve(trips_of(spark, tables_dir), read_registry_table(spark, tables_dir), first, last)


def lifetimes_by_cohort(spark: SparkSession, tables_dir: str, first: dt.date = FIRST_LOADED_DAY, last: dt.date = LAST_LOADED_DAY) -> DataFrame:
    """How long the riders of each cohort day keep riding, next to the exact-day flags."""
    return rider_lifetimes(trips_of(spark, tables_dir), read_registry_table(spark, tables_dir), first, last)


def weekly_rider_flow(spark: SparkSession, tables_dir: str, first: dt.date = FIRST_LOADED_DAY, last: dt.date = LAST_LOADED_DAY) -> DataFrame:
    """Why the number of active riders changes from week to week."""
    return weekly_flow(trips_of(spark, tables_dir), read_registry_table(spark, tables_dir), first, last)


# The same results stated as SQL (DuckDB), over views named like the stored tables ------------

_SEEN = """
seen AS (
  SELECT user_id, CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day
  FROM (SELECT user_id, first_timestamp AS ts FROM registry UNION ALL SELECT user_id, start_timestamp FROM trips)
  WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id
)"""

RETURN_RATES_BY_LAG_SQL = f"""
WITH {_SEEN},
rode AS (SELECT DISTINCT user_id, start_date FROM trips WHERE start_date = CAST(start_timestamp AS DATE)),
due AS (
  SELECT l.lag, s.user_id, r.user_id IS NOT NULL AS returned
  FROM seen s JOIN (SELECT CAST(unnest(range(1, 61)) AS INTEGER) AS lag) l ON s.first_day + l.lag <= DATE '2026-05-31'
  LEFT JOIN rode r ON r.user_id = s.user_id AND r.start_date = s.first_day + l.lag
  WHERE s.first_day >= DATE '2026-04-01'
)
SELECT lag, count(*) AS new_users, count(*) FILTER (WHERE returned) AS returning_users,
       count(*) FILTER (WHERE returned) / count(*) AS return_rate
FROM due GROUP BY lag
"""

LIFETIMES_BY_COHORT_SQL = f"""
WITH {_SEEN}
SELECT first_day AS cohort_date, count(*) AS new_users, avg(last_day - first_day) AS avg_lifetime_days,
       CASE WHEN first_day + 1 <= DATE '2026-05-31' THEN count(*) FILTER (WHERE last_day - first_day >= 1) END AS day_1_plus_users,
       CASE WHEN first_day + 3 <= DATE '2026-05-31' THEN count(*) FILTER (WHERE last_day - first_day >= 3) END AS day_3_plus_users,
       CASE WHEN first_day + 7 <= DATE '2026-05-31' THEN count(*) FILTER (WHERE last_day - first_day >= 7) END AS day_7_plus_users
FROM seen WHERE first_day BETWEEN DATE '2026-04-01' AND DATE '2026-05-31' GROUP BY first_day
"""

WEEKLY_RIDER_FLOW_SQL = f"""
WITH {_SEEN},
weeks AS (SELECT CAST(unnest(generate_series(DATE '2026-04-13', DATE '2026-05-25', INTERVAL 7 DAY)) AS DATE) AS week),
rode AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_timestamp) AS DATE) AS week
         FROM trips WHERE user_id IS NOT NULL AND start_timestamp IS NOT NULL),
states AS (
  SELECT w.week, s.user_id, date_trunc('week', s.first_day) = w.week AS new,
         EXISTS (SELECT 1 FROM rode r WHERE r.user_id = s.user_id AND r.week = w.week) AS now,
         EXISTS (SELECT 1 FROM rode r WHERE r.user_id = s.user_id AND r.week = w.week - 7) AS before
  FROM weeks w, seen s
)
SELECT week, count(*) FILTER (WHERE now) AS active_riders, count(*) FILTER (WHERE now AND new) AS new_riders,
       count(*) FILTER (WHERE now AND before) AS kept_riders, count(*) FILTER (WHERE now AND NOT before AND NOT new) AS revived_riders,
       count(*) FILTER (WHERE before AND NOT now) AS lost_riders
FROM states GROUP BY week
"""
