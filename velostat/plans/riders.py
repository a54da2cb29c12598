"""Reports on riders: who is active, who comes back week by week, where lasting
riders start, and which accounts are shared."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.operators.retention import first_seen_from_days, rider_days
from velostat.plans.common import FIRST_LOADED_DAY, LAST_LOADED_DAY, trips_of
from velostat.plans.registry import read_registry_table
from velostat.plans.reports import same_day_returns


def active_riders(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Per filing day the riders with a trip, split into new and returning ones."""
    days = trips.select("start_date", "user_id").distinct()
    first = F.min("start_date").over(Window.partitionBy("user_id"))  # a row per rider and day
    known = registry.select("user_id").distinct().withColumn("known", F.lit(True))
    facts = days.withColumn("first", first).join(known, "user_id", "left")
    rider = F.col("user_id").isNotNull()
    new = rider & F.col("known").isNull() & (F.col("start_date") == F.col("first"))
    return (facts.groupBy("start_date")
            .agg(F.count_if(rider).alias("active_riders"), F.count_if(new).alias("new_riders"))
            .withColumn("returning_riders", F.col("active_riders") - F.col("new_riders")))


def weekly_retention(trips: DataFrame, registry: DataFrame, weeks: Sequence[dt.date]) -> DataFrame:
    """Per week in which riders were first seen, the share riding in each of ``weeks`` (their Mondays)."""
    days = rider_days(trips)
    week = lambda day: F.trunc(day, "week")
    seen = first_seen_from_days(registry, days).where("first_timestamp IS NOT NULL").select(
        "user_id", week("first_timestamp").alias("cohort_week"))
    later = F.explode(F.array(*[F.lit(w) for w in weeks]))
    matrix = (seen.groupBy("cohort_week").agg(F.count("*").alias("users"))
              .select("cohort_week", later.alias("activity_week"), "users").where("activity_week >= cohort_week"))
    active = (days.select("user_id", week("trip_day").alias("activity_week")).where(F.col("activity_week").isin(list(weeks))).distinct()
              .join(seen, "user_id").groupBy("cohort_week", "activity_week").agg(F.count("*").alias("active_users")))
    return (matrix.join(active, ["cohort_week", "activity_week"], "left")
            .select("cohort_week", "activity_week", "users", F.coalesce("active_users", F.lit(0)).alias("active_users"))
            .withColumn("active_rate", F.col("active_users") / F.col("users")))


def first_station_retention(trips: DataFrame, registry: DataFrame, first: dt.date, last: dt.date, lag: int = 7) -> DataFrame:
    """Of the riders first seen from ``first`` to ``last``, by the start station of their
    first trip, how many ride again ``lag`` days later.

    The station is null when no trip starts at the first-seen time.  Of several
    such trips the one with the lowest id counts.
    """
    started = trips.where("user_id IS NOT NULL AND start_timestamp IS NOT NULL")
    opening = started.groupBy("user_id").agg(F.min(F.struct(
        "start_timestamp", "trip_id", F.col("start_station_id").isNull().alias("unknown"), "start_station_id")).alias("trip"))
    registered = registry.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min("first_timestamp").alias("registered"))
    seen = opening.join(registered, "user_id", "full").withColumn("seen", F.least("registered", "trip.start_timestamp"))
    new = seen.where(F.to_date("seen").between(F.lit(first), F.lit(last))).select(
        "user_id", F.to_date("seen").alias("first_day"),
        F.when(F.col("trip.start_timestamp") == F.col("seen"), F.col("trip.start_station_id")).alias("start_station_id"))
    back = same_day_returns(trips, new.select("user_id", "first_day"), [lag]).select("user_id", F.lit(True).alias("back"))
    return (new.join(back, "user_id", "left").groupBy("start_station_id")
            .agg(F.count("*").alias("new_users"), F.count("back").alias(f"day_{lag}_users"))
            .withColumn(f"day_{lag}_rate", F.col(f"day_{lag}_users") / F.col("new_users")))


def overlapping_rides(trips: DataFrame) -> DataFrame:
    """Accounts with two rides or more under way at once, with the most at one moment and the first such moment.

    Rides under way are counted day by day, each day starting from the sum of
    the days before, so a busy account's rides are spread over many tasks.
    """
    rides = (trips.where("user_id IS NOT NULL AND end_timestamp > start_timestamp").groupBy("user_id", "trip_id")
             .agg(F.min("start_timestamp").alias("start"), F.max("end_timestamp").alias("end")))
    changes = rides.select("user_id", F.inline(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"))
    ))).withColumn("day", F.to_date("moment"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (changes.groupBy("user_id", "day").agg(F.sum("change").alias("net"), F.count_if(F.col("change") > 0).alias("started"))
               .withColumn("carried", F.coalesce(F.sum("net").over(earlier), F.lit(0))))
    # A ride that ends makes room before another starts at the same moment.
    so_far = Window.partitionBy("user_id", "day").orderBy("moment", "change").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (changes.withColumn("open", F.sum("change").over(so_far)).join(carried, ["user_id", "day"])
             .groupBy("user_id").agg(F.min(F.struct((-F.col("open") - F.col("carried")).alias("less"), "moment")).alias("peak")))
    return (peaks.where("peak.less <= -2").join(carried.groupBy("user_id").agg(F.sum("started").alias("rides")), "user_id")
            .select("user_id", "rides", (-F.col("peak.less")).alias("peak_rides"), F.col("peak.moment").alias("peak_timestamp")))


# Entry points over a folder of stored tables -------------------------------

def daily_active_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning riders of every loaded day."""
    return active_riders(trips_of(spark, tables_dir), read_registry_table(spark, tables_dir))


def weekly_retention_matrix(spark: SparkSession, tables_dir: str, first: dt.date = FIRST_LOADED_DAY,
                            last: dt.date = LAST_LOADED_DAY) -> DataFrame:
    """Weekly retention over the full weeks between two days."""
    monday = first + dt.timedelta(days=-first.weekday() % 7)
    weeks = [monday + dt.timedelta(weeks=i) for i in range(((last - monday).days + 1) // 7)]
    return weekly_retention(trips_of(spark, tables_dir), read_registry_table(spark, tables_dir), weeks)


def station_retention(spark: SparkSession, tables_dir: str, first: dt.date = FIRST_LOADED_DAY,
                      last: dt.date = LAST_LOADED_DAY) -> DataFrame:
    """Day-7 retention by first station of riders whose day 7 is loaded."""
    return first_station_retention(trips_of(spark, tables_dir), read_registry_table(spark, tables_dir), first,
                                   last - dt.timedelta(days=7))


def shared_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with several bikes out at once."""
    return overlapping_rides(trips_of(spark, tables_dir))


# The same results stated as SQL (DuckDB), over views named like the stored tables ------------

_FIRST_SEEN = """
SELECT user_id, min(t) AS seen FROM (SELECT user_id, first_timestamp AS t FROM registry UNION ALL SELECT user_id, start_timestamp FROM trips)
WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(t) IS NOT NULL
"""

DAILY_ACTIVE_RIDERS_SQL = """
SELECT d.start_date, count(DISTINCT t.user_id) AS active_riders,
       count(DISTINCT t.user_id) FILTER (WHERE f.first_day = d.start_date AND r.user_id IS NULL) AS new_riders,
       count(DISTINCT t.user_id) FILTER (WHERE f.first_day < d.start_date OR r.user_id IS NOT NULL) AS returning_riders
FROM (SELECT DISTINCT start_date FROM trips) d JOIN trips t USING (start_date)
LEFT JOIN (SELECT user_id, min(start_date) AS first_day FROM trips GROUP BY user_id) f ON f.user_id = t.user_id
LEFT JOIN (SELECT DISTINCT user_id FROM registry) r ON r.user_id = t.user_id
GROUP BY d.start_date
"""

WEEKLY_RETENTION_SQL = f"""
WITH seen AS (SELECT user_id, CAST(date_trunc('week', seen) AS DATE) AS cohort_week FROM ({_FIRST_SEEN})),
weeks AS (SELECT DATE '2026-04-06' + CAST(7 * i AS INTEGER) AS activity_week FROM generate_series(0, 7) AS g(i)),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_timestamp) AS DATE) AS activity_week FROM trips)
SELECT s.cohort_week, CAST(w.activity_week AS DATE) AS activity_week, count(*) AS users, count(a.user_id) AS active_users,
       count(a.user_id) / count(*) AS active_rate
FROM seen s JOIN weeks w ON w.activity_week >= s.cohort_week
LEFT JOIN active a ON a.user_id = s.user_id AND a.activity_week = w.activity_week
GROUP BY s.cohort_week, w.activity_week
"""

STATION_RETENTION_SQL = f"""
WITH new AS (SELECT user_id, seen, CAST(seen AS DATE) AS day FROM ({_FIRST_SEEN})
             WHERE CAST(seen AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-05-24'),
placed AS (SELECT n.user_id, n.day,
                  (SELECT t.start_station_id FROM trips t WHERE t.user_id = n.user_id AND t.start_timestamp = n.seen
                   ORDER BY t.trip_id, t.start_station_id NULLS LAST LIMIT 1) AS start_station_id,
                  EXISTS (SELECT 1 FROM trips t WHERE t.user_id = n.user_id AND t.start_date = n.day + 7
                          AND CAST(t.start_timestamp AS DATE) = n.day + 7) AS back
           FROM new n)
SELECT start_station_id, count(*) AS new_users, count(*) FILTER (WHERE back) AS day_7_users,
       count(*) FILTER (WHERE back) / count(*) AS day_7_rate
FROM placed GROUP BY start_station_id
"""

SHARED_ACCOUNTS_SQL = """
WITH rides AS (SELECT user_id, trip_id, min(start_timestamp) AS s, max(end_timestamp) AS e FROM trips
               WHERE user_id IS NOT NULL AND end_timestamp > start_timestamp GROUP BY user_id, trip_id),
changes AS (SELECT user_id, s AS t, 1 AS c FROM rides UNION ALL SELECT user_id, e, -1 FROM rides),
counted AS (SELECT user_id, t, sum(c) OVER (PARTITION BY user_id ORDER BY t, c ROWS UNBOUNDED PRECEDING) AS n FROM changes),
peaks AS (SELECT user_id, max(n) AS peak FROM counted GROUP BY user_id HAVING max(n) >= 2)
SELECT p.user_id, (SELECT count(*) FROM rides r WHERE r.user_id = p.user_id) AS rides, CAST(p.peak AS BIGINT) AS peak_rides,
       (SELECT min(t) FROM counted c WHERE c.user_id = p.user_id AND c.n = p.peak) AS peak_timestamp
FROM peaks p
"""
