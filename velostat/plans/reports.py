"""Reports over the registry and trips: first-seen cohorts and their retention
rates, registry corrections and growth."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.functions.dates import calendar_day
from velostat.operators.retention import first_seen_from_days, rider_days
from velostat.plans.common import FIRST_LOADED_DAY, LAST_LOADED_DAY, as_date, trips_of
from velostat.plans.registry import read_registry_table
from velostat.schemas import RETENTION_LAGS


def first_seen_days(registry: DataFrame, trips: DataFrame) -> DataFrame:
    """(user_id, first_day) for known riders with a non-null first-seen time."""
    seen = first_seen_from_days(registry, rider_days(trips))
    return seen.where(F.col("first_timestamp").isNotNull()).select(
        "user_id", calendar_day("first_timestamp").alias("first_day")
    )


def same_day_returns(trips: DataFrame, seen_days: DataFrame, lags: Sequence[int]) -> DataFrame:
    """(user_id, cohort_date, lag): trips filed on their own date, ``lag`` days after first seen."""
    days = rider_days(trips).where(F.col("start_date") == F.col("trip_day"))
    aged = days.join(seen_days, "user_id").withColumn("lag", F.datediff("trip_day", "first_day"))
    return aged.where(F.col("lag").isin(list(lags))).select(
        "user_id", F.col("first_day").alias("cohort_date"), F.col("lag").cast("int")
    ).distinct()


def _rate_columns(counts: DataFrame, end: dt.date, lags: Sequence[int]) -> DataFrame:
    cols = {}
    for n in lags:
        due = F.date_add("cohort_date", n) <= F.lit(end)
        cols[f"day_{n}_users"] = F.when(due, F.col(f"day_{n}_users")).cast("bigint")
    counts = counts.withColumns(cols)
    rates = {f"day_{n}_rate": (F.col(f"day_{n}_users") / F.col("new_users")).cast("double") for n in lags}
    return counts.withColumns(rates).select(
        "cohort_date", F.col("new_users").cast("bigint"),
        *[f"day_{n}_users" for n in lags], *[f"day_{n}_rate" for n in lags],
    )


def retention_rates(trips: DataFrame, registry: DataFrame, start: dt.date, end: dt.date,
                    lags: Sequence[int] = RETENTION_LAGS) -> DataFrame:
    """Per cohort day in [start, end]: new riders and the share riding again at each lag."""
    seen = first_seen_days(registry, trips)
    cohort = seen.where(F.col("first_day").between(F.lit(start), F.lit(end)))
    returns = same_day_returns(trips, cohort, lags)
    per_user = returns.groupBy("user_id").agg(
        *[F.max(F.when(F.col("lag") == n, 1).otherwise(0)).alias(f"hit_{n}") for n in lags]
    )
    counts = (
        cohort.join(per_user, "user_id", "left")
        .groupBy(F.col("first_day").alias("cohort_date"))
        .agg(F.count(F.lit(1)).alias("new_users"),
             *[F.sum(F.coalesce(F.col(f"hit_{n}"), F.lit(0))).alias(f"day_{n}_users") for n in lags])
    )
    return _rate_columns(counts, end, lags)


def registry_corrections(registry: DataFrame, trips: DataFrame) -> DataFrame:
    """Registered riders whose first-seen time moves earlier given all trips."""
    registered = registry.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("first_timestamp").alias("registry_first_timestamp")
    )
    corrected = rider_days(trips).groupBy("user_id").agg(
        F.min("first_timestamp").alias("corrected_first_timestamp")
    )
    joined = registered.join(corrected, "user_id")
    return joined.where(
        F.col("corrected_first_timestamp").isNotNull()
        & (F.col("registry_first_timestamp").isNull()
           | (F.col("corrected_first_timestamp") < F.col("registry_first_timestamp")))
    ).select("user_id", "registry_first_timestamp", "corrected_first_timestamp")


def registry_growth(registry: DataFrame, trips: DataFrame) -> DataFrame:
    """Replay of the daily registry update per filing day, in one plan.

    Per rider, a window over one row per filing day gives the registry value
    before and after each run; counts per run date are then accumulated over the
    (calendar-bounded) list of run dates.
    """
    registered = registry.groupBy("user_id").agg(
        F.min("first_timestamp").alias("registered"), F.lit(True).alias("in_registry")
    )
    daily = trips.groupBy("user_id", "start_date").agg(F.min("start_timestamp").alias("day_first"))
    joined = daily.join(registered, daily["user_id"].eqNullSafe(registered["user_id"]), "left").select(
        daily["user_id"], "start_date", "day_first", "registered",
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
    )
    per_user = Window.partitionBy("user_id").orderBy("start_date")
    earlier = per_user.rowsBetween(Window.unboundedPreceding, -1)
    timeline = joined.withColumns({
        "before": F.least("registered", F.min("day_first").over(earlier)),
        "seen_before": F.col("in_registry") | (F.row_number().over(per_user) > 1),
    }).withColumn("after", F.least("before", "day_first"))
    moved = F.col("seen_before") & (
        (F.col("before").isNull() & F.col("after").isNotNull()) | (F.col("after") < F.col("before"))
    )
    per_run = timeline.groupBy(F.col("start_date").alias("run_date")).agg(
        F.sum(F.when(~F.col("seen_before"), 1).otherwise(0)).cast("bigint").alias("new_users"),
        F.sum(F.when(moved, 1).otherwise(0)).cast("bigint").alias("moved_earlier"),
    )
    base_users = registered.count()
    runs = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_run.select(
        "run_date",
        (F.lit(base_users) + F.sum("new_users").over(runs)).cast("bigint").alias("users"),
        "new_users",
        "moved_earlier",
    )


# Entry points over a folder of stored tables -------------------------------

def _range(start, end) -> tuple[dt.date, dt.date]:
    return as_date(start or FIRST_LOADED_DAY), as_date(end or LAST_LOADED_DAY)


def new_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders first seen per calendar day, from the registry and all trips."""
    seen = first_seen_days(read_registry_table(spark, tables_dir), trips_of(spark, tables_dir))
    return seen.groupBy("first_day").agg(F.count(F.lit(1)).alias("new_users")).select(
        F.col("first_day").alias("first_date"), "new_users"
    )


def retention_rate_by_cohort(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Share of each loaded day's new riders who ride again 1, 3 and 7 days later."""
    trips = trips_of(spark, tables_dir)
    lo, hi = _range(start, end)
    return retention_rates(trips, read_registry_table(spark, tables_dir), lo, hi)


def approx_retention_rate_by_cohort(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Per-cohort rider counts and retention rates for dashboards.

    Riders are already reduced to one row each, so counting them exactly costs
    less than sketching them; the allowed error isn't used.
    """
    return retention_rate_by_cohort(spark, tables_dir, start, end)


def registry_late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered riders whose first-seen time moves earlier with all loaded trips."""
    return registry_corrections(read_registry_table(spark, tables_dir), trips_of(spark, tables_dir))


def registry_growth_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry size, new riders and riders moved earlier after each daily run."""
    return registry_growth(read_registry_table(spark, tables_dir), trips_of(spark, tables_dir))


# The same results stated as SQL (DuckDB), over views named like the stored tables ------------

_SEEN_DAYS = """
seen AS (
  SELECT user_id, CAST(min(ts) AS DATE) AS first_day
  FROM (SELECT user_id, first_timestamp AS ts FROM registry
        UNION ALL SELECT user_id, start_timestamp FROM trips)
  WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(ts) IS NOT NULL
)"""

NEW_USERS_PER_FIRST_DAY_SQL = f"""
WITH {_SEEN_DAYS}
SELECT first_day AS first_date, count(*) AS new_users FROM seen GROUP BY first_day
"""

COHORT_RETENTION_RATES_SQL = f"""
WITH {_SEEN_DAYS},
bounds AS (SELECT min(start_date) AS lo, max(start_date) AS hi FROM trips),
cohort AS (SELECT user_id, first_day FROM seen, bounds WHERE first_day BETWEEN lo AND hi),
per_user AS (
  SELECT c.user_id, c.first_day,
    max(CASE WHEN t.start_date - c.first_day = 1 THEN 1 ELSE 0 END) AS h1,
    max(CASE WHEN t.start_date - c.first_day = 3 THEN 1 ELSE 0 END) AS h3,
    max(CASE WHEN t.start_date - c.first_day = 7 THEN 1 ELSE 0 END) AS h7
  FROM cohort c LEFT JOIN trips t
    ON t.user_id = c.user_id AND CAST(t.start_timestamp AS DATE) = t.start_date
  GROUP BY c.user_id, c.first_day
),
counts AS (
  SELECT first_day AS cohort_date, count(*) AS new_users,
    CASE WHEN first_day + 1 <= (SELECT hi FROM bounds) THEN sum(h1) END AS day_1_users,
    CASE WHEN first_day + 3 <= (SELECT hi FROM bounds) THEN sum(h3) END AS day_3_users,
    CASE WHEN first_day + 7 <= (SELECT hi FROM bounds) THEN sum(h7) END AS day_7_users
  FROM per_user GROUP BY first_day
)
SELECT cohort_date, new_users, day_1_users, day_3_users, day_7_users,
       day_1_users / new_users AS day_1_rate, day_3_users / new_users AS day_3_rate,
       day_7_users / new_users AS day_7_rate
FROM counts
"""

REGISTRY_CORRECTIONS_SQL = """
WITH reg AS (SELECT user_id, min(first_timestamp) AS registry_first_timestamp
             FROM registry WHERE user_id IS NOT NULL GROUP BY user_id),
cor AS (SELECT user_id, min(start_timestamp) AS corrected_first_timestamp
        FROM trips WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT reg.user_id, registry_first_timestamp, corrected_first_timestamp
FROM reg JOIN cor ON reg.user_id = cor.user_id
WHERE corrected_first_timestamp IS NOT NULL
  AND (registry_first_timestamp IS NULL OR corrected_first_timestamp < registry_first_timestamp)
"""

REGISTRY_GROWTH_SQL = """
WITH runs AS (SELECT DISTINCT start_date AS run_date FROM trips),
ordered AS (SELECT run_date, lag(run_date, 1, DATE '0001-01-01') OVER (ORDER BY run_date) AS prev FROM runs),
activity AS (SELECT user_id, first_timestamp AS ts, DATE '0001-01-01' AS filed FROM registry
             UNION ALL SELECT user_id, start_timestamp, start_date FROM trips),
state AS (
  SELECT r.run_date, a.user_id, min(a.ts) AS f
  FROM (SELECT run_date FROM runs UNION ALL SELECT DATE '0001-01-01') r
  JOIN activity a ON a.filed <= r.run_date
  GROUP BY r.run_date, a.user_id
)
SELECT o.run_date, count(*) AS users,
  count(*) FILTER (WHERE b.run_date IS NULL) AS new_users,
  count(*) FILTER (WHERE b.run_date IS NOT NULL
                   AND ((b.f IS NULL AND a.f IS NOT NULL) OR a.f < b.f)) AS moved_earlier
FROM ordered o JOIN state a ON a.run_date = o.run_date
LEFT JOIN state b ON b.run_date = o.prev AND b.user_id IS NOT DISTINCT FROM a.user_id
GROUP BY o.run_date
"""
