"""Stored daily totals of trip durations, from which the mean of any range of days follows without reading trips."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.plans.common import FIRST_LOADED_DAY, LAST_LOADED_DAY, filed_on, trips_of
from velostat.schemas import TRIPS
from velostat.session import new_work_dir
from velostat.sources.stores import DayStore

ROUTE_KEYS = ("start_station_id", "end_station_id")


def totals_store(spark: SparkSession, root: str, keys: Sequence[str] = ROUTE_KEYS) -> DayStore:
    """Per filing day and key combination the trips, those with a duration, and the sum of these."""
    fields = [TRIPS[c] for c in ("start_date", *keys)] + [
        T.StructField("trips", T.LongType()), T.StructField("timed_trips", T.LongType()), T.StructField("duration_sum", T.DoubleType())]
    return DayStore(spark, root, T.StructType(fields), dedupe=False)


def daily_totals(trips: DataFrame, keys: Sequence[str] = ROUTE_KEYS) -> DataFrame:
    """The rows to store for the filing days in ``trips``."""
    return trips.groupBy("start_date", *keys).agg(
        F.count("*").alias("trips"), F.count("duration_sec").alias("timed_trips"), F.sum("duration_sec").alias("duration_sum"))


def store_day_totals(store: DayStore, trips: DataFrame, day: dt.date, keys: Sequence[str] = ROUTE_KEYS) -> int:
    """Replace one filing day's totals; a day without trips is cleared.  Returns the rows written."""
    return store.write_day(daily_totals(filed_on(trips, day), keys), day)


def _means(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every trip weighs the same, whatever its day; without durations the mean is null."""
    summed = totals.groupBy(*by).agg(F.sum("trips").alias("trips"), F.sum("timed_trips").alias("timed"), F.sum("duration_sum").alias("sum"))
    return summed.select(*by, "trips", F.when(F.col("timed") > 0, F.col("sum") / F.col("timed")).alias("avg_duration_sec"))


def mean_duration_between(store: DayStore, first: dt.date, last: dt.date, keys: Sequence[str] = ROUTE_KEYS) -> DataFrame:
    """Trips and mean duration per key combination over the filing days from ``first`` to ``last``."""
    return _means(store.read().where(F.col("start_date").between(F.lit(first), F.lit(last))), keys)


def trailing_means(store: DayStore, first: dt.date, last: dt.date, n_days: int = 7, keys: Sequence[str] = ROUTE_KEYS) -> DataFrame:
    """Trips and mean duration over the ``n_days`` filing days up to each day from ``first`` to ``last``."""
    totals = store.read().where(F.col("start_date").between(F.lit(first - dt.timedelta(days=n_days - 1)), F.lit(last)))
    counts_for = F.explode(F.sequence("start_date", F.date_add("start_date", n_days - 1)))
    spread = totals.withColumn("as_of_date", counts_for).where(F.col("as_of_date").between(F.lit(first), F.lit(last)))
    return _means(spread, ["as_of_date", *keys])


# Entry point over a folder of stored tables --------------------------------

def route_duration_trend(spark: SparkSession, tables_dir: str, n_days: int = 7) -> DataFrame:
    """Store every loaded day's totals per route, and return each route's trailing mean from the first whole range on."""
    store = totals_store(spark, f"{new_work_dir(spark, 'totals')}/routes")
    store.write_days(daily_totals(trips_of(spark, tables_dir)))
    return trailing_means(store, FIRST_LOADED_DAY + dt.timedelta(days=n_days - 1), LAST_LOADED_DAY, n_days)


# The same result stated as SQL (DuckDB), over a view named like the stored table -------------

ROUTE_DURATION_TREND_SQL = """
SELECT CAST(d.day AS DATE) AS as_of_date, start_station_id, end_station_id, count(*) AS trips, avg(duration_sec) AS avg_duration_sec
FROM trips t JOIN (SELECT unnest(generate_series(DATE '2026-04-07', DATE '2026-05-31', INTERVAL 1 DAY)) AS day) d
  ON t.start_date BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY ALL
"""
