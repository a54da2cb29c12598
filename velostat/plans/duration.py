"""Mean trip duration jobs and the retention seed they produce.

The daily job groups one filing day's trips by the configured keys, replaces
that day's duration partition, and seeds the day's retention rows (all flags
pending) from what was written, so the aggregate is computed once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.operators.aggregation import mean_duration
from velostat.operators.projection import seed_retention_flags
from velostat.operators.retention import daily_base_rows
from velostat.plans.common import filed_on, trips_of
from velostat.schemas import DURATION_KEYS, SEED_STAGE
from velostat.session import new_work_dir
from velostat.sources.stores import DayStore, RetentionStore, duration_store


def daily_duration(trips: DataFrame, keys: Sequence[str] = DURATION_KEYS) -> DataFrame:
    """Mean duration per filing day and key combination."""
    return daily_base_rows(trips, keys)


def run_duration_day(trips: DataFrame, day: dt.date, durations: DayStore,
                     retention: RetentionStore | None = None,
                     keys: Sequence[str] = DURATION_KEYS) -> int:
    """Daily duration job for one run date; returns the rows written.

    The day's partition is replaced as a whole, so a rerun of a day that now
    has no trips clears it.  The seed is built from the written partition.
    """
    rows = daily_duration(filed_on(trips, day), keys)
    written = durations.write_day(rows, day)
    if retention is not None:
        retention.write_stage(seed_retention_flags(durations.read_days([day])), SEED_STAGE, day)
    return written


def run_duration_days(trips: DataFrame, durations: DayStore, retention: RetentionStore | None = None,
                      days: Iterable[dt.date] | None = None, keys: Sequence[str] = DURATION_KEYS) -> DataFrame:
    """Duration (and seed) for every filing day in ``trips`` in one job; returns the stored durations.

    Days listed in ``days`` under which no trip is filed are cleared as well.
    """
    present = durations.write_days(daily_duration(trips, keys))
    empty = set(days or ()) - present
    durations.clear_days(empty)
    if retention is not None:
        written = durations.read_days(sorted(present))
        retention.write_stages(seed_retention_flags(written).withColumn("stage", F.lit(SEED_STAGE)), dedupe=False)
        for day in empty:
            retention.write_stage(seed_retention_flags(written.limit(0)), SEED_STAGE, day)
    return durations.read()


# Entry points over a folder of stored tables -------------------------------

def avg_duration_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration over all trips by user, subscriber type, route and zip code."""
    return mean_duration(trips_of(spark, tables_dir), DURATION_KEYS)


def avg_duration_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One global mean: the grouping list is explicitly empty."""
    return mean_duration(trips_of(spark, tables_dir), [])


def avg_duration_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration per directed route (start station to end station)."""
    return mean_duration(trips_of(spark, tables_dir), ["start_station_id", "end_station_id"])


def avg_duration_by_subscriber_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration per filing day and subscriber type as sent."""
    return mean_duration(trips_of(spark, tables_dir), ["start_date", "subscriber_type"])


def seed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's duration rows with the three flags pending."""
    return seed_retention_flags(daily_duration(trips_of(spark, tables_dir)))


def daily_duration_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the duration job for every loaded day: writes durations and seeds,
    returns the durations as stored."""
    work = new_work_dir(spark, "duration")
    durations = duration_store(spark, f"{work}/duration")
    retention = RetentionStore(spark, f"{work}/retention")
    return run_duration_days(trips_of(spark, tables_dir), durations, retention)


def duration_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every day's durations into day partitions and read them back."""
    durations = duration_store(spark, f"{new_work_dir(spark, 'duration')}/duration")
    return run_duration_days(trips_of(spark, tables_dir), durations)


def seed_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every day's retention seed into its own store and read it back."""
    retention = RetentionStore(spark, f"{new_work_dir(spark, 'seed')}/retention")
    seed = seed_retention_flags(daily_duration(trips_of(spark, tables_dir)))
    retention.write_stages(seed.withColumn("stage", F.lit(SEED_STAGE)))
    return retention.read_all().where(F.col("stage") == SEED_STAGE).drop("stage")


# The same results stated as SQL (DuckDB), over views named like the stored tables ------------

MEAN_DURATION_BY_KEYS_SQL = """
SELECT user_id, subscriber_type, start_station_id, zip_code, end_station_id,
       avg(duration_sec) AS avg_duration_sec
FROM trips
GROUP BY user_id, subscriber_type, start_station_id, zip_code, end_station_id
"""

MEAN_DURATION_OVERALL_SQL = "SELECT avg(duration_sec) AS avg_duration_sec FROM trips"

MEAN_DURATION_BY_ROUTE_SQL = """
SELECT start_station_id, end_station_id, avg(duration_sec) AS avg_duration_sec
FROM trips GROUP BY start_station_id, end_station_id
"""

MEAN_DURATION_BY_DAY_AND_SUBSCRIBER_TYPE_SQL = """
SELECT start_date, subscriber_type, avg(duration_sec) AS avg_duration_sec
FROM trips GROUP BY start_date, subscriber_type
"""

DAILY_MEAN_DURATION_SQL = """
SELECT start_date, user_id, subscriber_type, start_station_id, zip_code, end_station_id,
       avg(duration_sec) AS avg_duration_sec
FROM trips
GROUP BY start_date, user_id, subscriber_type, start_station_id, zip_code, end_station_id
"""

DAILY_SEED_ROWS_SQL = f"""
SELECT *, -1 AS day_1_retention, -1 AS day_3_retention, -1 AS day_7_retention
FROM ({DAILY_MEAN_DURATION_SQL})
"""
