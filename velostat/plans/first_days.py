"""Retention runs that read only the riders first seen on the days they need."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.dates import calendar_day
from velostat.operators.projection import user_activity
from velostat.plans.common import FIRST_LOADED_DAY, as_date, filed_on, filed_through, trips_of
from velostat.plans.registry import read_registry_table
from velostat.plans.retention import DAY_1_RUN_SQL, DAY_3_RUN_SQL, DAY_7_RUN_SQL, store_retention_run
from velostat.schemas import PREVIOUS_STAGE, RETENTION_LAGS, RETENTION_STATE, column_names
from velostat.session import new_work_dir
from velostat.sources.first_days import FirstDayRegistry
from velostat.sources.stores import RetentionStore
from velostat.sources.tables import read_table


def run_from_first_days(store: RetentionStore, run_date: dt.date, trips: DataFrame, registry: FirstDayRegistry,
                        lags: Sequence[int] = RETENTION_LAGS) -> dict[int, int]:
    """The retention runs of one date; returns the rows written for each lag.

    ``registry`` must already include the run date's trips.  A rider counts for
    lag N if first seen N days before a trip, so only those days are read.
    """
    starts = filed_on(trips, run_date).select(calendar_day("start_timestamp").alias("day")).where("day IS NOT NULL").distinct()
    trip_days = [r["day"] for r in starts.collect()]  # the run date, and a few more where trips were filed late
    return {lag: store_retention_run(store, run_date, lag, trips,
                                     registry.seen_first_on(day - dt.timedelta(days=lag) for day in trip_days)) for lag in lags}


# Entry point over a folder of stored tables --------------------------------

def retention_from_first_days(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Move the registry into partitions by first-seen day, update it up to ``run_date`` and return that date's new stages."""
    day, root = as_date(run_date or FIRST_LOADED_DAY), new_work_dir(spark, "first-days")
    trips, state = trips_of(spark, tables_dir), read_table(spark, tables_dir, "retention_state")
    registry, store = FirstDayRegistry(spark, f"{root}/registry"), RetentionStore(spark, f"{root}/retention")
    registry.merge(read_registry_table(spark, tables_dir))
    registry.merge(user_activity(filed_through(trips, day)))
    cohorts = {lag: day - dt.timedelta(days=lag) for lag in RETENTION_LAGS}
    prior = [(F.col("stage") == PREVIOUS_STAGE[lag]) & (F.col("start_date") == F.lit(cohort)) for lag, cohort in cohorts.items()]
    store.import_state(state.where(functools.reduce(lambda one, other: one | other, prior)))
    run_from_first_days(store, day, trips, registry)
    stages = [store.read_stage(lag, cohort).withColumn("stage", F.lit(lag)) for lag, cohort in cohorts.items()]
    return functools.reduce(DataFrame.unionByName, stages).select(*column_names(RETENTION_STATE))


# The same result stated as SQL (DuckDB), over views named like the stored tables -------------

STAGES_OF_FIRST_RUN_SQL = f"""
SELECT start_date, stage, user_id, subscriber_type, start_station_id, zip_code, end_station_id,
       avg_duration_sec, day_1_retention, day_3_retention, day_7_retention
FROM (SELECT 1 AS stage, * FROM ({DAY_1_RUN_SQL})
      UNION ALL SELECT 3, * FROM ({DAY_3_RUN_SQL})
      UNION ALL SELECT 7, * FROM ({DAY_7_RUN_SQL}))
"""
