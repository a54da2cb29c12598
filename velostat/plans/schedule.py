"""The daily schedule: one run date at a time, or resumed in bulk.

A run date D performs, in order: the registry update for D, the duration and
seed of D, then the day-1, day-3 and day-7 retention runs that fill cohort
days D-1, D-3 and D-7.  Each stage reads the stored stage before it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.operators.retention import first_seen_by_filing_day, retention_hits, returning_users, rider_days
from velostat.plans.common import FIRST_LOADED_DAY, LAST_LOADED_DAY, as_date, filed_on, trips_of
from velostat.plans.duration import run_duration_day
from velostat.plans.ingest import ingest_lines
from velostat.plans.registry import merge_registry, read_registry_table, update_registry
from velostat.plans.retention import RETENTION_COLUMNS, store_retention_run
from velostat.schemas import (
    DURATION_KEYS,
    PREVIOUS_STAGE,
    QUARANTINE,
    RETENTION_LAGS,
    RETENTION_STATE,
    TRIP_RECORD,
    column_names,
    flag_column,
)
from velostat.session import new_work_dir
from velostat.sources import storage
from velostat.sources.stores import DayStore, JsonRetentionStore, RegistryStore, RetentionStore, duration_store, trip_store
from velostat.sources.tables import read_table, table_path
from velostat.sources.trip_lines import read_trip_line_files

log = logging.getLogger("velostat")

RUN_REPORT = T.StructType([
    T.StructField("output", T.StringType(), True),
    T.StructField("partition_date", T.DateType(), True),
    T.StructField("rows", T.LongType(), True),
])


def validate_run(run_date, lags: Sequence[int]) -> dt.date:
    """Check the run date and lags before anything is written."""
    day = as_date(run_date)
    for lag in lags:
        flag_column(lag)
    return day


def registry_for_run(store: RegistryStore, trips: DataFrame, day: dt.date) -> tuple[DataFrame, int]:
    """Merge a run date's trips into the registry; returns the registry as of that date and its number of rows.

    A rerun sees the snapshot that the date's first run left, so trips that
    later runs took in don't restate its flags.
    """
    earlier = store.version_of_run(day)
    if earlier is None:
        rows = store.replace(merge_registry(store.read(), trips), day)
        return store.read(), rows
    if earlier != store.current_version():
        update_registry(store, trips)
    current = merge_registry(store.read_version(earlier), trips)
    return current, current.count()


def run_daily(run_date, trips: DataFrame, registry: RegistryStore, durations: DayStore,
              retention: RetentionStore, lags: Sequence[int] = RETENTION_LAGS,
              keys: Sequence[str] = DURATION_KEYS) -> list[tuple]:
    """Run every step of one run date and report (output, partition_date, rows), as counted while writing.

    Steps stop at the first failure; outputs already written stay valid, and a
    rerun of the same date rewrites the same partitions with the same rows, also
    after later dates have run.
    """
    day = validate_run(run_date, lags)
    report = []
    current, rows = registry_for_run(registry, filed_on(trips, day), day)
    report.append(("registry", None, rows))
    written = run_duration_day(trips, day, durations, retention, keys)
    report.append(("duration", day, written))
    report.append(("retention_seed", day, written))
    riders = filed_on(trips, day).select("user_id").distinct()
    seen = current.join(riders, "user_id", "left_semi").persist()  # the registry is read once for all lags
    for lag in lags:
        rows = store_retention_run(retention, day, lag, trips, seen)
        report.append((f"retention_{lag}", day - dt.timedelta(days=lag), rows))
    seen.unpersist()
    return report


class Schedule:
    """Stores of one deployment, grouped by ``keys``, and the log of completed run dates.

    With ``file_format`` "json" registry, durations and retention are JSON Lines.
    A date can be run again for ``rerun_days`` after it; registry snapshots older than that are deleted.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = DURATION_KEYS, file_format: str = "parquet",
                 rerun_days: int = 30):
        self.spark = spark
        self.rerun_days = dt.timedelta(days=rerun_days)
        self.keys = keys
        self.root = root.rstrip("/")
        self.registry = RegistryStore(spark, f"{self.root}/registry", file_format)
        self.durations = duration_store(spark, f"{self.root}/duration", keys, file_format)
        retention = JsonRetentionStore if file_format == "json" else RetentionStore
        self.retention = retention(spark, f"{self.root}/retention", keys)
        self.trips = trip_store(spark, f"{self.root}/trips", TRIP_RECORD)
        self.quarantine = DayStore(spark, f"{self.root}/quarantine", QUARANTINE, dedupe=False)
        self.runs = f"{self.root}/runs"

    def _marker(self, day: dt.date) -> str:
        return f"{self.runs}/run_date={day.isoformat()}"

    def completed(self, day: dt.date) -> bool:
        return storage.exists(self.spark, f"{self._marker(day)}/_DONE")

    def run(self, run_date, trips: DataFrame, lags: Sequence[int] = RETENTION_LAGS) -> DataFrame:
        day = validate_run(run_date, lags)
        if self.completed(day) and self.registry.version_of_run(day) is None:
            raise ValueError(f"{day} can't be run again: the registry snapshot that it left has expired")
        report = run_daily(day, trips, self.registry, self.durations, self.retention, lags, self.keys)
        frame = self.spark.createDataFrame(report, RUN_REPORT)
        frame.write.mode("overwrite").parquet(self._marker(day))
        storage.mark(self.spark, f"{self._marker(day)}/_DONE")
        self.registry.expire(reruns_from=day - self.rerun_days)
        return frame

    def run_from_files(self, run_date, raw_root: str, lags: Sequence[int] = RETENTION_LAGS) -> DataFrame:
        """Run one date from its own day folder of raw JSON Lines files; no folder counts as a day without trips."""
        day = validate_run(run_date, lags)
        self.trips.clear_days([day])
        self.quarantine.clear_days([day])
        ingest_lines(read_trip_line_files(self.spark, raw_root, [day]), self.trips, self.quarantine)
        return self.run(day, self.trips.read_days([day]), lags)

    def run_range(self, first, last, trips: DataFrame) -> list[dt.date]:
        """Run every date in order, resuming at the first date not completed."""
        first, last = as_date(first), as_date(last)
        done = []
        day = first
        while day <= last:
            if not self.completed(day):
                self.run(day, trips)
                done.append(day)
            day += dt.timedelta(days=1)
        return done


def pending_runs(state: DataFrame, state_as_of: dt.date, lags: Sequence[int] = RETENTION_LAGS) -> DataFrame:
    """Retention runs due by ``state_as_of`` that left no stage behind."""
    stored = state.select("stage", "start_date").distinct()
    cohorts = stored.where(F.col("stage") == 0).select("start_date")
    due = cohorts.withColumn("lag", F.explode(F.array(*[F.lit(n) for n in lags]))).where(
        F.date_add("start_date", F.col("lag")) <= F.lit(state_as_of)
    )
    missing = due.join(stored.withColumnRenamed("stage", "lag"), ["start_date", "lag"], "left_anti")
    return missing.select(
        F.col("start_date").alias("cohort_date"), F.col("lag").cast("int"),
        F.date_add("start_date", F.col("lag")).alias("run_date"),
    )


def latest_stages(state: DataFrame) -> DataFrame:
    """The distinct rows of the highest stage of every cohort day that has a seed."""
    tops = state.groupBy("start_date").agg(
        F.max("stage").alias("top"), F.max(F.when(F.col("stage") == 0, 1)).alias("seeded")
    ).where(F.col("seeded") == 1)
    return state.join(F.broadcast(tops), "start_date").where(F.col("stage") == F.col("top")).select(
        *column_names(RETENTION_STATE)
    ).distinct()


def resume(store: RetentionStore, trips: DataFrame, registry: DataFrame, state_as_of: dt.date,
           until: dt.date, lags: Sequence[int] = RETENTION_LAGS) -> DataFrame:
    """Fill every stage still due for the stored cohort days in one plan.

    For each cohort day with a seed, the highest stored stage s is extended by
    every lag N > s whose run date is at most ``until``; each new stage is
    written as its own partition and stored stages are never rewritten.  A
    cohort whose chain broke before ``state_as_of`` is left as it is, with a
    warning.  Returns each cohort day's latest stage afterwards.
    """
    state = store.read_all()
    info = state.groupBy("start_date").agg(
        F.max("stage").alias("top"), F.max(F.when(F.col("stage") == 0, 1)).alias("seeded")
    ).where(F.col("seeded") == 1)
    broken = F.lit(False)
    for n in lags:
        broken = broken | ((F.col("top") < n) & (F.date_add("start_date", n) <= F.lit(state_as_of)))
    info = info.withColumn("broken", broken).drop("seeded")
    broken_days = [r["start_date"] for r in info.where("broken").select("start_date").collect()]
    for day in broken_days:
        log.warning("retention chain of cohort day %s is broken; leaving it unfilled", day)

    latest = state.join(F.broadcast(info), "start_date").where(F.col("stage") == F.col("top"))
    latest = latest.where(~F.col("broken") & (F.col("top") < max(lags))).select(*RETENTION_COLUMNS, "top", "broken").distinct()
    # Later trips than the last due run can't return a rider of these cohort days; earlier ones may set first-seen times.
    last_due = info.where(~F.col("broken") & (F.col("top") < max(lags))).agg(F.date_add(F.max("start_date"), max(lags))).first()[0]
    days = rider_days(trips.where(F.col("start_date") <= F.lit(min(until, last_due or until))))
    hits = retention_hits(returning_users(days, first_seen_by_filing_day(registry, days), lags), lags)
    joined = latest.join(hits.withColumnRenamed("cohort_date", "start_date"), ["user_id", "start_date"], "left")
    new_parts = []
    flags = {}
    for n in lags:
        due = (~F.col("broken")) & (F.col("top") < n) & (F.date_add("start_date", n) <= F.lit(until))
        flags[n] = F.when(due, F.coalesce(F.col(f"hit_{n}"), F.lit(0))).otherwise(F.col(flag_column(n))).cast("int")
        part = joined.where(due).withColumns({flag_column(m): flags[m] for m in flags}).withColumn("stage", F.lit(n))
        new_parts.append(part.select(*column_names(RETENTION_STATE)))
    stages = new_parts[0]
    for part in new_parts[1:]:
        stages = stages.unionByName(part)
    store.write_stages(stages)
    return latest_stages(store.read_all())


# Entry points over a folder of stored tables -------------------------------

def daily_run_report(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Run one date (default: the first loaded day) on the stored registry and the stages that it builds on."""
    trips = trips_of(spark, tables_dir)
    day = validate_run(run_date or FIRST_LOADED_DAY, RETENTION_LAGS)
    schedule = Schedule(spark, new_work_dir(spark, "schedule"))
    schedule.registry.take_over(table_path(tables_dir, "registry"))
    # The run fills one cohort day per lag; the seed of its own day is new.
    state, built_on = read_table(spark, tables_dir, "retention_state"), F.lit(False)
    for lag in RETENTION_LAGS:
        built_on |= (F.col("stage") == PREVIOUS_STAGE[lag]) & (F.col("start_date") == F.lit(day - dt.timedelta(days=lag)))
    schedule.retention.import_state(state.where(built_on))
    return schedule.run(day, trips)


def _state_as_of(state: DataFrame) -> dt.date | None:
    return state.where(F.col("stage") == 0).agg(F.max("start_date")).first()[0]


def retention_pending_runs(spark: SparkSession, tables_dir: str, state_as_of=None) -> DataFrame:
    """Runs due before the stored state was taken that left no stage."""
    state = read_table(spark, tables_dir, "retention_state")
    as_of = as_date(state_as_of) if state_as_of else _state_as_of(state)
    return pending_runs(state, as_of)


def retention_resume(spark: SparkSession, tables_dir: str, until=None, state_as_of=None) -> DataFrame:
    """Resume the stored schedule through ``until`` (default: the last loaded day)."""
    trips = trips_of(spark, tables_dir)
    state = read_table(spark, tables_dir, "retention_state")
    as_of = as_date(state_as_of) if state_as_of else _state_as_of(state)
    end = as_date(until or LAST_LOADED_DAY)
    store = RetentionStore(spark, f"{new_work_dir(spark, 'resume')}/retention")
    store.import_state(state)
    return resume(store, trips, read_registry_table(spark, tables_dir), as_of, end)


# The same results stated as SQL (DuckDB), over views named like the stored tables ------------

PENDING_RUNS_SQL = """
WITH as_of AS (SELECT max(start_date) AS d FROM retention_state WHERE stage = 0),
cohorts AS (SELECT DISTINCT start_date FROM retention_state WHERE stage = 0),
lags AS (SELECT unnest([1, 3, 7]) AS lag)
SELECT c.start_date AS cohort_date, l.lag, c.start_date + l.lag AS run_date
FROM cohorts c, lags l
WHERE c.start_date + l.lag <= (SELECT d FROM as_of)
  AND NOT EXISTS (SELECT 1 FROM retention_state s WHERE s.stage = l.lag AND s.start_date = c.start_date)
"""

RESUMED_LATEST_STAGES_SQL = """
WITH as_of AS (SELECT max(start_date) AS d FROM retention_state WHERE stage = 0),
until AS (SELECT max(start_date) AS d FROM trips),
info AS (
  SELECT start_date, max(stage) AS top FROM retention_state GROUP BY start_date
  HAVING max(CASE WHEN stage = 0 THEN 1 ELSE 0 END) = 1
),
chains AS (
  SELECT start_date, top,
    (top < 1 AND start_date + 1 <= (SELECT d FROM as_of)) OR (top < 3 AND start_date + 3 <= (SELECT d FROM as_of))
    OR (top < 7 AND start_date + 7 <= (SELECT d FROM as_of)) AS broken
  FROM info
),
latest AS (
  SELECT DISTINCT s.start_date, s.user_id, s.subscriber_type, s.start_station_id, s.zip_code, s.end_station_id,
         s.avg_duration_sec, s.day_1_retention, s.day_3_retention, s.day_7_retention, c.top, c.broken
  FROM retention_state s JOIN chains c ON s.start_date = c.start_date AND s.stage = c.top
),
returns AS (
  SELECT DISTINCT t.user_id,
         t.start_date - CAST(CAST(t.start_timestamp AS DATE) - CAST(f.first_timestamp AS DATE) AS INTEGER) AS cohort_date,
         CAST(CAST(t.start_timestamp AS DATE) - CAST(f.first_timestamp AS DATE) AS INTEGER) AS lag
  FROM trips t
  JOIN (SELECT d.user_id, d.start_date,
               (SELECT min(x) FROM (SELECT r.first_timestamp AS x FROM registry r WHERE r.user_id = d.user_id
                                     UNION ALL
                                     SELECT t2.start_timestamp FROM trips t2
                                     WHERE t2.user_id = d.user_id AND t2.start_date <= d.start_date)) AS first_timestamp
        FROM (SELECT DISTINCT user_id, start_date FROM trips WHERE user_id IS NOT NULL) d) f
    ON t.user_id = f.user_id AND t.start_date = f.start_date
  WHERE CAST(t.start_timestamp AS DATE) - CAST(f.first_timestamp AS DATE) IN (1, 3, 7)
),
due AS (
  SELECT l.*,
    NOT broken AND top < 1 AND start_date + 1 <= (SELECT d FROM until) AS due1,
    NOT broken AND top < 3 AND start_date + 3 <= (SELECT d FROM until) AS due3,
    NOT broken AND top < 7 AND start_date + 7 <= (SELECT d FROM until) AS due7
  FROM latest l
)
SELECT start_date,
  CASE WHEN due7 THEN 7 WHEN due3 THEN 3 WHEN due1 THEN 1 ELSE top END AS stage,
  user_id, subscriber_type, start_station_id, zip_code, end_station_id, avg_duration_sec,
  CASE WHEN due1 THEN (CASE WHEN EXISTS (SELECT 1 FROM returns r WHERE r.user_id = d.user_id
       AND r.cohort_date = d.start_date AND r.lag = 1) THEN 1 ELSE 0 END) ELSE day_1_retention END AS day_1_retention,
  CASE WHEN due3 THEN (CASE WHEN EXISTS (SELECT 1 FROM returns r WHERE r.user_id = d.user_id
       AND r.cohort_date = d.start_date AND r.lag = 3) THEN 1 ELSE 0 END) ELSE day_3_retention END AS day_3_retention,
  CASE WHEN due7 THEN (CASE WHEN EXISTS (SELECT 1 FROM returns r WHERE r.user_id = d.user_id
       AND r.cohort_date = d.start_date AND r.lag = 7) THEN 1 ELSE 0 END) ELSE day_7_retention END AS day_7_retention
FROM due d
"""
