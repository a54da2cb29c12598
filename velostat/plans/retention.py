"""Retention jobs.

A daily run for run date D and lag N fills ``day_N_retention`` of cohort day
C = D - N from the stage before it (seed -> 1 -> 3 -> 7).  For a whole history
the same flags come from one plan: trips are reduced to rider days, aged
against first-seen, assigned to the cohort day they update, and joined to the
duration rows once (see :func:`retention_chain`).
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.dates import calendar_day, cohort_day, user_age_days
from velostat.operators.joins import attach_first_seen, attach_returning_users
from velostat.operators.retention import (
    apply_retention_flags,
    daily_base_rows,
    first_seen_by_filing_day,
    first_seen_from_days,
    retention_hits,
    returning_users,
    rider_days,
)
from velostat.plans.common import (
    FIRST_LOADED_DAY,
    LAST_LOADED_DAY,
    as_date,
    filed_on,
    filed_through,
    trips_of,
)
from velostat.plans.registry import merge_registry, read_registry_table, updated_registry
from velostat.schemas import (
    DURATION_KEYS,
    FLAG_COLUMNS,
    PENDING,
    PREVIOUS_STAGE,
    RETENTION,
    RETENTION_LAGS,
    SEED_STAGE,
    TRIP_COLUMNS,
    column_names,
    flag_column,
)
from velostat.session import new_work_dir
from velostat.sources.stores import DayStore, JsonRetentionStore, RegistryStore, RetentionStore
from velostat.sources.tables import read_table

log = logging.getLogger("velostat")

RETENTION_COLUMNS = column_names(RETENTION)


def with_pending_flags(rows: DataFrame) -> DataFrame:
    """Add any missing flag as pending, with the flags last and in order."""
    missing = {f: F.lit(PENDING).cast("int") for f in FLAG_COLUMNS if f not in rows.columns}
    return rows.withColumns(missing).select(*[c for c in rows.columns if c not in FLAG_COLUMNS], *FLAG_COLUMNS)


def retention_chain(trips: DataFrame, registry: DataFrame, as_of: dt.date | None = None,
                    lags: Sequence[int] = RETENTION_LAGS, keys: Sequence[str] = DURATION_KEYS) -> DataFrame:
    """Recompute retention for every loaded cohort day with first-seen from all data."""
    base = daily_base_rows(trips, keys)
    days = rider_days(trips)
    hits = retention_hits(returning_users(days, first_seen_from_days(registry, days), lags), lags)
    return with_pending_flags(apply_retention_flags(base, hits, lags, as_of))


def store_retention_days(store: DayStore, rows: DataFrame) -> DataFrame:
    """Replace the stored table by ``rows``; days that have none are cleared."""
    present = store.write_days(rows)
    store.clear_days(set(store.days()) - present)
    return store.read()


def retention_as_scheduled(trips: DataFrame, registry: DataFrame, as_of: dt.date | None = None,
                           lags: Sequence[int] = RETENTION_LAGS, keys: Sequence[str] = DURATION_KEYS,
                           base: DataFrame | None = None) -> DataFrame:
    """Retention as the day-by-day schedule leaves it, computed in one plan.

    The run on D sees first-seen times from the registry and the trips filed on
    or before D only; a late, earlier trip does not restate flags already set.
    ``base`` gives the duration rows of the cohort days wanted, where they are stored.
    """
    base = daily_base_rows(trips, keys) if base is None else base
    days = rider_days(trips)
    hits = retention_hits(returning_users(days, first_seen_by_filing_day(registry, days), lags), lags)
    return with_pending_flags(apply_retention_flags(base, hits, lags, as_of))


def retention_restatement(trips: DataFrame, registry: DataFrame, as_of: dt.date | None = None,
                          lags: Sequence[int] = RETENTION_LAGS) -> DataFrame:
    """Flags that differ between the daily schedule and a full recomputation."""
    base = daily_base_rows(trips)
    days = rider_days(trips)
    recomputed = retention_hits(returning_users(days, first_seen_from_days(registry, days), lags), lags)
    scheduled = retention_hits(returning_users(days, first_seen_by_filing_day(registry, days), lags), lags)
    both = apply_retention_flags(base, recomputed, lags, as_of)
    both = both.withColumnsRenamed({flag_column(n): f"recomputed_{n}" for n in lags})
    both = apply_retention_flags(both, scheduled, lags, as_of)
    flags = F.explode(F.array(*[
        F.struct(F.lit(n).alias("lag"), F.col(flag_column(n)).alias("daily_flag"), F.col(f"recomputed_{n}").alias("recomputed_flag"))
        for n in lags
    ]))
    return both.select("start_date", *DURATION_KEYS, flags.alias("flag")).select(
        "start_date", *DURATION_KEYS, "flag.*").where(F.col("daily_flag") != F.col("recomputed_flag"))


def flag_run(prior: DataFrame, trips_on_run_date: DataFrame, registry: DataFrame, lag: int) -> DataFrame:
    """One retention run: set ``day_<lag>_retention`` on the prior stage's rows.

    ``registry`` must already include the run date's trips.  Rows keep every
    other value; a rider's rows share one flag; NULL riders get 0.
    """
    days = rider_days(trips_on_run_date)
    returners = returning_users(days, registry, [lag])
    flag = flag_column(lag)
    joined = attach_returning_users(prior, returners, lag)
    return joined.withColumn(flag, F.when(F.col("user_age_days").isNotNull(), 1).otherwise(0).cast("int")).select(
        *prior.columns
    )


def store_retention_run(store: RetentionStore, run_date: dt.date, lag: int, trips: DataFrame, registry: DataFrame) -> int:
    """Daily retention job: read the prior stage of D - lag, flag it, store stage ``lag``; returns the rows written.

    An absent prior stage gives a warning and an empty stage, which replaces
    whatever an earlier run stored.
    """
    flag_column(lag)
    cohort = run_date - dt.timedelta(days=lag)
    prior = store.read_stage(PREVIOUS_STAGE[lag], cohort)  # distinct rows, which the join can't multiply
    return store.write_stage(flag_run(prior, filed_on(trips, run_date), registry, lag), lag, cohort)


def run_retention(store: RetentionStore, run_date: dt.date, lag: int, trips: DataFrame, registry: DataFrame) -> DataFrame:
    """The same job; returns the stage as stored."""
    store_retention_run(store, run_date, lag, trips, registry)
    return store.read_stage(lag, run_date - dt.timedelta(days=lag))


# Entry points over a folder of stored tables -------------------------------

def _run_date(run_date) -> dt.date:
    return as_date(run_date or FIRST_LOADED_DAY)


def _as_of(as_of) -> dt.date:
    return as_date(as_of or LAST_LOADED_DAY)


def stored_stage(spark: SparkSession, tables_dir: str, stage: int, day: dt.date) -> DataFrame:
    """Distinct rows of one stored stage of one cohort day, without the stage column."""
    state = read_table(spark, tables_dir, "retention_state")
    rows = state.where((F.col("stage") == stage) & (F.col("start_date") == F.lit(day)))
    return rows.select(*RETENTION_COLUMNS).distinct()


def retention_stage_scan(spark: SparkSession, tables_dir: str, run_date=None, lag: int = 7) -> DataFrame:
    """The stored stage a day-``lag`` run builds on (default: day 7 of the first loaded day)."""
    day = _run_date(run_date)
    rows = stored_stage(spark, tables_dir, PREVIOUS_STAGE[lag], day - dt.timedelta(days=lag))
    if rows.isEmpty():
        log.warning("stage %s of %s is not stored", PREVIOUS_STAGE[lag], day - dt.timedelta(days=lag))
    return rows


def _retention_run(spark: SparkSession, tables_dir: str, run_date, lag: int) -> DataFrame:
    trips = trips_of(spark, tables_dir)
    day = _run_date(run_date)
    cohort = day - dt.timedelta(days=lag)
    store = RetentionStore(spark, f"{new_work_dir(spark, 'retention')}/retention")
    prior = read_table(spark, tables_dir, "retention_state").where(
        (F.col("stage") == PREVIOUS_STAGE[lag]) & (F.col("start_date") == F.lit(cohort))
    )
    store.import_state(prior)
    registry = updated_registry(spark, tables_dir, filed_through(trips, day))
    return run_retention(store, day, lag, trips, registry)


def retention_day_1_run(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Day-1 run: flag day_1_retention of cohort day run_date - 1 from its seed."""
    return _retention_run(spark, tables_dir, run_date, 1)


def retention_day_3_run(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Day-3 run: flag day_3_retention of cohort day run_date - 3 from its stage 1."""
    return _retention_run(spark, tables_dir, run_date, 3)


def retention_day_7_run(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Day-7 run: flag day_7_retention of cohort day run_date - 7 from its stage 3."""
    return _retention_run(spark, tables_dir, run_date, 7)


def returning_users_joined(spark: SparkSession, tables_dir: str, run_date=None, lag: int = 1) -> DataFrame:
    """Seed rows of cohort day run_date - lag with the age of riders who returned."""
    trips = trips_of(spark, tables_dir)
    day = _run_date(run_date)
    prior = stored_stage(spark, tables_dir, PREVIOUS_STAGE[lag], day - dt.timedelta(days=lag))
    registry = merge_registry(read_registry_table(spark, tables_dir), filed_through(trips, day))
    returners = returning_users(rider_days(filed_on(trips, day)), registry, [lag])
    return attach_returning_users(prior, returners, lag).select(*RETENTION_COLUMNS, "user_age_days")


def retention_stage_sink(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Store the three runs of a run date beside the stored stages; return the state."""
    trips = trips_of(spark, tables_dir)
    day = _run_date(run_date)
    store = RetentionStore(spark, f"{new_work_dir(spark, 'retention')}/retention")
    store.import_state(read_table(spark, tables_dir, "retention_state"))
    registry = updated_registry(spark, tables_dir, filed_through(trips, day))
    for lag in RETENTION_LAGS:
        run_retention(store, day, lag, trips, registry)
    return store.read_all()


def retention_chain_run(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Recompute all cohort days as of the last loaded day and store them by day."""
    trips = trips_of(spark, tables_dir)
    rows = retention_chain(trips, read_registry_table(spark, tables_dir), _as_of(as_of))
    return store_retention_days(DayStore(spark, f"{new_work_dir(spark, 'retention')}/retention_chain", RETENTION), rows)


def stages_of_chain(rows: DataFrame, as_of: dt.date, lags: Sequence[int] = RETENTION_LAGS) -> DataFrame:
    """The stages that lead to finished retention rows: one for the seed and for every lag due by ``as_of``."""
    stage = F.explode(F.array(*[F.lit(n) for n in (SEED_STAGE, *lags)]))
    flags = {flag_column(n): F.when(F.col("stage") >= n, F.col(flag_column(n))).otherwise(PENDING) for n in lags}
    return rows.withColumn("stage", stage).where(F.date_add("start_date", F.col("stage")) <= F.lit(as_of)).withColumns(flags)


def store_chain(store: RetentionStore, rows: DataFrame, as_of: dt.date, lags: Sequence[int] = RETENTION_LAGS) -> None:
    """Store the stages of :func:`stages_of_chain`."""
    def stage_rows(stage: int, finished: DataFrame) -> DataFrame:
        later = {flag_column(n): F.lit(PENDING) for n in lags if n > stage}
        return finished.where(F.date_add("start_date", stage) <= F.lit(as_of)).withColumns(later)

    store.write_stages_of(rows, {stage: functools.partial(stage_rows, stage) for stage in (SEED_STAGE, *lags)})


def retention_chain_as_json(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Store all stages of the recomputed retention, and the registry they use, as JSON Lines; return the stages as stored."""
    trips, day, work = trips_of(spark, tables_dir), _as_of(as_of), new_work_dir(spark, "retention-json")
    registry = RegistryStore(spark, f"{work}/registry", "json")
    registry.replace(merge_registry(read_registry_table(spark, tables_dir), trips))
    store = JsonRetentionStore(spark, f"{work}/retention", file_format="json.gz")
    store_chain(store, retention_chain(trips, registry.read(), day), day)
    return store.read_all()


def store_scheduled_stages(spark: SparkSession, tables_dir: str, as_of: dt.date) -> RetentionStore:
    """A store with every stage of every loaded cohort day, as the daily runs up to ``as_of`` leave them."""
    store = RetentionStore(spark, f"{new_work_dir(spark, 'retention')}/retention")
    rows = retention_as_scheduled(trips_of(spark, tables_dir), read_registry_table(spark, tables_dir), as_of)
    store_chain(store, rows, as_of)
    return store


def retention_chain_scheduled(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Store the stages of the daily schedule up to the last loaded day, and return each cohort day's highest as stored."""
    day = _as_of(as_of)
    state = store_scheduled_stages(spark, tables_dir, day).read_all()
    # Every stage that is due is there, so a day's highest one follows from the date.
    highest = F.greatest(*[F.when(F.date_add("start_date", n) <= F.lit(day), n) for n in (SEED_STAGE, *RETENTION_LAGS)])
    return state.where(F.col("stage") == highest).select(*RETENTION_COLUMNS)


def retention_restated(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Flags restated by a full recomputation compared with the daily schedule."""
    trips = trips_of(spark, tables_dir)
    return retention_restatement(trips, read_registry_table(spark, tables_dir), _as_of(as_of))


def day_1_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed rows of every day with only the day-1 flag set."""
    trips = trips_of(spark, tables_dir)
    return retention_chain(trips, read_registry_table(spark, tables_dir), None, lags=(1,))


def _first_seen_all(spark: SparkSession, tables_dir: str, trips: DataFrame) -> DataFrame:
    days = rider_days(trips)
    return first_seen_from_days(read_registry_table(spark, tables_dir), days), days


def returning_users_by_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cohort_date, user_id, lag) for every trip day 1, 3 or 7 days after first seen."""
    trips = trips_of(spark, tables_dir)
    seen, days = _first_seen_all(spark, tables_dir, trips)
    return returning_users(days, seen).select("cohort_date", "user_id", "lag")


def distinct_returning_users(spark: SparkSession, tables_dir: str, lag: int = 3) -> DataFrame:
    """Distinct (start_date, user_id) whose trips that day come exactly ``lag`` days after first seen."""
    trips = trips_of(spark, tables_dir)
    seen, days = _first_seen_all(spark, tables_dir, trips)
    aged = days.join(
        seen.select("user_id", calendar_day("first_timestamp").alias("first_day")), "user_id"
    ).where(F.datediff("trip_day", "first_day") == lag)
    return aged.select("start_date", "user_id", F.lit(lag).cast("int").alias("user_age_days")).distinct()


def _aged_trips(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    """Every trip with its rider's age in days against first-seen from all data."""
    trips = trips_of(spark, tables_dir)
    seen, _ = _first_seen_all(spark, tables_dir, trips)
    joined = trips.select(*columns).join(seen, "user_id", "left")
    return joined.withColumn("user_age_days", user_age_days("start_timestamp", "first_timestamp"))


def trip_user_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of each trip's rider in calendar days since first seen."""
    aged = _aged_trips(spark, tables_dir, ["trip_id", "start_date", "user_id", "start_timestamp"])
    return aged.select("trip_id", "start_date", "user_id", "user_age_days")


def trips_at_user_age(spark: SparkSession, tables_dir: str, lag: int = 3) -> DataFrame:
    """Trips whose rider is exactly ``lag`` days past first seen, repeats kept."""
    aged = _aged_trips(spark, tables_dir, ["start_date", "user_id", "start_timestamp"])
    return aged.where(F.col("user_age_days") == lag).select("start_date", "user_id", "user_age_days")


def trip_cohort_dates(spark: SparkSession, tables_dir: str, lags: Sequence[int] = RETENTION_LAGS) -> DataFrame:
    """Trips made 1, 3 or 7 days after first seen with the cohort day they update."""
    aged = _aged_trips(spark, tables_dir, ["trip_id", "user_id", "start_date", "start_timestamp"])
    return aged.where(F.col("user_age_days").isin(list(lags))).select(
        "trip_id", "user_id", "start_date", "user_age_days",
        cohort_day("start_date", "user_age_days").alias("cohort_date"),
    )


def trips_with_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its rider's registered first_timestamp."""
    trips = trips_of(spark, tables_dir).select("start_date", *TRIP_COLUMNS)
    return attach_first_seen(trips, read_registry_table(spark, tables_dir)).select(
        "start_date", *TRIP_COLUMNS, "first_timestamp"
    )


# The same results stated as SQL (DuckDB), over views named like the stored tables ------------

# First-seen per known rider from the registry and every trip.
_FIRST_SEEN = """
seen AS (
  SELECT user_id, min(ts) AS first_timestamp
  FROM (SELECT user_id, first_timestamp AS ts FROM registry
        UNION ALL SELECT user_id, start_timestamp FROM trips)
  WHERE user_id IS NOT NULL GROUP BY user_id
)"""

# Every trip's rider age against first-seen.
_AGED = f"""
WITH {_FIRST_SEEN},
aged AS (
  SELECT t.trip_id, t.start_date, t.user_id,
         CAST(CAST(t.start_timestamp AS DATE) - CAST(s.first_timestamp AS DATE) AS INTEGER) AS age
  FROM trips t LEFT JOIN seen s ON t.user_id = s.user_id
)"""

TRIP_AGES_SQL = f"{_AGED} SELECT trip_id, start_date, user_id, age AS user_age_days FROM aged"

TRIPS_AGED_THREE_DAYS_SQL = f"{_AGED} SELECT start_date, user_id, age AS user_age_days FROM aged WHERE age = 3"

TRIP_COHORT_DATES_SQL = f"""{_AGED}
SELECT trip_id, user_id, start_date, age AS user_age_days, start_date - age AS cohort_date
FROM aged WHERE user_id IS NOT NULL AND age IN (1, 3, 7)
"""

DISTINCT_USERS_AGED_THREE_DAYS_SQL = f"""{_AGED}
SELECT DISTINCT start_date, user_id, 3 AS user_age_days FROM aged WHERE user_id IS NOT NULL AND age = 3
"""

RETURNING_USERS_BY_LAG_SQL = f"""{_AGED}
SELECT DISTINCT start_date - age AS cohort_date, user_id, age AS lag
FROM aged WHERE user_id IS NOT NULL AND age IN (1, 3, 7)
"""

TRIPS_WITH_REGISTERED_FIRST_SEEN_SQL = """
SELECT t.start_date, t.user_id, t.subscriber_type, t.duration_sec, t.start_station_id, t.zip_code,
       t.end_station_id, t.start_timestamp, r.first_timestamp
FROM trips t
LEFT JOIN (SELECT user_id, min(first_timestamp) AS first_timestamp FROM registry
           WHERE user_id IS NOT NULL GROUP BY user_id) r ON t.user_id = r.user_id
"""

_BASE = """
base AS (
  SELECT start_date, user_id, subscriber_type, start_station_id, zip_code, end_station_id,
         avg(duration_sec) AS avg_duration_sec
  FROM trips GROUP BY ALL
)"""

# Returns against first-seen from all data.
_RECOMPUTED_RETURNS = """
returns AS (
  SELECT DISTINCT t.user_id,
         t.start_date - CAST(CAST(t.start_timestamp AS DATE) - CAST(s.first_timestamp AS DATE) AS INTEGER) AS cohort_date,
         CAST(CAST(t.start_timestamp AS DATE) - CAST(s.first_timestamp AS DATE) AS INTEGER) AS lag
  FROM trips t JOIN seen s ON t.user_id = s.user_id
  WHERE CAST(t.start_timestamp AS DATE) - CAST(s.first_timestamp AS DATE) IN (1, 3, 7)
)"""

# Returns against first-seen as the run on each filing day saw it.
_SCHEDULED_RETURNS = """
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
)"""


def _flag(lag: int, as_of: str | None) -> str:
    hit = (f"EXISTS (SELECT 1 FROM returns r WHERE r.user_id = b.user_id "
           f"AND r.cohort_date = b.start_date AND r.lag = {lag})")
    pending = f"WHEN b.start_date + {lag} > DATE '{as_of}' THEN -1 " if as_of else ""
    return f"CASE {pending}WHEN {hit} THEN 1 ELSE 0 END AS day_{lag}_retention"


_FLAGS_AS_OF = ", ".join(_flag(n, "2026-05-31") for n in (1, 3, 7))

RECOMPUTED_RETENTION_SQL = f"""
WITH {_FIRST_SEEN}, {_BASE}, {_RECOMPUTED_RETURNS}
SELECT b.*, {_FLAGS_AS_OF} FROM base b
"""

SCHEDULED_RETENTION_SQL = f"""
WITH {_BASE}, {_SCHEDULED_RETURNS}
SELECT b.*, {_FLAGS_AS_OF} FROM base b
"""

DAY_1_ONLY_RETENTION_SQL = f"""
WITH {_FIRST_SEEN}, {_BASE}, {_RECOMPUTED_RETURNS}
SELECT b.*, {_flag(1, None)}, -1 AS day_3_retention, -1 AS day_7_retention FROM base b
"""

RESTATED_FLAGS_SQL = f"""
WITH d AS ({SCHEDULED_RETENTION_SQL}), c AS ({RECOMPUTED_RETENTION_SQL}),
pairs AS (
  SELECT d.start_date, d.user_id, d.subscriber_type, d.start_station_id, d.zip_code, d.end_station_id,
         d.day_1_retention AS d1, d.day_3_retention AS d3, d.day_7_retention AS d7,
         c.day_1_retention AS c1, c.day_3_retention AS c3, c.day_7_retention AS c7
  FROM d JOIN c ON d.start_date = c.start_date
   AND d.user_id IS NOT DISTINCT FROM c.user_id AND d.subscriber_type IS NOT DISTINCT FROM c.subscriber_type
   AND d.start_station_id IS NOT DISTINCT FROM c.start_station_id AND d.zip_code IS NOT DISTINCT FROM c.zip_code
   AND d.end_station_id IS NOT DISTINCT FROM c.end_station_id
)
SELECT start_date, user_id, subscriber_type, start_station_id, zip_code, end_station_id, 1 AS lag,
       d1 AS daily_flag, c1 AS recomputed_flag FROM pairs WHERE d1 <> c1
UNION ALL
SELECT start_date, user_id, subscriber_type, start_station_id, zip_code, end_station_id, 3, d3, c3
FROM pairs WHERE d3 <> c3
UNION ALL
SELECT start_date, user_id, subscriber_type, start_station_id, zip_code, end_station_id, 7, d7, c7
FROM pairs WHERE d7 <> c7
"""

_STATE_COLUMNS = ("start_date, user_id, subscriber_type, start_station_id, zip_code, end_station_id, "
                  "avg_duration_sec, day_1_retention, day_3_retention, day_7_retention")


def _single_run_sql(lag: int, prior_stage: int) -> str:
    """A run on the first loaded day filling ``day_<lag>_retention`` of day - lag."""
    cols = _STATE_COLUMNS.replace(f"day_{lag}_retention",
                                  f"CASE WHEN r.user_id IS NOT NULL THEN 1 ELSE 0 END AS day_{lag}_retention")
    cols = ", ".join(c if c.startswith("CASE") else f"p.{c}" for c in cols.split(", "))
    return f"""
WITH run AS (SELECT min(start_date) AS d FROM trips),
prior AS (SELECT DISTINCT {_STATE_COLUMNS} FROM retention_state
          WHERE stage = {prior_stage} AND start_date = (SELECT d FROM run) - {lag}),
seen AS (SELECT user_id, min(ts) AS f
         FROM (SELECT user_id, first_timestamp AS ts FROM registry
               UNION ALL SELECT user_id, start_timestamp FROM trips WHERE start_date <= (SELECT d FROM run))
         WHERE user_id IS NOT NULL GROUP BY user_id),
returners AS (SELECT DISTINCT t.user_id FROM trips t JOIN seen s ON t.user_id = s.user_id
              WHERE t.start_date = (SELECT d FROM run)
                AND CAST(t.start_timestamp AS DATE) - CAST(s.f AS DATE) = {lag})
SELECT {cols} FROM prior p LEFT JOIN returners r ON p.user_id = r.user_id
"""


DAY_1_RUN_SQL = _single_run_sql(1, 0)
DAY_3_RUN_SQL = _single_run_sql(3, 1)
DAY_7_RUN_SQL = _single_run_sql(7, 3)

SEED_WITH_RETURNING_AGE_SQL = DAY_1_RUN_SQL.replace(
    "CASE WHEN r.user_id IS NOT NULL THEN 1 ELSE 0 END AS day_1_retention",
    "p.day_1_retention",
).replace(
    "p.day_7_retention FROM prior p",
    "p.day_7_retention, CASE WHEN r.user_id IS NOT NULL THEN 1 END AS user_age_days FROM prior p",
)

STORED_STAGE_FOR_DAY_7_RUN_SQL = f"""
SELECT DISTINCT {_STATE_COLUMNS} FROM retention_state
WHERE stage = 3 AND start_date = (SELECT min(start_date) FROM trips) - 7
"""

STATE_AFTER_FIRST_RUN_SQL = f"""
WITH run AS (SELECT min(start_date) AS d FROM trips),
new_parts AS (
  SELECT start_date, 1 AS stage, * EXCLUDE (start_date) FROM ({DAY_1_RUN_SQL})
  UNION ALL SELECT start_date, 3, * EXCLUDE (start_date) FROM ({DAY_3_RUN_SQL})
  UNION ALL SELECT start_date, 7, * EXCLUDE (start_date) FROM ({DAY_7_RUN_SQL})
)
SELECT start_date, stage, user_id, subscriber_type, start_station_id, zip_code, end_station_id,
       avg_duration_sec, day_1_retention, day_3_retention, day_7_retention
FROM retention_state s
WHERE NOT ((s.stage = 1 AND s.start_date = (SELECT d FROM run) - 1)
        OR (s.stage = 3 AND s.start_date = (SELECT d FROM run) - 3)
        OR (s.stage = 7 AND s.start_date = (SELECT d FROM run) - 7))
UNION ALL
SELECT DISTINCT start_date, stage, user_id, subscriber_type, start_station_id, zip_code, end_station_id,
       avg_duration_sec, day_1_retention, day_3_retention, day_7_retention FROM new_parts
"""

RETENTION_STAGES_SQL = f"""
SELECT c.start_date, s.stage, user_id, subscriber_type, start_station_id, zip_code, end_station_id, avg_duration_sec,
       CASE WHEN s.stage >= 1 THEN day_1_retention ELSE -1 END AS day_1_retention,
       CASE WHEN s.stage >= 3 THEN day_3_retention ELSE -1 END AS day_3_retention,
       CASE WHEN s.stage >= 7 THEN day_7_retention ELSE -1 END AS day_7_retention
FROM ({RECOMPUTED_RETENTION_SQL}) c, (SELECT unnest([0, 1, 3, 7]) AS stage) s
WHERE c.start_date + s.stage <= DATE '2026-05-31'
"""
