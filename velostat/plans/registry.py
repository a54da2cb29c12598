"""Rider registry jobs: the earliest trip start per rider, kept incrementally.

The merge is a union of the registry with the day's rider activity followed by
a grouped minimum.  ``min`` is idempotent and order-free, so merging a day
twice, or days in any order, gives the same registry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from velostat.operators.aggregation import earliest_per_user
from velostat.operators.projection import user_activity
from velostat.operators.setops import union_user_activity
from velostat.plans.common import FIRST_LOADED_DAY, as_date, filed_on, trips_of
from velostat.schemas import REGISTRY
from velostat.session import new_work_dir
from velostat.sources.storage import read_parquet_or_empty
from velostat.sources.stores import PlainRegistry, RegistryStore
from velostat.sources.tables import read_table, table_path


def merge_registry(registry: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per user_id in either input with the earliest non-null time."""
    return earliest_per_user(union_user_activity(registry, trips))


def update_registry(store: RegistryStore | PlainRegistry, trips: DataFrame) -> DataFrame:
    """Replace the stored registry by its merge with trips, and read it back."""
    store.replace(merge_registry(store.read(), trips))
    return store.read()


def read_registry_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored registry as the jobs receive it; absent reads as empty."""
    return read_parquet_or_empty(spark, table_path(tables_dir, "registry"), REGISTRY, "registry")


def updated_registry(spark: SparkSession, tables_dir: str, trips: DataFrame) -> DataFrame:
    """Take the stored registry over where it lies, replace it by its merge with trips, and read it back."""
    store = RegistryStore(spark, f"{new_work_dir(spark, 'registry')}/registry")
    store.take_over(table_path(tables_dir, "registry"))
    return update_registry(store, trips)


# Entry points over a folder of stored tables -------------------------------

def scan_user_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored registry, values unchanged."""
    return read_registry_table(spark, tables_dir)


def project_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip reduced to (user_id, first_timestamp)."""
    return user_activity(trips_of(spark, tables_dir))


def union_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry stacked with every trip's user activity."""
    return union_user_activity(read_table(spark, tables_dir, "registry"), trips_of(spark, tables_dir))


def first_seen_in_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest trip start per rider over all trips, without the registry."""
    return earliest_per_user(user_activity(trips_of(spark, tables_dir)))


def registry_update_for_run(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Daily registry update: merge the trips filed on ``run_date`` (default: the
    first loaded day) into the stored registry through a staged snapshot."""
    return updated_registry(spark, tables_dir, filed_on(trips_of(spark, tables_dir), as_date(run_date or FIRST_LOADED_DAY)))


def registry_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the registry from the stored snapshot and every trips partition."""
    return updated_registry(spark, tables_dir, trips_of(spark, tables_dir))


def registry_replacement(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Replace the registry with its update for ``run_date`` and read it back."""
    return registry_update_for_run(spark, tables_dir, run_date)


# The same results stated as SQL (DuckDB), over views named like the stored tables ------------

REGISTRY_ROWS_SQL = "SELECT user_id, first_timestamp FROM registry"

USER_ACTIVITY_SQL = "SELECT user_id, start_timestamp AS first_timestamp FROM trips"

REGISTRY_AND_ACTIVITY_SQL = """
SELECT user_id, first_timestamp FROM registry
UNION ALL
SELECT user_id, start_timestamp FROM trips
"""

EARLIEST_TRIP_PER_USER_SQL = """
SELECT user_id, min(start_timestamp) AS first_timestamp FROM trips GROUP BY user_id
"""

REGISTRY_AFTER_FIRST_RUN_SQL = """
SELECT user_id, min(first_timestamp) AS first_timestamp
FROM (SELECT user_id, first_timestamp FROM registry
      UNION ALL
      SELECT user_id, start_timestamp FROM trips
      WHERE start_date = (SELECT min(start_date) FROM trips))
GROUP BY user_id
"""

REGISTRY_FROM_ALL_TRIPS_SQL = f"""
SELECT user_id, min(first_timestamp) AS first_timestamp
FROM ({REGISTRY_AND_ACTIVITY_SQL})
GROUP BY user_id
"""
