"""Grouped aggregates.  All are algebraic, so Spark combines them map-side
before the shuffle and a hot key costs one partial row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.operators.projection import require_columns
from velostat.schemas import DURATION_KEYS


def mean_duration(trips: DataFrame, keys: Sequence[str] | None = DURATION_KEYS,
                  value: str = "duration_sec", alias: str = "avg_duration_sec") -> DataFrame:
    """Unrounded mean of non-null ``value`` per key combination.

    NULL keys form groups of their own, repeated rows count each time and a
    group without values gets NULL.  An explicitly empty key list gives one
    global row.
    """
    keys = list(DURATION_KEYS if keys is None else keys)
    require_columns(trips, keys + [value], "trips")
    return trips.groupBy(*keys).agg(F.avg(value).alias(alias))


def earliest_per_user(activity: DataFrame) -> DataFrame:
    """Earliest non-null first_timestamp per user_id (NULL user is one user)."""
    return activity.groupBy("user_id").agg(F.min("first_timestamp").alias("first_timestamp"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication; NULL equals NULL.

    Repeats are rare, so rows are dealt out first: collecting those of a whole
    input split before the shuffle would take much memory and remove few.
    """
    return df.repartition(*df.columns).distinct()
