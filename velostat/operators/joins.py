"""Joins of trips and retention rows to per-rider facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_registry(registry: DataFrame) -> DataFrame:
    """One row per non-null user_id (copies collapse; the NULL user never matches)."""
    return (
        registry.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("first_timestamp").alias("first_timestamp"))
    )


def attach_first_seen(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Every trip with its rider's registered first_timestamp (NULL when unregistered).

    The registry has one row per rider, so adaptive execution can split the
    trips of a very frequent one over many tasks.  Tasks hold their part of the
    registry in memory and read the trips past it, without sorting them.
    """
    return trips.join(unique_registry(registry).hint("shuffle_hash"), "user_id", "left")


def attach_returning_users(rows: DataFrame, returners: DataFrame, lag: int) -> DataFrame:
    """Add user_age_days = lag to rows whose rider returned, NULL elsewhere.

    Returners are made distinct first, so rows never multiply.
    """
    right = (
        returners.where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("user_age_days", F.lit(lag).cast("int"))
    )
    return rows.join(right, "user_id", "left")
