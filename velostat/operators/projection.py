"""Projections, seeding and filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.schemas import FLAG_COLUMNS, PENDING, TRIP_COLUMNS


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "input") -> None:
    """Fail before any work when configured columns are missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks configured columns {missing}; has {df.columns}")


def select_column_set(df: DataFrame, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Keep a configured column set in its configured order."""
    require_columns(df, columns)
    return df.select(*columns)


def user_activity(trips: DataFrame) -> DataFrame:
    """Reduce trips to (user_id, first_timestamp): the rider and the trip start."""
    return trips.select("user_id", F.col("start_timestamp").alias("first_timestamp"))


def seed_retention_flags(duration: DataFrame) -> DataFrame:
    """Add the three retention flags, each pending (-1)."""
    return duration.withColumns({flag: F.lit(PENDING).cast("int") for flag in FLAG_COLUMNS})
