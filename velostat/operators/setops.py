"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from velostat.operators.projection import user_activity
from velostat.schemas import REGISTRY_COLUMNS


def union_user_activity(registry: DataFrame, trips: DataFrame) -> DataFrame:
    """Stack the registry and the trips' user activity by column name, keeping duplicates."""
    return registry.select(*REGISTRY_COLUMNS).unionByName(user_activity(trips))
