"""The rider registry partitioned by the day on which riders were first seen.

A retention run for lag N only concerns riders first seen N days before a trip,
so it reads one partition, or a few where trips were filed late, instead of the
whole registry.  A daily update writes only the partitions in which a rider
appears or from which one moves to an earlier day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.functions.dates import calendar_day
from velostat.schemas import REGISTRY, REGISTRY_COLUMNS
from velostat.session import new_work_dir
from velostat.sources import storage

# Riders without a known time lie here; their rows still say that it is unknown.
NO_DAY = dt.date(1970, 1, 1)
SCHEMA = T.StructType([*REGISTRY.fields, T.StructField("first_day", T.DateType())])


class FirstDayRegistry:
    """Rows of user_id and first_timestamp in ``<root>/first_day=D/``.  One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self) -> DataFrame:
        return storage.read_parquet_or_empty(self.spark, self.root, SCHEMA, "registry by first day")

    def read(self) -> DataFrame:
        """The whole registry."""
        return self._stored().select(*REGISTRY_COLUMNS)

    def seen_first_on(self, days: Iterable[dt.date]) -> DataFrame:
        """The riders first seen on the given days; other partitions aren't read."""
        return self._stored().where(F.col("first_day").isin(sorted(days))).select(*REGISTRY_COLUMNS)

    def merge(self, activity: DataFrame) -> set[dt.date]:
        """Take in rows of user_id and first_timestamp, keep each rider's earliest time, and return the days rewritten.

        NULL is a rider like any other, as in the other registries.  Merging the same
        rows again rewrites nothing, and a merge that was stopped is finished by merging again.
        """
        active = activity.select(F.col("user_id").alias("active")).distinct()
        known = self._stored().join(active, F.col("user_id").eqNullSafe(F.col("active")), "left_semi")
        both = known.select(*REGISTRY_COLUMNS, F.lit(True).alias("stored"), "first_day").unionByName(
            activity.select(*REGISTRY_COLUMNS, F.lit(False).alias("stored")), allowMissingColumns=True)
        earliest = F.min("first_timestamp")
        riders = both.groupBy("user_id").agg(
            earliest.alias("first_timestamp"), F.coalesce(calendar_day(earliest), F.lit(NO_DAY)).alias("first_day"),
            F.collect_set("first_day").alias("stored_days"),
            ((F.count_if("stored") == 1) & F.min(F.when(F.col("stored"), F.col("first_timestamp"))).eqNullSafe(earliest)).alias("as_stored"))
        work = new_work_dir(self.spark, "first-days")
        riders.write.parquet(f"{work}/riders")
        riders = self.spark.read.parquet(f"{work}/riders")
        changed = riders.where("NOT as_stored").select(F.explode(F.array_union("stored_days", F.array("first_day"))).alias("day"))
        days = {r["day"] for r in changed.distinct().collect()}
        if days:
            here = F.col("first_day").isin(sorted(days))
            others = self._stored().where(here).join(active, F.col("user_id").eqNullSafe(F.col("active")), "left_anti")
            # They lie in the partitions that they replace, so they are written elsewhere first.
            others.unionByName(riders.where(here).select(*others.columns)).write.parquet(f"{work}/rows")
            rows = storage.load(self.spark, f"{work}/rows", SCHEMA)
            storage.overwrite_partitions(rows, self.root, ["first_day"])
            for day in days - {r["first_day"] for r in rows.select("first_day").distinct().collect()}:
                storage.overwrite_partition(storage.empty_frame(self.spark, SCHEMA), self.root, {"first_day": day.isoformat()})
        storage.remove_own_folder(self.spark, work)
        return days
