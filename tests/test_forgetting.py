"""Riders who ask to be forgotten leave every stored output, and nothing else changes."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from velostat.plans.duration import run_duration_days
from velostat.plans.forgetting import forget_riders, mark_forgotten
from velostat.schemas import REGISTRY, TRIPS
from velostat.sources.stores import RegistryStore, RetentionStore, duration_store, trip_store

D = dt.date
# Made-up riders: spaces around an id don't count, case does, and NULL is nobody.
RIDERS = {D(2026, 4, 1): ["ann", " ann ", "ANN", None, "bob"], D(2026, 4, 2): ["bob", "bob", None], D(2026, 4, 3): ["ann", "ann"]}


@pytest.fixture
def stores(spark, tmp_path):
    rows = [(rider, day) for day, riders in RIDERS.items() for rider in riders]
    trips = spark.createDataFrame(rows, "user_id string, start_date date").withColumns(
        {"start_timestamp": F.col("start_date").cast("timestamp_ntz"), "duration_sec": F.lit(60)})
    trips = trips.select(*[(F.col(f.name) if f.name in trips.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in TRIPS])
    registry, stored = RegistryStore(spark, f"{tmp_path}/registry"), trip_store(spark, f"{tmp_path}/trips")
    durations, retention = duration_store(spark, f"{tmp_path}/duration"), RetentionStore(spark, f"{tmp_path}/retention")
    first = dt.datetime(2026, 4, 1)
    registry.replace(spark.createDataFrame([("ann", first), (None, first)], REGISTRY), D(2026, 4, 1))
    registry.replace(spark.createDataFrame([("bob", first)], REGISTRY), D(2026, 4, 2))
    registry.replace(spark.createDataFrame([("ann", first), ("bob", first), (None, first)], REGISTRY), D(2026, 4, 3))
    stored.write_days(trips)
    run_duration_days(trips, durations, retention)
    return registry, stored, durations, retention


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_forgotten_riders_leave_every_store(spark, stores, tmp_path):
    registry, trips, durations, retention = stores
    untouched = [trips.day_path(D(2026, 4, 2)), durations.day_path(D(2026, 4, 2)), retention.stage_path(0, D(2026, 4, 2)),
                 f"{tmp_path}/registry/version=000002"]
    before = [files(folder) for folder in untouched]
    requests = spark.createDataFrame([("ann ",), ("ann",), (None,), ("nobody",)], "user_id string")
    report = {tuple(r) for r in forget_riders(requests, *stores).collect()}
    first, third = D(2026, 4, 1), D(2026, 4, 3)
    assert report == {("registry", None, None, 1, 2), ("trips", None, first, 2, 3), ("trips", None, third, 2, 0),
                      ("duration", None, first, 2, 3), ("duration", None, third, 1, 0),
                      ("retention_state", 0, first, 2, 3), ("retention_state", 0, third, 1, 0)}
    assert [files(folder) for folder in untouched] == before and all(before)
    assert sorted(str(r.user_id) for r in trips.read().collect()) == ["ANN", "None", "None", "bob", "bob", "bob"]
    everything = spark.read.option("recursiveFileLookup", "true").schema("user_id string").parquet(str(tmp_path))
    assert everything.where("trim(user_id) = 'ann'").isEmpty()
    assert registry.run_dates() == {D(2026, 4, 1): 1, D(2026, 4, 2): 2, D(2026, 4, 3): 3}
    assert [registry.read_version(v).count() for v in (1, 2, 3, 4)] == [1, 1, 2, 2]
    assert forget_riders(requests, *stores).isEmpty()


def test_unfinished_and_taken_over_snapshots_hold_no_forgotten_riders(spark, stores, tmp_path):
    rows = spark.createDataFrame([("ann", dt.datetime(2026, 4, 1)), ("bob", None)], REGISTRY)
    rows.write.parquet(f"{tmp_path}/registry/version=000004")
    rows.write.parquet(f"{tmp_path}/elsewhere")
    registry = stores[0]
    version = registry.take_over(f"{tmp_path}/elsewhere")
    forget_riders(spark.createDataFrame([("ann",)], "user_id string"), *stores)
    assert {r.user_id for r in registry.read_version(version).collect()} == {r.user_id for r in registry.read().collect()} == {"bob"}
    assert spark.read.parquet(f"{tmp_path}/registry/version=000004").isEmpty()
    assert 4 not in registry.committed_versions()
    assert spark.read.parquet(f"{tmp_path}/elsewhere").count() == 2


def test_rows_of_other_riders_stay_where_they_lie_however_many_ask(spark):
    rows = spark.range(0, 4000, 1, 4).selectExpr("id div 1000 AS part", "concat(' r', id) AS user_id")
    requests = spark.range(0, 4000, 100).selectExpr("concat('r', id) AS user_id")
    at_most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the requests were too many for one task
    try:
        marked = mark_forgotten(rows, requests).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", at_most)
    assert {r.user_id for r in marked if r.forgotten} == {f" r{n}" for n in range(0, 4000, 100)}
    kept = [r for r in marked if not r.forgotten]
    assert len(kept) == 3960
    assert len({(r.task, r.part) for r in kept}) == len({r.task for r in kept}) == 4
