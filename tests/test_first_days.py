"""The registry by first-seen day against the plain merge, and what a retention run reads of it."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from velostat.operators.aggregation import earliest_per_user
from velostat.operators.projection import user_activity
from velostat.plans.common import FIRST_LOADED_DAY, filed_on, trips_of
from velostat.plans.registry import merge_registry, read_registry_table
from velostat.schemas import REGISTRY
from velostat.sources.first_days import NO_DAY, FirstDayRegistry

D = dt.date


def at(day, hour=8):
    return dt.datetime(2026, 4, day, hour)


def rows(df):
    return sorted(map(str, df.select("user_id", "first_timestamp").collect()))


def test_merging_days_equals_the_plain_registry(spark, small_tables, tmp_path):
    registry, store = read_registry_table(spark, small_tables), FirstDayRegistry(spark, f"{tmp_path}/registry")
    store.merge(registry)
    want = earliest_per_user(registry)
    for n in range(3):
        trips = filed_on(trips_of(spark, small_tables), FIRST_LOADED_DAY + dt.timedelta(days=n))
        store.merge(user_activity(trips))
        want = merge_registry(want, trips)
    assert rows(store.read()) == rows(want)


def test_only_days_that_change_are_rewritten(spark, tmp_path):
    """Made-up riders: one moves to an earlier day, one gets a time, NULL is a rider too."""
    store = FirstDayRegistry(spark, f"{tmp_path}/registry")
    store.merge(spark.createDataFrame([("a", at(1)), ("b", at(2)), ("c", at(3)), ("d", None), (None, at(3))], REGISTRY))
    update = spark.createDataFrame([("a", at(5)), ("c", at(2, 6)), ("c", at(4)), ("d", at(6)), ("e", at(6)), (None, at(7))], REGISTRY)
    assert store.merge(update) == {D(2026, 4, 2), D(2026, 4, 3), D(2026, 4, 6), NO_DAY}
    assert {tuple(r) for r in store.read().collect()} == {("a", at(1)), ("b", at(2)), ("c", at(2, 6)), ("d", at(6)), ("e", at(6)), (None, at(3))}
    assert store.merge(update) == set()
    # A row that a stopped merge left on the later day goes with the next one.
    spark.createDataFrame([("c", at(3))], REGISTRY).write.mode("append").parquet(f"{tmp_path}/registry/first_day=2026-04-03")
    assert store.merge(update) == {D(2026, 4, 2), D(2026, 4, 3)}
    assert store.read().where("user_id = 'c'").count() == 1


def test_a_run_reads_only_the_days_it_needs(spark, tmp_path):
    store = FirstDayRegistry(spark, f"{tmp_path}/registry")
    store.merge(spark.range(200).select(F.col("id").cast("string").alias("user_id"), F.timestamp_add(
        "DAY", F.col("id") % 20, F.lit(at(1))).cast("timestamp_ntz").alias("first_timestamp")))
    one_day = store.seen_first_on([D(2026, 4, 9)])
    assert one_day.count() == 10
    read = one_day.select(F.input_file_name().alias("file")).distinct().collect()
    assert {Path(r["file"]).parent.name for r in read} == {"first_day=2026-04-09"}
    assert "PartitionFilters: [isnotnull(first_day" in one_day._jdf.queryExecution().executedPlan().toString()
