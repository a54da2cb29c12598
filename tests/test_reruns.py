"""Rerunning jobs: days that lost their trips, absent stages, late trips, other grouping keys, failed writes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velostat.plans.duration import run_duration_days
from velostat.plans.retention import run_retention, store_retention_days
from velostat.plans.schedule import Schedule
from velostat.schemas import REGISTRY, RETENTION, TRIPS, column_names
from velostat.sources.stores import DayStore, RegistryStore, RetentionStore, duration_store

DAY = dt.date(2024, 1, 1)
WEEK = [DAY + dt.timedelta(days=i) for i in range(9)]


def trips_frame(spark, rows):
    """Trips of (filing day, rider, start day), made up for the test."""
    full = [(i, filed, user, "Subscriber", "70", "50", None, dt.datetime.combine(start, dt.time(8)), 60.0 * i, None, i, None, None)
            for i, (filed, user, start) in enumerate(rows)]
    return spark.createDataFrame(full, TRIPS)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_a_day_without_trips_is_cleared_on_a_rerun(spark, tmp_path):
    durations, retention = duration_store(spark, f"{tmp_path}/d"), RetentionStore(spark, f"{tmp_path}/r")
    both = trips_frame(spark, [(WEEK[0], "a", WEEK[0]), (WEEK[1], "a", WEEK[1])])
    run_duration_days(both, durations, retention, WEEK[:2])
    left = both.where(F.col("start_date") == F.lit(WEEK[1]))
    assert {r.start_date for r in run_duration_days(left, durations, retention, WEEK[:2]).collect()} == {WEEK[1]}
    assert {r.start_date for r in retention.read_all().collect()} == {WEEK[1]}

    chain = DayStore(spark, f"{tmp_path}/chain", RETENTION)
    flagged = lambda trips: retention.read_stage(0, WEEK[1]).select(*column_names(RETENTION)).unionByName(
        trips.where(F.col("start_date") == F.lit(WEEK[0])).select("start_date", "user_id").distinct()
        .withColumns({f.name: F.lit(None).cast(f.dataType) for f in RETENTION.fields[2:]}))
    store_retention_days(chain, flagged(both))
    assert {r.start_date for r in store_retention_days(chain, flagged(left)).collect()} == {WEEK[1]}


def test_an_absent_prior_stage_replaces_an_old_output(spark, tmp_path):
    retention = RetentionStore(spark, str(tmp_path))
    trips = trips_frame(spark, [(WEEK[0], "a", WEEK[0])])
    run_duration_days(trips, duration_store(spark, f"{tmp_path}/d"), retention)
    retention.write_stage(retention.read_stage(0, WEEK[0]), 3, WEEK[0])
    registry = spark.createDataFrame([], REGISTRY)
    assert run_retention(retention, WEEK[3], 3, trips, registry).isEmpty()
    assert retention.read_stage(3, WEEK[0]).isEmpty()


def test_a_rerun_after_a_late_trip_changes_nothing(spark, tmp_path):
    trips = trips_frame(spark, [(WEEK[0], "a", WEEK[0]), (WEEK[1], "a", WEEK[1]), (WEEK[2], "a", WEEK[0] - dt.timedelta(days=5))])
    schedule = Schedule(spark, str(tmp_path))
    assert schedule.run_range(WEEK[0], WEEK[2], trips) == WEEK[:3]
    state, registry = rows_of(schedule.retention.read_all()), rows_of(schedule.registry.read())
    assert [r.day_1_retention for r in schedule.retention.read_stage(1, WEEK[0]).collect()] == [1]
    schedule.run(WEEK[1], trips)
    assert rows_of(schedule.retention.read_all()) == state and rows_of(schedule.registry.read()) == registry
    assert schedule.run_range(WEEK[0], WEEK[2], trips) == []


@pytest.mark.parametrize("keys", [["user_id", "bike_id"], ["start_station_id", "user_id"]])
def test_other_grouping_keys_survive_every_stage(spark, tmp_path, keys):
    trips = trips_frame(spark, [(day, "a", day) for day in WEEK] + [(WEEK[0], "b", WEEK[0])])
    schedule = Schedule(spark, str(tmp_path), keys)
    schedule.run_range(WEEK[0], WEEK[7], trips)
    want = trips.where(F.col("start_date") == F.lit(WEEK[0])).select(*keys).distinct()
    assert rows_of(schedule.durations.read_days([WEEK[0]]).select(*keys)) == rows_of(want)
    for stage in (0, 1, 3, 7):
        assert rows_of(schedule.retention.read_stage(stage, WEEK[0]).select(*keys)) == rows_of(want)
    flags = {r.user_id: (r.day_1_retention, r.day_3_retention, r.day_7_retention) for r in schedule.retention.read_stage(7, WEEK[0]).collect()}
    assert flags == {"a": (1, 1, 1), "b": (0, 0, 0)}


def test_registry_reads_back_without_success_files_and_survives_a_failed_write(spark, tmp_path):
    store, setting = RegistryStore(spark, str(tmp_path)), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set(setting, "false")
    try:
        one = spark.createDataFrame([("a", dt.datetime(2024, 1, 1))], REGISTRY)
        store.replace(one)
        assert store.read().count() == 1
        broken = one.withColumn("user_id", F.raise_error(F.lit("stopped for the test")).cast("string"))
        with pytest.raises(Exception, match="stopped for the test"):
            store.replace(broken)
        assert rows_of(store.read()) == rows_of(one)
        store.replace(one.limit(0))
        store.expire()
        assert store.committed_versions() == [store.current_version()] and store.read().isEmpty()
    finally:
        hadoop.unset(setting)


def test_no_aggregate_stands_on_the_join_of_a_retention_run(spark, tmp_path):
    from velostat.plans.retention import flag_run

    prior = RetentionStore(spark, str(tmp_path)).read_all().select(*column_names(RETENTION)).distinct()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = flag_run(prior, trips_frame(spark, [(WEEK[1], "a", WEEK[1])]), spark.createDataFrame([], REGISTRY), 1)
        plan = flagged._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Aggregate" not in plan.split("Join", 1)[0]
