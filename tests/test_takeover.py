"""Taking over registries and deployments that other jobs wrote, and correcting stored stages.  All rows are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from test_reruns import WEEK, rows_of, trips_frame
from velostat.plans.duration import daily_duration
from velostat.plans.registry import merge_registry
from velostat.plans.retention import retention_as_scheduled, retention_chain, stages_of_chain, store_chain
from velostat.plans.schedule import Schedule, latest_stages
from velostat.plans.takeover import PlainDeployment
from velostat.plans.totals import daily_totals, mean_duration_between, store_day_totals, totals_store
from velostat.schemas import REGISTRY
from velostat.sources.stores import JsonRetentionStore, PlainRegistry, RegistryStore, RetentionStore

SEEN = {"a": dt.datetime(2023, 12, 1, 8), "b": dt.datetime(2023, 12, 2, 9, 30, 0, 123456), "c": None}


def write_lines(folder, rows):
    folder.mkdir(parents=True)
    (folder / "part-0.json").write_text("".join(json.dumps(row) + "\n" for row in rows))


@pytest.fixture
def old_registry(tmp_path):
    """A registry with both forms of times, and without fields that are null."""
    write_lines(tmp_path / "old" / "users", [{"user_id": "a", "first_timestamp": "2023-12-01 08:00:00"},
                                             {"user_id": "b", "first_timestamp": "2023-12-02T09:30:00.123456"}, {"user_id": "c"}])
    return tmp_path / "old" / "users"


def test_a_registry_is_taken_over_where_it_lies_and_then_replaced(spark, old_registry, tmp_path):
    before = {p.name: p.read_bytes() for p in old_registry.iterdir()}
    store = RegistryStore(spark, f"{tmp_path}/store")
    store.take_over(str(old_registry), "json")
    assert {r.user_id: r.first_timestamp for r in store.read().collect()} == SEEN
    assert not list((tmp_path / "store").rglob("part-*"))
    assert store.replace(store.read().where("user_id <> 'a'")) == 2
    assert {r.user_id for r in RegistryStore(spark, f"{tmp_path}/store").read().collect()} == {"b", "c"}
    assert {p.name: p.read_bytes() for p in old_registry.iterdir()} == before
    store.take_over(f"{tmp_path}/absent")
    assert store.read().isEmpty()


def test_a_plain_registry_is_replaced_in_its_place(spark, old_registry):
    store = PlainRegistry(spark, str(old_registry))
    broken = store.read().withColumn("user_id", F.raise_error(F.lit("stopped for the test")).cast("string"))
    with pytest.raises(Exception, match="stopped for the test"):
        store.replace(broken)
    assert {r.user_id: r.first_timestamp for r in store.read().collect()} == SEEN
    for name in ("d", "e"):
        store.replace(store.read().unionByName(spark.createDataFrame([(name, dt.datetime(2024, 1, 1, 0, 0, 0, 7))], REGISTRY)))
    assert {r.user_id for r in store.read().collect()} == {"a", "b", "c", "d", "e"}
    assert len(list(old_registry.glob("part-*.json"))) == 1 and ".000007" in next(old_registry.glob("part-*.json")).read_text()
    aside = [p for p in old_registry.parent.iterdir() if ".replaced-" in p.name]
    assert len(aside) == 1 and (aside[0] / "part-0.json").exists()  # the folder that was taken over
    os.rename(old_registry, old_registry.parent / "gone")  # as if stopped between the two renames
    assert {r.user_id for r in PlainRegistry(spark, str(old_registry)).read().collect()} == {"a", "b", "c"}


def test_a_deployment_is_taken_over_and_caught_up_on(spark, old_registry, tmp_path):
    day = lambda n: WEEK[0] + dt.timedelta(days=n)
    trips = trips_frame(spark, [(day(0), "n", day(0)), (day(1), "n", day(1)), (day(3), "n", day(3)), (day(1), "old", day(1)),
                                (day(4), "n", day(0) - dt.timedelta(days=9)), (day(2), "a", day(2)), (day(8), "n", day(7))])
    seed = {"user_id": "old", "subscriber_type": "Subscriber", "start_station_id": "7", "end_station_id": "5", "avg_duration_sec": 61.5}
    flags = {f"day_{n}_retention": -1 for n in (1, 3, 7)}
    write_lines(tmp_path / "old" / "retention" / f"start_date={day(-1)}", [seed | flags])
    write_lines(tmp_path / "old" / "users-2", [{"user_id": "old", "first_timestamp": f"{day(0) - dt.timedelta(days=2)} 10:00:00"}])
    deployment = PlainDeployment(spark, f"{tmp_path}/old/users-2", f"{tmp_path}/old/duration", f"{tmp_path}/old/retention")
    found = rows_of(deployment.catch_up(trips, day(0), day(8)))

    registry = spark.createDataFrame([("old", dt.datetime.combine(day(-2), dt.time(10)))], REGISTRY)
    new = latest_stages(stages_of_chain(retention_as_scheduled(trips, registry, day(8)), day(8)).select(*deployment.retention.state.names))
    taken_over = (day(-1), 7, "old", "Subscriber", "7", None, "5", 61.5, 0, 1, 0)  # three days after first seen
    assert [row for row in found if row[0] >= day(0)] == rows_of(new)
    assert [row[:8] for row in found if row[0] < day(0)] == [taken_over[:8]]
    assert rows_of(deployment.registry.read()) == rows_of(merge_registry(registry, trips))
    assert rows_of(deployment.durations.read()) == rows_of(daily_duration(trips))
    folders = {p.parent for p in (tmp_path / "old").rglob("*.json")}
    assert len(folders) > 15 and all(len(list(folder.glob("*.json"))) == 1 for folder in folders)
    stages = {p: p.read_bytes() for p in (tmp_path / "old" / "retention").rglob("*.json")}
    assert rows_of(deployment.catch_up(trips, day(0), day(8))) == found
    assert {p: p.read_bytes() for p in (tmp_path / "old" / "retention").rglob("*.json")} == stages


def test_packed_files_are_one_a_folder_and_read_like_plain_ones(spark, tmp_path):
    trips = trips_frame(spark, [(day, user, day) for day in WEEK for user in "ab"])
    found = {}
    for kind in ("json", "json.gz"):
        root = f"{tmp_path}/{kind}"
        deployment = PlainDeployment(spark, f"{root}/users", f"{root}/duration", f"{root}/retention", file_format=kind)
        found[kind] = rows_of(deployment.catch_up(trips, WEEK[0], WEEK[-1]))
        for name in ("duration", "retention"):
            folders = {p.parent for p in (tmp_path / kind / name).rglob("part-*")}
            assert folders and all(len(list(folder.glob(f"part-*.{kind}"))) == 1 for folder in folders)
    assert found["json"] == found["json.gz"] and len(found["json"]) == 2 * len(WEEK)
    seeds = spark.read.json(f"{tmp_path}/json.gz/retention/start_date={WEEK[0]}")
    assert {r["user_id"] for r in seeds.collect()} == {"a", "b"}


def test_stages_stored_from_finished_rows_are_those_that_lead_to_them(spark, tmp_path):
    trips = trips_frame(spark, [(day, user, day) for day in WEEK for user in "ab"])
    rows = retention_chain(trips, spark.createDataFrame([], REGISTRY), WEEK[-1])
    for kind in (RetentionStore, JsonRetentionStore):
        store = kind(spark, f"{tmp_path}/{kind.__name__}")
        store_chain(store, rows, WEEK[-1])
        assert rows_of(store.read_all()) == rows_of(stages_of_chain(rows, WEEK[-1]).select(*store.state.names))


def test_a_date_can_be_run_again_until_its_snapshot_expires(spark, tmp_path):
    trips = trips_frame(spark, [(day, "a", day) for day in WEEK[:3]])
    schedule = Schedule(spark, str(tmp_path), rerun_days=1)
    schedule.run_range(WEEK[0], WEEK[2], trips)
    assert set(schedule.registry.run_dates()) == {WEEK[1], WEEK[2]}
    state = rows_of(schedule.retention.read_all())
    schedule.run(WEEK[1], trips)
    assert rows_of(schedule.retention.read_all()) == state
    with pytest.raises(ValueError, match="expired"):
        schedule.run(WEEK[0], trips)


def test_means_of_any_range_follow_from_stored_totals(spark, tmp_path):
    trips = trips_frame(spark, [(day, "a", day) for day in WEEK for _ in range(3)])
    store = totals_store(spark, str(tmp_path))
    store.write_days(daily_totals(trips))
    assert store_day_totals(store, trips.limit(0), WEEK[2]) == 0
    trips = trips.where(F.col("start_date") != F.lit(WEEK[2]))
    want = trips.where(F.col("start_date").between(F.lit(WEEK[1]), F.lit(WEEK[5]))).groupBy("start_station_id", "end_station_id").agg(
        F.count("*").alias("trips"), F.avg("duration_sec"))
    assert rows_of(mean_duration_between(store, WEEK[1], WEEK[5])) == rows_of(want)
