"""The golden fixture, run day by day through real JSON Lines files and stores.

Every trip below is made up for the test.  For each day from 2023-12-31 to
2024-01-08 the schedule runs the registry update, duration and seed, then the
day-1, day-3 and day-7 retention runs.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from velostat.plans.retention import retention_as_scheduled, retention_chain, retention_restatement
from velostat.plans.schedule import Schedule
from velostat.schemas import REGISTRY
from velostat.sources.trip_lines import parse_trip_lines, read_trip_line_files

D = dt.date
TS = dt.datetime.fromisoformat

# start_date, user, subscriber type, start station, end station, zip, start, duration
TRIPS = [
    ("2023-12-31", "u0", "Subscriber", "10", "20", "94107", "2023-12-31 07:00:00", 600),
    ("2024-01-01", "u0", "Subscriber", "10", "20", "94107", "2024-01-01 07:00:00", 660),
    ("2024-01-01", "u1", "Subscriber", "10", "20", "94107", "2024-01-01 08:00:00", 300),
    ("2024-01-01", "u1", "Subscriber", "10", "20", "94107", "2024-01-01 08:00:00", 300),
    ("2024-01-01", "u1", "Subscriber", "10", "20", "94107", "2024-01-01 12:00:00", 900),
    ("2024-01-01", "u1", "Subscriber", "20", "10", "94107", "2024-01-01 18:00:00", 400),
    ("2024-01-01", "u2", "Customer", "10", "30", None, "2024-01-01 23:59:00", 1200),
    ("2024-01-01", "u2", "Customer", "10", "30", None, "2024-01-01 23:59:30", None),
    ("2024-01-01", "u3", "Customer", "30", "30", "02134", "2024-01-01 09:00:00", None),
    ("2024-01-01", None, "Customer", "10", "20", "94107", "2024-01-01 10:00:00", 100),
    ("2024-01-02", "u0", "Subscriber", "10", "20", "94107", "2024-01-02 07:00:00", 630),
    ("2024-01-02", "u1", "Subscriber", "40", "50", "94107", "2024-01-02 08:00:00", 200),
    ("2024-01-02", "u1", "Subscriber", "40", "50", "94107", "2024-01-02 09:00:00", 250),
    ("2024-01-02", "u2", "Customer", "30", "10", None, "2024-01-02 00:01:00", 800),
    ("2024-01-02", None, "Customer", "10", "20", "94107", "2024-01-02 10:00:00", 120),
    ("2024-01-04", "u3", "Customer", "30", "10", "02134", "2024-01-04 09:00:00", 700),
    ("2024-01-05", "u2", "Customer", "10", "30", None, "2024-01-05 09:00:00", 500),
    ("2024-01-08", "u1", "Subscriber", "10", "20", "94107", "2024-01-08 08:00:00", 320),
]

EXPECTED_REGISTRY = {
    ("u0", TS("2023-12-31 07:00:00")),
    ("u1", TS("2024-01-01 08:00:00")),
    ("u2", TS("2024-01-01 23:59:00")),
    ("u3", TS("2024-01-01 09:00:00")),
    (None, TS("2024-01-01 10:00:00")),
}

# start_date, user, type, start station, zip, end station, mean, flags 1/3/7
EXPECTED_RETENTION = {
    (D(2023, 12, 31), "u0", "Subscriber", "10", "94107", "20", 600.0, 1, 0, 0),
    (D(2024, 1, 1), "u0", "Subscriber", "10", "94107", "20", 660.0, 0, 0, 0),
    (D(2024, 1, 1), "u1", "Subscriber", "10", "94107", "20", 500.0, 1, 0, 1),
    (D(2024, 1, 1), "u1", "Subscriber", "20", "94107", "10", 400.0, 1, 0, 1),
    (D(2024, 1, 1), "u2", "Customer", "10", None, "30", 1200.0, 1, 0, 0),
    (D(2024, 1, 1), "u3", "Customer", "30", "02134", "30", None, 0, 1, 0),
    (D(2024, 1, 1), None, "Customer", "10", "94107", "20", 100.0, 0, 0, 0),
    (D(2024, 1, 2), "u0", "Subscriber", "10", "94107", "20", 630.0, 0, 0, -1),
    (D(2024, 1, 2), "u1", "Subscriber", "40", "94107", "50", 225.0, 0, 0, -1),
    (D(2024, 1, 2), "u2", "Customer", "30", None, "10", 800.0, 0, 0, -1),
    (D(2024, 1, 2), None, "Customer", "10", "94107", "20", 120.0, 0, 0, -1),
    (D(2024, 1, 4), "u3", "Customer", "30", "02134", "10", 700.0, 0, 0, -1),
    (D(2024, 1, 5), "u2", "Customer", "10", None, "30", 500.0, 0, 0, -1),
    (D(2024, 1, 8), "u1", "Subscriber", "10", "94107", "20", 320.0, -1, -1, -1),
}

FIRST, LAST = D(2023, 12, 31), D(2024, 1, 8)


def write_day_files(root, trips):
    by_day = {}
    for day, user, kind, start, end, zip_code, ts, dur in trips:
        record = {"user_id": user, "subscriber_type": kind, "duration_sec": dur, "start_station_id": start,
                  "end_station_id": end, "zip_code": zip_code, "start_timestamp": ts, "bike_id": 7}
        by_day.setdefault(day, []).append(json.dumps(record))
    for day, lines in by_day.items():
        folder = root / f"start_date={day}"
        folder.mkdir(parents=True)
        (folder / "part-00000.json").write_text("\n".join(lines) + "\n")


def all_days():
    return [FIRST + dt.timedelta(days=i) for i in range((LAST - FIRST).days + 1)]


def rows(df, columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


RET_COLS = ["start_date", "user_id", "subscriber_type", "start_station_id", "zip_code", "end_station_id",
            "avg_duration_sec", "day_1_retention", "day_3_retention", "day_7_retention"]


@pytest.fixture(scope="module")
def fixture_trips(spark, tmp_path_factory):
    raw = tmp_path_factory.mktemp("raw")
    write_day_files(raw, TRIPS)
    return parse_trip_lines(read_trip_line_files(spark, str(raw), all_days())).cache()


@pytest.fixture(scope="module")
def scheduled(spark, fixture_trips, tmp_path_factory):
    schedule = Schedule(spark, str(tmp_path_factory.mktemp("deploy")))
    schedule.run_range(FIRST, LAST, fixture_trips)
    return schedule


def latest_stages(state):
    tops = state.groupBy("start_date").agg(F.max("stage").alias("top"))
    return state.join(tops, "start_date").where(F.col("stage") == F.col("top"))


def test_json_files_parse_to_the_fixture(fixture_trips):
    assert fixture_trips.count() == len(TRIPS)
    assert fixture_trips.where(F.col("user_id").isNull()).count() == 2


def test_daily_schedule_builds_the_expected_registry(scheduled):
    assert rows(scheduled.registry.read(), ["user_id", "first_timestamp"]) == EXPECTED_REGISTRY


def test_daily_schedule_leaves_the_expected_latest_stages(scheduled):
    assert rows(latest_stages(scheduled.retention.read_all()), RET_COLS) == EXPECTED_RETENTION


def test_raw_day_files_lead_to_the_same_json_stages(spark, scheduled, tmp_path):
    write_day_files(tmp_path / "raw", TRIPS)
    deployment = Schedule(spark, f"{tmp_path}/deploy", file_format="json")
    for day in all_days():
        deployment.run_from_files(day, str(tmp_path / "raw"))
    assert rows(latest_stages(deployment.retention.read_all()), RET_COLS) == EXPECTED_RETENTION
    assert rows(deployment.registry.read(), ["user_id", "first_timestamp"]) == EXPECTED_REGISTRY
    assert rows(deployment.retention.read_all(), ["stage"] + RET_COLS) == rows(scheduled.retention.read_all(), ["stage"] + RET_COLS)
    seeds = tmp_path / "deploy" / "retention" / "start_date=2024-01-01"
    assert all("zip_code" in json.loads(line) for file in seeds.glob("*.json") for line in file.read_text().splitlines())


def test_rerunning_a_completed_schedule_changes_nothing(scheduled, fixture_trips):
    before = rows(scheduled.retention.read_all(), ["stage"] + RET_COLS)
    assert scheduled.run_range(FIRST, LAST, fixture_trips) == []
    scheduled.run(D(2024, 1, 2), fixture_trips)
    assert rows(scheduled.retention.read_all(), ["stage"] + RET_COLS) == before


def test_one_plan_versions_equal_the_daily_schedule(spark, fixture_trips):
    empty = spark.createDataFrame([], REGISTRY)
    assert rows(retention_as_scheduled(fixture_trips, empty, LAST), RET_COLS) == EXPECTED_RETENTION
    assert rows(retention_chain(fixture_trips, empty, LAST), RET_COLS) == EXPECTED_RETENTION


def test_late_earlier_trip_restates_only_on_recomputation(spark, tmp_path):
    # A made-up u2 trip on 2023-12-30, filed late under 2024-01-03.
    late = TRIPS + [("2024-01-03", "u2", "Customer", "10", "30", None, "2023-12-30 10:00:00", 400)]
    write_day_files(tmp_path, late)
    trips = parse_trip_lines(read_trip_line_files(spark, str(tmp_path), all_days()))
    empty = spark.createDataFrame([], REGISTRY)
    key = (D(2024, 1, 1), "u2")

    def day_1(df):
        return {(r["start_date"], r["user_id"]): r["day_1_retention"] for r in df.collect()}[key]

    assert day_1(retention_as_scheduled(trips, empty, LAST)) == 1
    assert day_1(retention_chain(trips, empty, LAST)) == 0
    restated = retention_restatement(trips, empty, LAST).where(
        (F.col("user_id") == "u2") & (F.col("start_date") == D(2024, 1, 1)) & (F.col("lag") == 1)
    ).collect()
    assert [(r["daily_flag"], r["recomputed_flag"]) for r in restated] == [(1, 0)]
