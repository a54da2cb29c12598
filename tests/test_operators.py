"""Operator-level tests on small rows built here, including odd ones."""

import datetime as dt
import json

from pyspark.sql import functions as F

from velostat.operators.aggregation import distinct_rows, mean_duration
from velostat.operators.joins import attach_first_seen
from velostat.schemas import REGISTRY, TRIP_COLUMNS
from velostat.sources.stores import DayStore, RegistryStore
from velostat.sources.trip_lines import parse_and_judge, parse_trip_lines, read_trip_line_files, validate_trip_lines

# Raw lines made up for the test: well-formed, dirty and broken ones.
LINES = [
    json.dumps({"user_id": "r1", "duration_sec": 612, "start_timestamp": "2026-06-03 08:12:33",
                "start_station_id": "70", "rental_channel": "app"}),
    json.dumps({"user_id": 500002851, "duration_sec": "612", "start_timestamp": "2026-06-03T08:12:33-07:00"}),
    json.dumps({"user_id": "r2", "duration_sec": "0:10:12", "start_timestamp": "2026-06-03 08:12:33.123456"}),
    json.dumps({"user_id": "r3", "duration_sec": 152.0, "start_timestamp": "6/3/2026 8:12"}),
    json.dumps({"user_id": None, "duration_sec": None, "zip_code": "94107",
                "start_station_name": "Ferry St & Plaza Ñandú"}),
    '{"end_station_id": "78", "zip_code": "',
    '[{"user_id": "r4"}]',
    "<html><body>503 Service Unavailable</body></html>",
    "",
    "   \t",
    json.dumps({"user_id": "r5", "start_timestamp": "2026-06-03 08:12:33.1234567"}),
]


def lines_frame(spark):
    rows = [(dt.date(2026, 6, 3), "start_date=2026-06-03/part-00000-000.json", i + 1, line)
            for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "start_date date, source_file string, line_no int, line string")


def test_judged_lines_are_read_as_json_once(spark, capsys):
    lines = lines_frame(spark)
    judged = parse_and_judge(lines)
    judged.explain()
    assert capsys.readouterr().out.count("from_json(") == 1
    assert [r.status for r in judged.collect()] == [r.status for r in validate_trip_lines(lines).collect()]
    assert judged.where("status != 'blank'").select(*TRIP_COLUMNS).collect() == parse_trip_lines(lines, with_day=False).collect()


def test_parse_trip_lines_types_every_field(spark):
    got = parse_trip_lines(lines_frame(spark)).collect()
    assert len(got) == len(LINES) - 2
    first, numeric, clock, slashed, nulls, truncated, array, html, long_fraction = got
    assert (first.user_id, first.duration_sec, first.start_station_id) == ("r1", 612.0, "70")
    assert first.start_timestamp == dt.datetime(2026, 6, 3, 8, 12, 33)
    assert (numeric.user_id, numeric.duration_sec) == ("500002851", 612.0)
    assert numeric.start_timestamp == dt.datetime(2026, 6, 3, 8, 12, 33)
    assert clock.duration_sec is None
    assert clock.start_timestamp == dt.datetime(2026, 6, 3, 8, 12, 33, 123456)
    assert (slashed.duration_sec, slashed.start_timestamp) == (152.0, None)
    assert (nulls.user_id, nulls.zip_code) == (None, "94107")
    for broken in (truncated, array, html):
        assert all(broken[c] is None for c in TRIP_COLUMNS)
    assert long_fraction.start_timestamp is None


def test_validate_trip_lines_gives_first_applicable_verdict(spark):
    got = [r.status for r in validate_trip_lines(lines_frame(spark)).orderBy("line_no").collect()]
    assert got == ["ok", "ok", "bad_duration", "bad_timestamp", "ok", "not_object", "not_object",
                   "not_object", "blank", "blank", "bad_timestamp"]


def test_only_whole_objects_count(spark):
    lines = ['{"user_id": "r1"}', ' {"user_id": "r1"} ', '{"user_id": "r1"} garbage', '{"user_id": "r1"}{"b": 2}', '{"user_id": "r1"}]',
             '{"user_id": "r1"}, {"b": 2}', '{"user_id": "r1"}, "b": 2', '"text"', "{}", '{"start_timestamp": "2026-06-03 08:12:33\\n"}',
             '{"duration_sec": "12\\n"}']
    rows = spark.createDataFrame([(dt.date(2026, 6, 3), "f", i, t) for i, t in enumerate(lines)],
                                 "start_date date, source_file string, line_no int, line string")
    got = [r.status for r in validate_trip_lines(rows).orderBy("line_no").collect()]
    assert got == ["ok", "ok", *["not_object"] * 6, "ok", "bad_timestamp", "bad_duration"]


def test_line_numbers_hold_when_a_file_is_read_in_several_splits(spark, tmp_path):
    folder = tmp_path / "start_date=2026-06-03"
    folder.mkdir()
    lines = [f'{{"trip_id": {i}}}' if i % 7 else "" for i in range(5000)]
    (folder / "part-00000-000.json").write_bytes("\n".join(lines).encode())
    (folder / "part-00001-000.json").write_bytes(b"first\r\nsecond\r\n")
    (folder / "part-00002-000.json").write_bytes(b"")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000b")
    try:
        read = read_trip_line_files(spark, str(tmp_path), [dt.date(2026, 6, 3), dt.date(2026, 6, 4)])
        assert read.rdd.getNumPartitions() > 1
        got = {(r.source_file[-15:-9], r.line_no, r.line) for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {("-00000", i + 1, t) for i, t in enumerate(lines)} | {("-00001", 1, "first"), ("-00001", 2, "second")}


def test_empty_key_list_gives_one_global_mean_even_without_rows(spark):
    trips = spark.createDataFrame([(1.0,), (None,), (3.0,)], "duration_sec double")
    assert [tuple(r) for r in mean_duration(trips, []).collect()] == [(2.0,)]
    assert [tuple(r) for r in mean_duration(trips.limit(0), []).collect()] == [(None,)]


def test_rewriting_a_day_without_rows_clears_it(spark, tmp_path):
    schema = "start_date date, v int"
    store = DayStore(spark, str(tmp_path / "t"), spark.createDataFrame([], schema).schema)
    day, other = dt.date(2026, 4, 1), dt.date(2026, 4, 2)
    store.write_days(spark.createDataFrame([(day, 1), (day, 1), (other, 2)], schema))
    assert sorted(tuple(r) for r in store.read().collect()) == [(day, 1), (other, 2)]
    store.write_day(spark.createDataFrame([], schema), day)
    assert [tuple(r) for r in store.read().collect()] == [(other, 2)]
    assert store.read_days([day, dt.date(2026, 4, 3)]).count() == 0


def test_missing_registry_reads_empty_and_snapshots_replace_atomically(spark, tmp_path):
    store = RegistryStore(spark, str(tmp_path / "registry"))
    assert store.read().count() == 0
    ts = dt.datetime(2026, 4, 1, 8, 0, 0, 123456)
    store.replace(spark.createDataFrame([("r1", ts), (None, None)], REGISTRY))
    store.replace(spark.createDataFrame([("r1", ts), ("r2", ts)], REGISTRY))
    assert store.committed_versions() == [1, 2]
    assert sorted(r.user_id for r in store.read().collect()) == ["r1", "r2"]
    assert store.read().where(F.col("user_id") == "r1").first().first_timestamp == ts


def test_rows_are_dealt_out_before_repeats_are_removed(spark, capsys):
    rows = spark.createDataFrame([(n, "x") for n in (1, 2, None)] * 2, "user_id long, zip_code string")
    found = distinct_rows(rows)
    found.explain()
    plan = capsys.readouterr().out
    assert sorted(found.collect(), key=str) == [(1, "x"), (2, "x"), (None, "x")]
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")  # a plan is printed from its end


def test_first_seen_times_are_attached_without_sorting_trips(spark, capsys):
    trips = spark.range(4).selectExpr("string(nullif(id % 3, 0)) AS user_id", "id AS trip_id")
    registry = spark.createDataFrame([("1", dt.datetime(2024, 1, 1)), ("1", dt.datetime(2024, 1, 1)), (None, dt.datetime(2024, 1, 2))], REGISTRY)
    found = attach_first_seen(trips, registry)
    found.explain()
    plan = capsys.readouterr().out
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(0, None), (1, dt.datetime(2024, 1, 1)), (2, None), (3, None)]
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Broadcast" not in plan
