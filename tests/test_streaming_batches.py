"""Streams over input split into several files: batching and order do not matter."""

import datetime as dt

from velostat.operators.aggregation import earliest_per_user
from velostat.operators.projection import user_activity
from velostat.operators.retention import daily_base_rows
from velostat.schemas import REGISTRY, TABLE_SCHEMAS
from velostat.streaming.duration import StreamingDurations
from velostat.streaming.registry import StreamingRegistry


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _landing(spark, tables, tmp_path):
    trips = spark.read.schema(TABLE_SCHEMAS["trips"]).parquet(f"{tables}/trips.parquet")
    landing = str(tmp_path / "landing")
    # Later filing days land first, so late and early records arrive out of order.
    for i, (lo, hi) in enumerate([("2026-05-01", "2026-05-31"), ("2026-04-01", "2026-04-30")]):
        part = trips.where(f"start_date between '{lo}' and '{hi}'")
        part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/batch{i}")
    stream = spark.readStream.schema(TABLE_SCHEMAS["trips"]).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(landing)
    return trips, stream


def test_registry_stream_over_several_batches_equals_batch_merge(spark, small_tables, tmp_path):
    trips, stream = _landing(spark, small_tables, tmp_path)
    job = StreamingRegistry(spark, str(tmp_path / "registry"))
    job.snapshot.replace(spark.createDataFrame([("r000000000001", dt.datetime(2025, 1, 1))], REGISTRY))
    job.run(stream, str(tmp_path / "ckpt"))
    expected = earliest_per_user(
        spark.createDataFrame([("r000000000001", dt.datetime(2025, 1, 1))], REGISTRY).unionByName(user_activity(trips))
    )
    assert _rows(job.read()) == _rows(expected)
    job.run(stream, str(tmp_path / "ckpt"))
    assert _rows(job.read()) == _rows(expected)


def test_duration_stream_over_several_batches_equals_batch_means(spark, small_tables, tmp_path):
    trips, stream = _landing(spark, small_tables, tmp_path)
    job = StreamingDurations(spark, str(tmp_path / "duration"))
    job.run(stream, str(tmp_path / "ckpt"))
    want = {r[:6]: r[6] for r in _rows(daily_base_rows(trips))}
    got = {r[:6]: r[6] for r in _rows(job.read())}
    assert want.keys() == got.keys()
    for key, value in want.items():
        assert (value is None and got[key] is None) or abs(value - got[key]) < 1e-9


def test_retention_stream_over_out_of_order_batches_equals_recomputation(spark, small_tables, tmp_path):
    from velostat.plans.registry import read_registry_table
    from velostat.plans.retention import retention_chain
    from velostat.streaming.retention import StreamingRetention

    trips, stream = _landing(spark, small_tables, tmp_path)
    registry = read_registry_table(spark, small_tables)
    as_of = dt.date(2026, 5, 31)
    job = StreamingRetention(spark, str(tmp_path / "retention"), registry, as_of)
    job.run(stream, str(tmp_path / "ckpt"))
    assert _rows(job.read()) == _rows(retention_chain(trips, registry, as_of))


def test_ingest_stream_writes_each_line_once_across_a_restart(spark, small_tables, tmp_path):
    from velostat.sources.trip_lines import parse_trip_lines
    from velostat.streaming.ingest import StreamingIngest

    lines = spark.read.schema(TABLE_SCHEMAS["trip_lines"]).parquet(f"{small_tables}/trip_lines.parquet")
    landing = tmp_path / "landing"
    halves = [lines.where("start_date <= '2026-06-07'"), lines.where("start_date > '2026-06-07'")]
    job = StreamingIngest(spark, str(tmp_path / "ingest"))
    checkpoint = str(tmp_path / "ckpt")

    def stream():
        return spark.readStream.schema(TABLE_SCHEMAS["trip_lines"]).option("recursiveFileLookup", "true") \
            .parquet(str(landing))

    halves[0].coalesce(1).write.parquet(str(landing / "first"))
    job.run(stream(), checkpoint)
    halves[1].coalesce(1).write.parquet(str(landing / "second"))
    job.run(stream(), checkpoint)
    job.run(stream(), checkpoint)
    assert _rows(job.read()) == _rows(parse_trip_lines(lines))


def test_a_late_trip_corrects_flags_through_the_riders_state_alone(spark, tmp_path):
    """Trips made up for the test: "a" returns after a day, then a trip filed late moves the first day back."""
    from velostat.streaming.common import BATCH
    from velostat.streaming.retention import RETURNS, StreamingRetention

    def trip(number, filed, user, start):
        return (number, dt.date(2024, 1, filed), user, "Subscriber", "1", "2", None, dt.datetime(2024, 1, start, 8), 60.0, None, 1, None, None)

    def land(number, rows):
        spark.createDataFrame(rows, TABLE_SCHEMAS["trips"]).coalesce(1).write.parquet(f"{tmp_path}/landing/{number}")
        stream = spark.readStream.schema(TABLE_SCHEMAS["trips"]).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/landing")
        job = StreamingRetention(spark, f"{tmp_path}/retention", registry, None)  # as after a restart
        job.run(stream, f"{tmp_path}/checkpoint")
        return {(r.user_id, r.start_date.day): r.day_1_retention for r in job.read().collect()}

    registry = spark.createDataFrame([("c", dt.datetime(2023, 5, 1))], REGISTRY)
    first = [trip(1, 10, "a", 10), trip(2, 11, "a", 11), trip(3, 10, "b", 10), trip(4, 11, "b", 11), trip(5, 10, "c", 10), trip(6, 11, "c", 11)]
    assert land(1, first) == {("a", 10): 1, ("a", 11): 0, ("b", 10): 1, ("b", 11): 0, ("c", 10): 0, ("c", 11): 0}
    assert land(2, [trip(7, 12, "a", 5)]) == {("a", 10): 0, ("a", 11): 0, ("a", 12): 0, ("b", 10): 1, ("b", 11): 0, ("c", 10): 0, ("c", 11): 0}
    stored = spark.read.schema(RETURNS).parquet(f"{tmp_path}/retention/returns")
    assert {r.user_id for r in stored.where(f"{BATCH} = 1").collect()} == {"a"}
    assert stored.where("user_id = 'c'").isEmpty()
