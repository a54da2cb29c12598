"""Streaming retention flags.

Spark keeps a state for every rider across micro-batches: the first time seen
and the days ridden that can still make a return.  A batch touches only its own
riders' state.  It stores these riders' returns anew, which also corrects
flags that a late, earlier trip changes, and adds to the stored mean durations.
Reading the flags joins the two, so no batch reads or rewrites earlier days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.functions.dates import calendar_day, cohort_day, days_between
from velostat.operators.joins import unique_registry
from velostat.operators.retention import apply_retention_flags, retention_hits
from velostat.plans.common import LAST_LOADED_DAY, as_date
from velostat.plans.registry import read_registry_table
from velostat.plans.retention import with_pending_flags
from velostat.schemas import RETENTION, RETENTION_LAGS, column_names
from velostat.session import new_work_dir
from velostat.sources.storage import read_parquet_or_empty
from velostat.sources.tables import stream_table
from velostat.streaming.common import BATCH, run_until_caught_up, write_batch
from velostat.streaming.duration import StreamingDurations

RETURNS = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("returns", T.ArrayType(T.StructType([
        T.StructField("cohort_date", T.DateType(), True),
        T.StructField("lag", T.IntegerType(), True),
    ])), True),
    T.StructField(BATCH, T.IntegerType(), True),
])


def rider_states(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Per rider the first time seen and the (filing day, trip day) pairs up to the last lag after it.

    Over a stream these are Spark's keyed state.  Tasks reduce their trips before
    the shuffle, so a very frequent rider costs each of them one row.  Trips later
    than the last lag after the registered time can't be returns and are left out.
    """
    known = unique_registry(registry).select("user_id", F.col("first_timestamp").alias("registered"))
    day, registered_day = calendar_day("start_timestamp"), calendar_day("registered")
    useful = F.col("registered").isNull() | (day <= F.date_add(registered_day, max(RETENTION_LAGS)))
    return (trips.where(F.col("user_id").isNotNull() & F.col("start_timestamp").isNotNull())
            .join(known, "user_id", "left").where(useful)
            .groupBy("user_id")
            .agg(F.least(F.min("start_timestamp"), F.min("registered")).alias("first_timestamp"),
                 F.collect_set(F.struct("start_date", day.alias("trip_day"))).alias("days")))


def returns_of(states: DataFrame) -> DataFrame:
    """Rows of user_id and returns: the cohort days that the rider returned for, with the lag."""
    first_day = calendar_day("first_timestamp")
    lag = lambda day: days_between(day["trip_day"], first_day)
    returned = F.filter("days", lambda day: lag(day).isin(list(RETENTION_LAGS)))
    return states.select("user_id", F.transform(returned, lambda day: F.struct(
        cohort_day(day["start_date"], lag(day)).alias("cohort_date"), lag(day).cast("int").alias("lag"))).alias("returns"))


class StreamingRetention:
    """Stored durations and returns of one stream of trips, and the flags that follow from them."""

    def __init__(self, spark: SparkSession, root: str, registry: DataFrame, as_of: dt.date | None):
        self.spark = spark
        root = root.rstrip("/")
        self.returns = f"{root}/returns"
        self.durations = StreamingDurations(spark, f"{root}/duration")
        self.registry = registry
        self.as_of = as_of

    def run(self, trips_stream: DataFrame, checkpoint: str) -> None:
        """Take in what has arrived, or what is left after a stop."""
        self.durations.run(trips_stream, f"{checkpoint}/durations")
        store = lambda batch, batch_id: write_batch(returns_of(batch), self.returns, batch_id)
        run_until_caught_up(rider_states(trips_stream, self.registry), store, f"{checkpoint}/riders", "rider_returns", "update")

    def read(self) -> DataFrame:
        """The flags as of what was taken in; of a rider's returns those stored last count."""
        stored = read_parquet_or_empty(self.spark, self.returns, RETURNS, "returns")
        latest = stored.groupBy("user_id").agg(F.max_by("returns", BATCH).alias("returns"))
        hits = retention_hits(latest.select("user_id", F.explode("returns").alias("r")).select("user_id", "r.*"))
        rows = with_pending_flags(apply_retention_flags(self.durations.read(), hits, RETENTION_LAGS, self.as_of))
        return rows.select(*column_names(RETENTION))


def streaming_retention_flags(spark: SparkSession, tables_dir: str, as_of=None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep retention flags current as trips stream in (as of the last loaded day)."""
    as_of = as_date(as_of or LAST_LOADED_DAY)
    work = new_work_dir(spark, "stream-retention")
    job = StreamingRetention(spark, f"{work}/retention", read_registry_table(spark, tables_dir), as_of)
    job.run(stream_table(spark, tables_dir, "trips", max_files_per_trigger), f"{work}/checkpoint")
    return job.read()
