"""Streaming daily mean durations.

Micro-batches store per-day partial sums and counts of each key combination
in ``start_date=D/batch_id=N`` partitions; the mean of a day is the sum of its
partials over the count.  Late records simply add partials to their day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.schemas import DURATION_KEYS
from velostat.session import new_work_dir
from velostat.sources.storage import read_parquet_or_empty
from velostat.sources.tables import stream_table
from velostat.streaming.common import run_until_caught_up, write_batch

PARTIALS = T.StructType(
    [T.StructField(k, T.StringType(), True) for k in DURATION_KEYS]
    + [
        T.StructField("duration_sum", T.DoubleType(), True),
        T.StructField("duration_count", T.LongType(), True),
        T.StructField("start_date", T.DateType(), True),
    ]
)


def partial_durations(trips: DataFrame, keys: Sequence[str] = DURATION_KEYS) -> DataFrame:
    return trips.groupBy("start_date", *keys).agg(
        F.sum("duration_sec").alias("duration_sum"), F.count("duration_sec").alias("duration_count")
    )


def combine_partials(partials: DataFrame, keys: Sequence[str] = DURATION_KEYS) -> DataFrame:
    """Mean per day and key from stored partials; NULL where no duration was seen."""
    totals = partials.groupBy("start_date", *keys).agg(
        F.sum("duration_sum").alias("s"), F.sum("duration_count").alias("n")
    )
    return totals.select(
        "start_date", *keys, F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avg_duration_sec")
    )


class StreamingDurations:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.partials = f"{root.rstrip('/')}/partials"

    def add(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(partial_durations(batch), self.partials, batch_id, ["start_date"])

    def run(self, trips_stream: DataFrame, checkpoint: str) -> None:
        run_until_caught_up(trips_stream, self.add, checkpoint, "duration_partials")

    def read_partials(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.partials, PARTIALS, "duration partials")

    def read(self) -> DataFrame:
        return combine_partials(self.read_partials())


def streaming_daily_duration(spark: SparkSession, tables_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-day mean durations from the trips read as a stream."""
    work = new_work_dir(spark, "stream-duration")
    durations = StreamingDurations(spark, f"{work}/duration")
    durations.run(stream_table(spark, tables_dir, "trips", max_files_per_trigger), f"{work}/checkpoint")
    return durations.read()
