"""Streaming ingestion of raw trip lines.

Each micro-batch of lines is parsed with the same expressions as the batch
ingest; typed trips go to ``start_date=D/batch_id=N`` partitions and lines that
are blank or not JSON objects to a quarantine, both replaced per batch so a
replay after a restart writes every line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.schemas import QUARANTINE, TRIP_RECORD, column_names
from velostat.session import new_work_dir
from velostat.sources.storage import read_parquet_or_empty
from velostat.sources.tables import stream_table
from velostat.sources.trip_lines import parse_trip_lines, quarantined_lines
from velostat.streaming.common import run_until_caught_up, write_batch


class StreamingIngest:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        root = root.rstrip("/")
        self.typed = f"{root}/trips"
        self.quarantine = f"{root}/quarantine"

    def load(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        write_batch(parse_trip_lines(lines), self.typed, batch_id, ["start_date"])
        write_batch(quarantined_lines(lines), self.quarantine, batch_id, ["start_date"])
        lines.unpersist()

    def run(self, lines_stream: DataFrame, checkpoint: str) -> None:
        run_until_caught_up(lines_stream, self.load, checkpoint, "trip_line_ingest")

    def read(self) -> DataFrame:
        df = read_parquet_or_empty(self.spark, self.typed, TRIP_RECORD, "typed trips")
        return df.select(*column_names(TRIP_RECORD))

    def read_quarantine(self) -> DataFrame:
        df = read_parquet_or_empty(self.spark, self.quarantine, QUARANTINE, "quarantine")
        return df.select(*column_names(QUARANTINE))


def streaming_trip_lines_ingest(spark: SparkSession, tables_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse raw trip lines as they land; returns the typed trips written."""
    work = new_work_dir(spark, "stream-ingest")
    ingest = StreamingIngest(spark, f"{work}/ingest")
    ingest.run(stream_table(spark, tables_dir, "trip_lines", max_files_per_trigger), f"{work}/checkpoint")
    return ingest.read()
