"""Streaming registry upserts.

Each micro-batch reduces its trips to the earliest start per rider and stores
that as an upsert batch.  The registry is the stored snapshot merged with all
upsert batches by ``min``, which is idempotent and order-free, so batching and
arrival order never change the result and late records are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.operators.aggregation import earliest_per_user
from velostat.operators.projection import user_activity
from velostat.plans.registry import read_registry_table
from velostat.schemas import REGISTRY, REGISTRY_COLUMNS
from velostat.session import new_work_dir
from velostat.sources.storage import read_parquet_or_empty
from velostat.sources.stores import RegistryStore
from velostat.sources.tables import stream_table
from velostat.streaming.common import run_until_caught_up, write_batch


class StreamingRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = RegistryStore(spark, f"{self.root}/snapshot")
        self.upserts = f"{self.root}/upserts"

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(earliest_per_user(user_activity(batch)), self.upserts, batch_id)

    def run(self, trips_stream: DataFrame, checkpoint: str) -> None:
        run_until_caught_up(trips_stream, self.upsert, checkpoint, "registry_upserts")

    def read(self) -> DataFrame:
        changes = read_parquet_or_empty(self.spark, self.upserts, REGISTRY, "upserts")
        return earliest_per_user(self.snapshot.read().unionByName(changes.select(*REGISTRY_COLUMNS)))


def streaming_registry_update(spark: SparkSession, tables_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the trips into a registry that starts from the stored one."""
    work = new_work_dir(spark, "stream-registry")
    registry = StreamingRegistry(spark, f"{work}/registry")
    registry.snapshot.replace(read_registry_table(spark, tables_dir))
    registry.run(stream_table(spark, tables_dir, "trips", max_files_per_trigger), f"{work}/checkpoint")
    return registry.read()


__all__ = ["StreamingRegistry", "streaming_registry_update"]
