"""Shared pieces of the streaming jobs.

Every stream writes through ``foreachBatch`` into partitions keyed by the batch
id with dynamic overwrite.  A batch replayed after a restart rewrites exactly
its own partitions, so records are counted once; progress lives in the
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from velostat.sources.storage import overwrite_partitions

BATCH = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_columns: list[str] | None = None) -> None:
    """Idempotently store one micro-batch's rows under ``batch_id``."""
    from pyspark.sql import functions as F

    overwrite_partitions(df.withColumn(BATCH, F.lit(batch_id)), root, [*(partition_columns or []), BATCH])


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, name: str, output_mode: str = "append") -> StreamingQuery:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
