"""Tables written once to the shared work folder, so later passes neither recompute nor lose them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from velostat.session import new_work_dir


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until ``frame`` has no such column."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` as Parquet below the shared checkpoint folder and read it back.

    The copy outlives any executor and cuts the lineage.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
