"""Deleting riders who ask to be forgotten from every stored output.

Only the partitions that hold rows of such a rider are rewritten.  The registry
keeps its history: each older snapshot is rewritten without these riders too, so
that past dates can still be run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from velostat.session import new_work_dir
from velostat.sources import storage
from velostat.sources.stores import DayStore, RegistryStore, RetentionStore

REPORT = "store string, stage int, partition_date date, deleted_rows long, kept_rows long"
# Every requested rider sets one bit of so many words of 64 bits.
WORDS = 1 << 18
# Kept rows are written back in parts of this size; in memory they take about ten times as much.
PART_BYTES = 16 << 20


def _word(rider: str) -> Column:
    return F.shiftright(F.xxhash64(rider), 6).bitwiseAND(WORDS - 1)


def mark_forgotten(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``forgotten``: whether a row's rider is among the requested ones.

    Spaces around a user_id don't count, but case does.  A NULL user_id belongs to no request.
    Most rows are told apart by a bit that their rider's hash names.  These bits fit into every
    task, however many riders ask, so that only rows whose bit is set are joined with the requests.
    """
    asked = requests.select(F.trim("user_id").alias("asked")).where("asked IS NOT NULL").distinct()
    bits = asked.groupBy(_word("asked").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(xxhash64(asked) & 63)))").alias("bits"))
    rider = rows.withColumn("rider", F.trim("user_id"))
    looked_up = rider.join(F.broadcast(bits), _word("rider") == F.col("word"), "left").withColumn(
        "maybe", F.expr("rider IS NOT NULL AND bits IS NOT NULL AND getbit(bits, int(xxhash64(rider) & 63)) = 1"))
    others = looked_up.where("NOT maybe").select(*rows.columns, F.lit(False).alias("forgotten"))
    joined = looked_up.where("maybe").join(asked, F.col("rider") == F.col("asked"), "left")
    return others.unionByName(joined.select(*rows.columns, F.col("asked").isNotNull().alias("forgotten")))


def _without(rows: DataFrame, requests: DataFrame) -> DataFrame:
    return mark_forgotten(rows, requests).where("NOT forgotten").drop("forgotten")


def _counts(marked: DataFrame, *by: str) -> list[Row]:
    """Deleted and kept rows of each partition that has rows to delete: at most one row a partition."""
    return (marked.groupBy(*by).agg(F.count_if("forgotten").alias("deleted_rows"), F.count_if(~F.col("forgotten")).alias("kept_rows"))
            .where("deleted_rows > 0").collect())


def _rewrite(rows: DataFrame, requests: DataFrame, touched, write: Callable[[DataFrame], object]) -> None:
    """Write the rows to keep of the touched partitions.

    They lie in the partitions that they replace, so they are written elsewhere first.
    Rows stay together by day on the way, so ``write`` needn't deal them out again.
    It is given them in small parts, which tasks can sort by day in memory.
    """
    spark, copy = rows.sparkSession, new_work_dir(rows.sparkSession, "kept-rows")
    _without(rows.where(touched), requests).write.option("parquet.block.size", PART_BYTES).parquet(copy)
    in_parts = spark.newSession()
    in_parts.conf.set("spark.sql.files.maxPartitionBytes", PART_BYTES)
    write(storage.load(in_parts, copy, rows.schema))
    storage.remove_own_folder(spark, copy)


def forget_in_days(store: DayStore, requests: DataFrame) -> list[Row]:
    """Delete the requested riders from a table by day; returns start_date, deleted_rows and kept_rows of each day rewritten."""
    rows = store.read()
    counts = _counts(mark_forgotten(rows, requests), "start_date")
    if counts:
        _rewrite(rows, requests, F.col("start_date").isin([r["start_date"] for r in counts]), store.write_back)
        store.clear_days(r["start_date"] for r in counts if not r["kept_rows"])
    return counts


def forget_in_stages(store: RetentionStore, requests: DataFrame) -> list[Row]:
    """Delete the requested riders from all retention stages; returns the counts of each stage and day rewritten."""
    rows = store.read_all()
    counts = _counts(mark_forgotten(rows, requests), "stage", "start_date")
    if counts:
        touched = F.lit(False)
        for stage in {r["stage"] for r in counts}:
            touched |= (F.col("stage") == stage) & F.col("start_date").isin([r["start_date"] for r in counts if r["stage"] == stage])
        _rewrite(rows, requests, touched, store.write_back)
        for r in counts:
            if not r["kept_rows"]:
                store.write_stage(storage.empty_frame(store.spark, store.schema), r["stage"], r["start_date"])
    return counts


def forget_in_registry(store: RegistryStore, requests: DataFrame) -> list[Row]:
    """Delete the requested riders from the registry and its older snapshots; returns the counts of the current one."""
    registry = store.read()
    counts = _counts(mark_forgotten(registry, requests))
    if counts:
        store.replace(_without(registry, requests))
    store.rewrite_older_snapshots(lambda snapshot: _without(snapshot, requests))
    return counts


def forget_riders(requests: DataFrame, registry: RegistryStore, trips: DayStore, durations: DayStore,
                  retention: RetentionStore) -> DataFrame:
    """Delete all rows of the riders in ``requests`` (column user_id) and report where they were.

    Returns one row for each store, stage and day that held such rows: store, stage
    (NULL but for retention), partition_date (NULL for the registry), deleted_rows and
    kept_rows.  Other days and stages are not touched.  The same requests again delete
    nothing, and a run that was stopped is finished by running it again.
    ``requests`` must not be read from these stores, as their files are replaced meanwhile.
    """
    report = [("trips", None, r["start_date"], r["deleted_rows"], r["kept_rows"]) for r in forget_in_days(trips, requests)]
    report += [("duration", None, r["start_date"], r["deleted_rows"], r["kept_rows"]) for r in forget_in_days(durations, requests)]
    report += [("retention_state", r["stage"], r["start_date"], r["deleted_rows"], r["kept_rows"])
               for r in forget_in_stages(retention, requests)]
    report += [("registry", None, None, r["deleted_rows"], r["kept_rows"]) for r in forget_in_registry(registry, requests)]
    return requests.sparkSession.createDataFrame(report, REPORT)
