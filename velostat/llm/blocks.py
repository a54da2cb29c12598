"""Comparing all rows of a group with each other, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, by: list[str], id_col: str, block_rows: int, over: int = 1) -> DataFrame:
    """The rows of groups with more than ``over`` rows, once for each block they are compared in.

    A group is cut into parts of about ``block_rows`` rows, and each two parts
    (also a part with itself) meet in one block.  Adds ``part`` and ``block``;
    rows of different parts in a block are to be compared with each other only.
    """
    sizes = rows.groupBy(*by).agg(F.count("*").alias("_size")).where(F.col("_size") > over)
    parts = F.ceil(F.col("_size") / block_rows)
    return (rows.join(sizes, by)
            .withColumn("part", F.pmod(F.xxhash64(id_col), parts).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
            .withColumn("block", F.xxhash64(*by, F.least("part", "_other"), F.greatest("part", "_other")))
            .drop("_size", "_other"))


def strays_in_blocks(rows: DataFrame, block_rows: int, others: DataFrame | None = None) -> DataFrame:
    """Each key's rows outside its largest group, in blocks with all rows of the key, or with its rows in ``others``.

    ``rows`` has key, size, doc_id, group, largest (the key's largest group) and
    n_strays (its rows outside that); size is how many rows there are to compare
    with.  Adds ``block`` and ``part``: 0 for the strays of a block, 1 for the rows
    to compare them with.  While a key has few strays, each of its other rows is in
    one block only.
    """
    def part_of(size):
        return F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(size) / block_rows)).cast("int")

    def every_part(size):
        return F.explode(F.sequence(F.lit(0), (F.ceil(F.col(size) / block_rows) - 1).cast("int")))

    strays = rows.where("group <> largest").withColumns({"stray_part": part_of("n_strays"), "part": F.lit(0)})
    strays = strays.withColumn("row_part", every_part("size"))
    others = (rows if others is None else others).withColumns({"row_part": part_of("size"), "part": F.lit(1)})
    others = others.withColumn("stray_part", every_part("n_strays"))
    return strays.unionByName(others).withColumn("block", F.xxhash64("key", "stray_part", "row_part"))


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one ``block`` after the other, from batches sorted by it."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        block = table.column("block").to_numpy()
        starts = [0, *np.flatnonzero(np.diff(block)) + 1]
        if held and held[0].column("block")[0].as_py() != block[0]:
            yield pa.concat_tables(held).combine_chunks()
            held = []
        for start, stop in zip(starts, starts[1:]):
            yield pa.concat_tables([*held, table.slice(start, stop - start)]).combine_chunks()
            held = []
        held.append(table.slice(starts[-1]))
    if held:
        yield pa.concat_tables(held).combine_chunks()


def to_compare(linked: np.ndarray, part: np.ndarray) -> np.ndarray:
    """``linked`` without the pairs that another block compares, and without the diagonal."""
    if part.min() != part.max():
        linked &= part[:, None] != part[None, :]
    np.fill_diagonal(linked, False)
    return linked


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    low = np.arange(len(linked))
    while len(low):
        lower = np.minimum(low, np.where(linked, low, len(low)).min(axis=1))
        if (lower == low).all():
            break
        low = lower
    return low
