"""Near-duplicate embeddings through a pivot-permutation index.

Every vector is described by the reference vectors (pivots) that are nearest to
it.  Vectors as close as near-duplicates share most of them, so the inverted
lists are kept for every SHARED of a vector's NEAREST pivots, and vectors that
meet in a list share at least that many.  Their cosine is then computed.
Pivots lie apart from each other: a large group of near-duplicates would otherwise
hold many of them, and its members' nearest pivots would differ by chance.

A list is compared in blocks, each pair in the one list named after the first
pivots it shares.  A block returns the number of links of each vector and one
link per vector that keeps the block's groups together, never all pairs.  Equal
vectors are reduced to one beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.blocks import each_block, in_blocks, roots, to_compare
from velostat.llm.components import connected_components
from velostat.llm.staging import staged
from velostat.llm.workers import ship_package
from velostat.sources.tables import table_path

NEAREST, SHARED = 6, 3
LEAST_PIVOTS = 64
# Candidates looked at for each pivot, and the cosine above which one is too near to a chosen pivot.
CANDIDATES, TOO_NEAR = 4, 0.8
BLOCK = 1024


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pivots_apart(candidates: np.ndarray, n_pivots: int) -> np.ndarray:
    """The first ``n_pivots`` directions of which none is very near to an earlier one."""
    directions = candidates / np.linalg.norm(candidates, axis=1, keepdims=True)
    pivots, n = np.empty((min(n_pivots, len(directions)), directions.shape[1])), 0
    for direction in directions:
        if n < len(pivots) and not (pivots[:n] @ direction > TOO_NEAR).any():
            pivots[n] = direction
            n += 1
    return pivots[:n]


def _pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The pivots for each length of vectors, about the root of the number of these."""
    vectors = vectors.select(F.size("embedding").alias("width"), F.xxhash64("vec_id").alias("place"), "embedding")
    sizes = vectors.groupBy("width").agg(F.count("*").alias("size"))
    n_pivots = F.greatest(F.lit(LEAST_PIVOTS), F.floor(F.sqrt("size")))
    drawn = (vectors.join(F.broadcast(sizes), "width")
             .where(F.pmod("place", F.lit(1 << 30)) < CANDIDATES * n_pivots / F.col("size") * (1 << 30))
             .select("width", "place", "embedding", n_pivots.alias("n_pivots")).collect())
    pivots = {}
    for width, rows in groupby(sorted(drawn), key=lambda r: r["width"]):
        rows = list(rows)
        apart = pivots_apart(np.array([r["embedding"] for r in rows], np.float64), rows[0]["n_pivots"])
        # Very few pivots are filled up with zeros, which all vectors share.
        pivots[width] = np.pad(apart, ((0, max(0, NEAREST - len(apart))), (0, 0)))
    return pivots


def _listed(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Rows of vec_id, label, pivots (the nearest, in the order of their numbers) and embedding."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                widths, near = pc.list_value_length(batch.column(1)).to_numpy(), np.empty((batch.num_rows, NEAREST), np.int32)
                for width in np.unique(widths):
                    own = np.flatnonzero(widths == width)
                    x = _matrix(batch.column(1).take(pa.array(own))).astype(np.float64)
                    near[own] = np.argsort(-(x @ shared.value[width].T), axis=1, kind="stable")[:, :NEAREST]
                near = pa.array(list(np.sort(near, axis=1)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), near, batch.column(1)],
                                                 ["vec_id", "label", "pivots", "embedding"])

    return vectors.select("vec_id", "embedding", "label").mapInArrow(
        run, "vec_id long, label string, pivots array<int>, embedding array<double>")


def _block_links(block: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, their number of links and the id that each hangs under, for the vectors of one block that have links."""
    ids, part, copies = (block.column(c).to_numpy() for c in ("vec_id", "part", "copies"))
    near, x, cell = (_matrix(block.column(c).combine_chunks()) for c in ("pivots", "embedding", "cell"))
    norms, cell = np.linalg.norm(x, axis=1), cell[0]
    # A pair that shares an earlier pivot besides the list's own is counted in another list.
    earlier = np.where((near < cell[-1]) & ~np.isin(near, cell), near, -1)
    marks = np.zeros((len(ids), cell[-1] + 2), np.float32)
    np.put_along_axis(marks, earlier, 1, axis=1)
    marks[:, -1] = 0
    if marks.all(axis=0).any():  # as in most lists of a large group
        return ids[:0], copies[:0], ids[:0]
    linked = x @ x.T / np.outer(norms, norms) >= least
    linked = to_compare(linked & (marks @ marks.T == 0), part)
    rows = np.flatnonzero(linked.any(axis=1))
    linked = linked[np.ix_(rows, rows)]
    return ids[rows], linked @ copies[rows], ids[rows][roots(linked)]


def group_near_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                       label_col: str = "label") -> DataFrame:
    """One row per input row: vec_id, n_links, component_id and kept.

    Vectors of the same label and length are linked when their cosine is at least
    ``least``; the component is the smallest id reachable by links.  Null or zero
    vectors, vectors with null or non-finite numbers, and rows with a null label or
    id are linked with nothing.  Rows that share an id count as different vectors of
    one component.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    numbers = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                          numbers.alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                        & F.exists("embedding", lambda v: v != 0))
    # Vectors of different lengths have no cosine.
    usable = usable.withColumn("label", F.concat_ws(" ", F.size("embedding"), "label"))
    distinct = staged(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
                      "distinct-vectors")

    names = combinations(range(NEAREST), SHARED)
    cells = F.array(*[F.array(*[F.col("pivots")[i] for i in name]) for name in names])
    listed = staged(_listed(distinct, _pivots(distinct)).join(distinct.select("vec_id", "label", "copies"), ["vec_id", "label"]),
                    "pivot-lists")
    lists = listed.select("vec_id", "label", F.explode(cells).alias("cell"))
    blocks = in_blocks(lists, ["label", "cell"], "vec_id", BLOCK).join(listed, ["vec_id", "label"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in each_block(batches):
            found = _block_links(block, least)
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in found], ["a", "n_links", "b"])

    found = staged(blocks.select("block", "vec_id", "part", "copies", "pivots", "embedding", "cell")
                   .repartition("block").sortWithinPartitions("block")
                   .mapInArrow(compare, "a long, n_links long, b long"), "vector-links")
    copies = usable.join(distinct.withColumnRenamed("vec_id", "b"), ["label", "embedding"]).select(F.col("vec_id").alias("a"), "b", "copies")
    copies = staged(copies, "equal-vectors")
    components = connected_components(found.select("a", "b").unionByName(copies.select("a", "b")))
    counts = (copies.join(found.groupBy(F.col("a").alias("b")).agg(F.sum("n_links").alias("n")), "b", "left")
              .groupBy(F.col("a").alias("vec_id")).agg(F.max(F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def near_vectors_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its group of near-duplicates."""
    return group_near_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
