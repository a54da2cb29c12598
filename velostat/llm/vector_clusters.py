"""K-means clusters of embeddings with an exact progressive search for the nearest centroid.

Vectors of whole numbers are taken through a Walsh-Hadamard transform, which
multiplies every squared distance by the vectors' length and gathers what is
coarse in the first coefficients.  Squared differences are added up from coarse
to fine.  A centroid is given up once its sum is above the whole distance of
another one; those that remain finish all coefficients.

Each round reads the vectors once.  Tasks return one sum of vectors per cluster,
so what is shuffled and collected doesn't grow with the table.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.staging import staged
from velostat.llm.workers import ship_package, sliced
from velostat.sources.tables import table_path

# Vectors with a greater component are left out: their squared distances might not fit into 64 bits.
LARGEST = 1 << 24
ASSIGNED = "vec_id long, cluster int, distance long"


@functools.lru_cache(maxsize=4)
def hadamard(width: int) -> np.ndarray:
    """The Walsh-Hadamard matrix whose columns have more and more changes of sign."""
    signs = np.ones((1, 1))
    while len(signs) < width:
        signs = np.block([[signs, signs], [signs, -signs]])
    return signs[:, np.argsort((np.diff(signs, axis=0) != 0).sum(axis=0))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest centroid, of equally near ones the first, and the squared distance."""
    width = vectors.shape[1]
    # Products of such numbers are exact in doubles.
    x, c = ((m.astype(np.float64) @ hadamard(width)).astype(np.int64) for m in (vectors, centroids))
    row, centroid = np.repeat(np.arange(len(x)), len(c)), np.tile(np.arange(len(c)), len(x))
    total, done = np.zeros(len(row), np.int64), 0
    for step in (width // 8, width // 4, width // 2, width):
        total += ((x[row, done:step] - c[centroid, done:step]) ** 2).sum(axis=1)
        done = step
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.flatnonzero(total == np.minimum.reduceat(total, starts)[row])
        least = least[np.diff(row[least], prepend=-1) > 0]  # one for each vector, the first
        if done < width:
            whole = total[least] + ((x[:, done:] - c[centroid[least], done:]) ** 2).sum(axis=1)
            left = total <= whole[row]
            row, centroid, total = row[left], centroid[left], total[left]
    return centroid[least], total[least] // width


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("numbers").flatten().to_numpy().reshape(batch.num_rows, -1)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; those without vectors stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in sliced(batches, 1000):
            if batch.num_rows:
                x = _numbers(batch)
                cluster, _ = nearest(x, centroids)
                np.add.at(sums, cluster, x)
                sizes += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "size", "sums"])

    parts = vectors.select("numbers").mapInArrow(run, "cluster long, size long, sums array<long>")
    means = (parts.select("cluster", "size", F.posexplode("sums").alias("place", "sum")).groupBy("cluster", "place")
             .agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"), F.sum("size").alias("size")))
    moved = centroids.copy()
    for mean in means.collect():  # a number per centroid and component
        moved[mean["cluster"], mean["place"]] = int(mean["sum"]) // mean["size"]
    return moved


def cluster_vectors(vectors: DataFrame, n_clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows of vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    A component x counts as floor(scale * x).  The first centroids are the vectors
    with the smallest SHA-256 of ``seed:id``, in this order.  In each round every
    vector goes to its nearest centroid, which then moves to the mean of its
    vectors, rounded down.  ``distance`` is the squared distance to the final
    centroid; the inertias are its sums over the cluster and over all vectors.

    ``width`` is a power of two from 8 on.  Vectors of another length, with a null
    or non-finite component, or with one beyond LARGEST after scaling are left
    out.  Vectors with a null id are clustered, but start as a centroid only if
    there are too few others.  Fewer vectors than clusters give a cluster each.
    """
    ship_package(vectors.sparkSession)
    usable = (F.size(vector_col) == width) & F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST / scale))
    whole = staged(vectors.where(usable).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(F.col(vector_col), lambda v: F.floor(v.cast("double") * scale)).alias("numbers")), "whole-vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(place.asc_nulls_last(), "numbers").limit(n_clusters).collect()
    centroids = np.array([row["numbers"] for row in first], np.int64).reshape(-1, width)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(whole, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1000):
            if batch.num_rows:
                cluster, distance = nearest(_numbers(batch), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    assigned = staged(whole.mapInArrow(run, ASSIGNED), "clustered-vectors")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    return (assigned.join(F.broadcast(totals), "cluster")  # a row per cluster
            .join(F.broadcast(totals.agg(F.sum("cluster_inertia").alias("inertia"))))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    F.element_at(F.array(*map(F.lit, digests or [""])), F.col("cluster") + 1).alias("centroid_sha256")))


def clusters_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its cluster."""
    return cluster_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
