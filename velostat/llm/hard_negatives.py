"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Vectors are whole numbers, so scores are exact.  The components of several
candidates are shifted to be positive and packed into separate fields of one
number (Kronecker substitution).  A double holds whole numbers up to 2**53
exactly, so one multiplication per anchor component serves all packed
candidates, and their scores are unpacked from the sum.

Candidates are dealt to blocks of bounded size, and the anchors, a small share
of all rows, are sent to every block.  Each block returns the few best rows per
anchor, so neither pairs nor scores are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.staging import staged
from velostat.llm.workers import ship_package

# Candidates of one block, and anchors that are compared with them at once.
BLOCK, ANCHORS_AT_ONCE = 65536, 128
MOST_SMALL_BLOCKS = 128
EXACT_BITS = 53


class PackedVectors:
    """The rows of a matrix of whole numbers, packed for exact products with others."""

    def __init__(self, x: np.ndarray, largest: int) -> None:
        """``largest`` is the greatest magnitude of a component of the vectors to multiply with."""
        self.n, self.shift, self.other_shift = len(x), -int(x.min()), int(largest)
        x = x + self.shift
        self.sums = x.sum(axis=1)
        self.bits = int(x.shape[1] * int(x.max()) * 2 * largest).bit_length() or 1
        self.exact = self.bits <= EXACT_BITS
        if not self.exact:  # numbers of any length, where doubles are too short
            self.packed = [x.astype(object).T]
            return
        fields = EXACT_BITS // self.bits
        x = np.concatenate([x, np.zeros((-self.n % fields, x.shape[1]), np.int64)])
        packed = sum(x[i::fields] << (self.bits * i) for i in range(fields))
        self.fields, self.packed = fields, packed.T.astype(np.float64)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of every anchor (row) with every packed vector (column)."""
        shifted = anchors + self.other_shift
        if self.exact:
            products = (shifted.astype(np.float64) @ self.packed).astype(np.int64)
            field = (1 << self.bits) - 1
            products = np.stack([products >> (self.bits * i) & field for i in range(self.fields)], axis=2)
            products = products.reshape(len(anchors), -1)[:, :self.n]
        else:
            products = shifted.astype(object) @ self.packed[0]
        # What the two shifts added to each product.
        added = self.other_shift * self.sums.astype(products.dtype) + self.shift * anchors.sum(axis=1, keepdims=True)
        return (products - added).astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` highest allowed scores, of equal ones the first."""
    places = np.flatnonzero(allowed)
    if len(places) > n:
        own = scores[places]
        least = np.partition(own, len(own) - n)[len(own) - n]
        above = places[own > least]
        places = np.concatenate([above, places[own == least][:n - len(above)]])
    return places[np.lexsort((places, -scores[places]))]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _compared(candidates: DataFrame, anchors: DataFrame, blocks: DataFrame, largest: int, names: list[str],
              select: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], list[tuple]]) -> DataFrame:
    """What ``select`` finds for each anchor in each block of candidates, as columns of whole numbers.

    It gets the anchor's columns, and the ids, labels and scores of the block's
    candidates in ascending order of ids.
    """
    dealt = (candidates.join(F.broadcast(blocks), "width")
             .withColumn("block", F.concat_ws("-", "width", F.pmod(F.xxhash64("vec_id"), "blocks"))))
    sent = (anchors.join(F.broadcast(blocks), "width")
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("block", F.concat_ws("-", "width", "block")))
    extra = [c for c in anchors.columns if c not in candidates.columns]
    columns = ["block", "is_anchor", "vec_id", "label", "numbers", *extra]
    rows = (dealt.withColumns({"is_anchor": F.lit(False)} | {c: F.lit(None).cast(anchors.schema[c].dataType) for c in extra})
            .select(columns).unionByName(sent.withColumn("is_anchor", F.lit(True)).select(columns)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, packed = [], None, None
        for table in _runs(batches):
            if table.column("block")[0].as_py() != block:
                held, block, packed = [], table.column("block")[0].as_py(), None
            if not table.column("is_anchor")[0].as_py():
                held.append(table)
                continue
            if packed is None and held:
                own = pa.concat_tables(held).combine_chunks()
                ids, labels = own.column("vec_id").to_numpy(), own.column("label").to_numpy()
                packed, held = PackedVectors(_matrix(own.column("numbers").combine_chunks()), largest), []
            if packed is None:
                continue
            found = []
            for start in range(0, table.num_rows, ANCHORS_AT_ONCE):
                part = table.slice(start, ANCHORS_AT_ONCE)
                scores = packed.scores(_matrix(part.column("numbers").combine_chunks()))
                for anchor, own_scores in zip(part.drop_columns(["numbers"]).to_pylist(), scores):
                    found += select(anchor, ids, labels, own_scores)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], names)

    order = "block", "is_anchor", "vec_id"
    return rows.repartition("block").sortWithinPartitions(*order).mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches cut where the block or the kind of row changes."""
    for batch in batches:
        if batch.num_rows:
            kind = pc.binary_join_element_wise(batch.column("block"), batch.column("is_anchor").cast(pa.string()), " ")
            ends = pc.run_end_encode(kind).run_ends.to_pylist()
            for start, end in zip([0, *ends], ends):
                yield pa.Table.from_batches([batch.slice(start, end - start)])


def _first(rows: DataFrame, by: list[str], score: str, other: str, n: int) -> DataFrame:
    """The ``n`` best rows of each group, with their rank; at most n rows a block come in."""
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, n_positives: int = 5, n_negatives: int = 10,
                        between: tuple[int, int] = (30, 90), id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """Rows of anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    A component x counts as floor(scale * x), and rows score by their inner
    product with the anchor, of equal scores the smaller id first.  An anchor's
    positives are its best ``n_positives`` other rows of the same label.  For
    each of them the best ``n_negatives`` rows of other labels are returned whose
    score lies ``between`` these percentages of the positive's.

    Rows with a null id, label or vector, with a null or non-finite component, or
    without components take no part, nor do vectors so long that a score may not
    fit into 64 bits.  Vectors of different lengths have no score.  Of rows that
    share an id none is a positive of the other, and anchors that share one are
    searched as one.  Labels are whole numbers.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("chosen"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    length = F.aggregate("x", F.lit(0.0), lambda total, v: total + F.pow(F.abs(v.cast("double")) * scale + 1, F.lit(2.0)))
    rows = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0) & finite)
            .where(length < 2.0 ** 62)
            .select("vec_id", "label", "chosen", F.size("x").alias("width"),
                    F.transform("x", lambda v: F.floor(v.cast("double") * scale)).alias("numbers")))
    rows = staged(rows, "whole-vectors")
    candidates, anchors = rows.drop("chosen"), rows.where("chosen").drop("chosen")
    # About as many anchors are sent as there are candidates, and more only where blocks would grow too large.
    size, chosen = F.count("*"), F.count_if("chosen")
    blocks = rows.groupBy("width").agg(
        F.greatest(F.ceil(size / BLOCK), F.least(F.lit(MOST_SMALL_BLOCKS), F.floor(size / F.greatest(chosen, F.lit(1))))).cast("int").alias("blocks"))
    blocks = staged(blocks, "vector-blocks")  # a row per length
    largest = anchors.agg(F.max(F.greatest(F.array_max("numbers"), -F.array_min("numbers")))).first()[0] or 1

    def positives(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        places = best(scores, (labels == anchor["label"]) & (ids != anchor["vec_id"]), n_positives)
        return [(anchor["vec_id"], int(ids[p]), int(scores[p])) for p in places]

    found = _compared(candidates, anchors, blocks, largest, ["anchor_id", "positive_id", "positive_score"], positives)
    found = staged(_first(found, ["anchor_id"], "positive_score", "positive_id", n_positives).drop("rank"), "positives")
    goals = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("goals"))  # few an anchor
    low, high = between

    def negatives(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        rows, other = [], labels != anchor["label"]
        for goal in anchor["goals"]:
            least, most = -(-low * goal // 100), high * goal // 100
            places = best(scores, other & (scores >= least) & (scores <= most), n_negatives)
            rows += [(anchor["vec_id"], goal, int(ids[p]), int(scores[p])) for p in places]
        return rows

    near = _compared(candidates, anchors.join(goals, "vec_id"), blocks, largest,
                     ["anchor_id", "positive_score", "negative_id", "negative_score"], negatives)
    near = _first(near, ["anchor_id", "positive_score"], "negative_score", "negative_id", n_negatives)
    return found.join(near, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
