"""Passages that several documents share, found with a sparse suffix array.

Suffixes are kept only where a run of ANCHOR_WORDS words has the least hash of
its neighbourhood, so that equal passages of ``min_words`` words keep a suffix at
the same place.  The suffixes of all documents are sorted across the cluster, and
each is compared with the nearest ones of other documents.  These share the
longest starts; each match is extended to both sides, and matches of enough words
are merged into spans.  Suffixes whose anchor another document has too are sorted
a second time by the words before it, for passages that mostly lie there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.llm.ngrams import blocks, window_hashes, word_hashes
from velostat.llm.staging import staged
from velostat.llm.workers import ship_package, sliced
from velostat.sources.tables import table_path

MIN_WORDS = 50
ANCHOR_WORDS = 20
AS_WRITTEN = np.arange(256, dtype=np.uint8)
SUFFIX = "doc_id long, place int, anchor long, after binary, before binary"
SUFFIX_COLUMNS = ("doc_id", "place", "anchor", "after", "before")
MATCH = "doc_id long, start int, stop int, other_doc_id long"


def anchors(words: np.ndarray, min_words: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the least-hashed runs of words in every window of ``min_words``, and their hashes.

    A run that the text repeats is kept at every place, since others may share only one of them.
    """
    runs = window_hashes(words, anchor_words)
    around = min_words - anchor_words + 1
    if len(runs) < around:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places = np.unique(sliding_window_view(runs, around).argmin(axis=1) + np.arange(len(runs) - around + 1))
    return places, runs[places]


def _binary(rows: np.ndarray) -> pa.Array:
    """Equally long rows of bytes as an Arrow column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _suffixes(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """The kept suffixes: their anchor's hash, and a byte for each word after and before it (0 beyond the text)."""
    reach = min_words - anchor_words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            ids, at = batch.column(0), 0
            for block in blocks(batch.column(1).to_pylist()):
                words, counts = word_hashes(block, AS_WRITTEN)
                found = []
                for own in np.split(words, np.cumsum(counts)[:-1]):
                    places, hashes = anchors(own, min_words, anchor_words)
                    if len(places):
                        marks = np.pad(np.maximum(own >> np.uint64(56), np.uint64(1)).astype(np.uint8), reach)
                        near = sliding_window_view(marks, reach)
                        found.append((np.full(len(places), at), places, hashes.view(np.int64),
                                      near[places + anchor_words + reach], near[places][:, ::-1]))
                    at += 1
                if found:
                    row, places, hashes, after, before = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(row)), pa.array(places, pa.int32()), pa.array(hashes), _binary(after), _binary(before)],
                        ["doc_id", "place", "anchor", "after", "before"])

    return docs.mapInArrow(run, SUFFIX)


def _common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many bytes, from the first on, are the same in both rows and not 0."""
    differs = (one != other) | (one == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), one.shape[1])


def _neighbour_matches(suffixes: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Matches between each suffix and the nearest ones of other documents in its partition's order.

    Rows with a null ``start`` are suffixes: those next to another document's with
    the same anchor, and, as ``edge``, those whose neighbours can lie in another partition.
    """
    def compared(rows: pa.Table, starts: np.ndarray, first: int, stop: int) -> Iterator[pa.RecordBatch]:
        """What the rows from ``first`` to ``stop`` give; ``starts`` has where runs of one document and anchor begin."""
        doc, place, anchor = (rows.column(i).to_numpy() for i in range(3))
        at = np.arange(first, stop)
        run = np.searchsorted(starts, at, side="right")
        one, two = np.tile(at, 2), np.concatenate([starts[run - 1] - 1, np.append(starts, len(doc))[run]])
        there = (two >= 0) & (two < len(doc))
        one, two = one[there], two[there]
        same = anchor[one] == anchor[two]
        one, two = one[same], two[same]
        yield from passed_on(rows.take(pa.array(np.unique(one))), False)
        one, two = np.divmod(np.unique(np.minimum(one, two) * len(doc) + np.maximum(one, two)), len(doc))
        after, before = (np.frombuffer(b"".join(rows.column(i).to_pylist()), np.uint8).reshape(len(doc), -1) for i in (3, 4))
        right, left = (_common(x[one], x[two]) for x in (after, before))
        enough = anchor_words + left + right >= min_words
        one, two, left, right = one[enough], two[enough], left[enough], right[enough]
        one, two = np.concatenate([one, two]), np.concatenate([two, one])
        start, stop = place[one] - np.tile(left, 2), place[one] + anchor_words + np.tile(right, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[one]), pa.array(start, pa.int32()), pa.array(stop, pa.int32()), pa.array(doc[two]),
             *(pa.nulls(len(one), t) for t in (pa.int32(), pa.int64(), pa.binary(), pa.binary())),
             pa.array(np.zeros(len(one), bool))], names)

    def passed_on(rows: pa.Table, edge: bool) -> Iterator[pa.RecordBatch]:
        none, n = pa.nulls(rows.num_rows, pa.int32()), rows.num_rows
        doc, *suffix = rows.columns
        columns = [doc, none, none, pa.nulls(n, pa.int64()), *suffix, pa.array(np.full(n, edge))]
        yield from pa.Table.from_arrays(columns, names).combine_chunks().to_batches()

    def run_starts(rows: pa.Table) -> np.ndarray:
        doc, anchor = rows.column(0).to_numpy(), rows.column(2).to_numpy()
        return np.concatenate([[0], np.flatnonzero((doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1])) + 1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last run, whose next neighbour is still to come, after the one row before it, which is done.
        held, done, begun = None, 0, False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            starts = run_starts(rows)
            if not begun and len(starts) > 1:
                yield from passed_on(rows.slice(0, starts[1] + 1), True)
                begun = True
            if starts[-1] > done:
                yield from compared(rows, starts, done, starts[-1])
            done = min(1, int(starts[-1]))
            held = rows.slice(starts[-1] - done)
        if held is not None:
            yield from compared(held, run_starts(held), done, held.num_rows)
            yield from passed_on(held, True)

    names = ["doc_id", "start", "stop", "other_doc_id", "place", "anchor", "after", "before", "edge"]
    return suffixes.mapInArrow(run, f"{MATCH}, {SUFFIX.split(', ', 1)[1]}, edge boolean")


def _sorted_matches(suffixes: DataFrame, order: tuple[str, ...], min_words: int, anchor_words: int) -> tuple[DataFrame, DataFrame]:
    """Matches between neighbours in an order of all suffixes, and the suffixes whose anchor another document may have."""
    found = staged(_neighbour_matches(suffixes.repartitionByRange(*order).sortWithinPartitions(*order),
                                      min_words, anchor_words), "suffix-matches")
    # Neighbours that lie in two partitions: a few suffixes a partition.
    edges = found.where("edge").select(*SUFFIX_COLUMNS)
    across = _neighbour_matches(edges.coalesce(1).sortWithinPartitions(*order), min_words, anchor_words)
    matches = found.unionByName(across).where("start IS NOT NULL").select("doc_id", "start", "stop", "other_doc_id")
    return matches, found.where("start IS NULL").select(*SUFFIX_COLUMNS)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                      anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """The passages of at least ``min_words`` words that a document shares with another.

    Returns doc_id, start_word, end_word (exclusive), n_words, and other_doc_id,
    the smallest id among the neighbours that hold a part of the passage.  Words
    are compared as written.  Documents that share nothing, null and short texts
    and rows with a null id have no rows; rows that share an id are one document
    and aren't compared.  A text's own repetitions don't count.  Words around an
    anchor are compared by one byte, so one length in about 128 is a word too long.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    suffixes = staged(_suffixes(rows, min_words, anchor_words), "suffixes")
    by_after, shared = _sorted_matches(suffixes, ("anchor", "after", "before", "doc_id"), min_words, anchor_words)
    by_before, _ = _sorted_matches(shared, ("anchor", "before", "after", "doc_id"), min_words, anchor_words)
    matches = by_after.unionByName(by_before).groupBy("doc_id", "start", "stop").agg(F.min("other_doc_id").alias("other_doc_id"))
    in_text = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    spans = (matches.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("opens").over(in_text)))
    return (spans.groupBy("doc_id", "span")
            .agg(F.min("start").alias("start_word"), F.max("stop").alias("end_word"), F.min("other_doc_id").alias("other_doc_id"))
            .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_doc_id"))


def repeated_passages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages that documents share with each other."""
    return repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
