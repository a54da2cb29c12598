"""Near-duplicate documents by a multi-index join of MinHash signatures.

A document's signature has CHUNKS * CHUNK_SYMBOLS MinHash symbols of 16 bits.
If two signatures differ in fewer than 2 * CHUNKS symbols, some chunk differs
in at most one (pigeonhole).  So each chunk is indexed once for every symbol
that may be wrong, leaving that one out, and documents that share such a key
are candidates: no pair below that signature distance is missed.  Candidates
are confirmed on their full shingle sets.

Documents with equal shingle sets are first reduced to one.  Each document is
then compared with one representative, the first document of most of its keys.
That joins most copies of a text with one comparison each.  In keys with many
documents, those outside the largest group are then compared with a sample of
it.  Only pairs that are not yet in one group are left: those of keys with few
documents are listed, so that a pair which shares many keys is confirmed once.
In a key with many, the documents outside its largest group are compared with
all others in blocks, which return one link per document instead of all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.llm.blocks import each_block, roots, strays_in_blocks, to_compare
from velostat.llm.components import connected_components
from velostat.llm.ngrams import LOWERED, blocks, mixed, window_hashes, word_hashes
from velostat.llm.staging import staged, unused_name
from velostat.llm.workers import ship_package, sliced, small_batches
from velostat.sources.tables import table_path

CHUNKS, CHUNK_SYMBOLS = 9, 5
# Keys with more documents than this are compared in blocks of BLOCK documents.
LISTED_PAIRS_UP_TO, BLOCK = 48, 512
# Documents of a large group that others around it are compared with first.
SAMPLED = 64
_DRAW = np.random.default_rng(20)
_XOR = _DRAW.integers(0, 2 ** 32, CHUNKS * CHUNK_SYMBOLS, dtype=np.uint32)
_TIMES = _DRAW.integers(0, 2 ** 31, CHUNKS * CHUNK_SYMBOLS, dtype=np.uint32) * 2 + 1


def shingle_sets(texts: list[str | None], n_words: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a shorter text is one shingle, no words give none."""
    for block in blocks(texts):
        words, counts = word_hashes(block, LOWERED)
        for own in np.split(words, np.cumsum(counts)[:-1]):
            yield np.unique(window_hashes(own, min(n_words, len(own)))) if len(own) else own


def index_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of a shingle set: for each chunk of its signature, one without each symbol."""
    values, low = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(_XOR), 2 ** 32 - 1, np.uint32)
    for start in range(0, len(values), 65536):
        low = np.minimum(low, ((values[start:start + 65536, None] ^ _XOR) * _TIMES).min(axis=0))
    symbols = (low * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(np.uint64).reshape(CHUNKS, CHUNK_SYMBOLS)
    keys = []
    for wrong in range(CHUNK_SYMBOLS):
        packed = np.zeros(CHUNKS, np.uint64)
        for symbol in np.delete(symbols, wrong, axis=1).T:
            packed = packed << np.uint64(16) | symbol
        keys.append(mixed(packed + np.arange(CHUNKS, dtype=np.uint64) * np.uint64(977) + np.uint64(wrong * 7919)))
    return np.concatenate(keys).view(np.int64)


def _signed(docs: DataFrame, n_words: int) -> DataFrame:
    """Rows of doc_id, n_shingles, set_digest and index keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = [(len(s), hashlib.blake2b(s, digest_size=16).digest(), index_keys(s)) if len(s) else (0, None, None)
                    for s in shingle_sets(batch.column(1).to_pylist(), n_words)]
            sizes, digests, keys = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_digest", "keys"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_digest binary, keys array<long>")


def _with_sets(docs: DataFrame, n_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column(1).to_pylist(), n_words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles binary")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose full sets share at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            alike = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                alike.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    with_sets = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")), "a")
                 .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other")), "b"))
    return with_sets.select("a", "b", "one", "other").mapInArrow(run, "a long, b long")


def _similar_in_block(block: pa.Table, percent: int) -> pa.RecordBatch:
    """One link for each document of a block that has any: its id a and the id b that it hangs under."""
    ids, part = (block.column(c).to_numpy() for c in ("doc_id", "part"))
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("shingles")]
    sizes = np.array([len(s) for s in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of two documents or more can be shared.
    common = times > 1
    number, row = (np.cumsum(common) - 1)[shingle], np.repeat(np.arange(len(ids)), sizes)
    number, row = number[common[shingle]], row[common[shingle]]
    order = np.argsort(number, kind="stable")
    number, row, shared, width = number[order], row[order], np.zeros((len(ids), len(ids))), 4096
    for start in range(0, int(common.sum()), width):
        low, high = np.searchsorted(number, [start, start + width])
        holds = np.zeros((len(ids), width), np.float32)
        holds[row[low:high], number[low:high] - start] = 1
        shared += holds @ holds.T
    linked = to_compare(100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared), part)
    under = roots(linked)
    linked = under < np.arange(len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[under[linked]])], ["a", "b"])


def _links(docs: DataFrame, signed: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links a, b that connect all documents with similar shingle sets."""
    linkable = signed.where("doc_id IS NOT NULL AND set_digest IS NOT NULL")
    # Equal sets have equal keys and sizes.  Joins with a written table can be split where one key is very frequent.
    distinct = staged(linkable.groupBy("set_digest").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    indexed = (linkable.join(distinct, ["set_digest", "doc_id"], "left_semi")
               .select("doc_id", "n_shingles", F.explode("keys").alias("key")).dropDuplicates(["doc_id", "key"]))
    shared = staged(indexed.groupBy("key").agg(F.count("*").alias("size"), F.min("doc_id").alias("first")).where("size > 1"), "key-sizes")
    members = staged(indexed.join(shared, "key"), "shared-keys")
    sets = staged(_with_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), n_words), "shingle-sets")

    to_first = (members.where("doc_id <> first").groupBy(F.col("doc_id").alias("b"))
                .agg(F.mode("first", True).alias("a")).select("a", "b"))
    groups = staged(connected_components(_similar(to_first, sets, percent)), "first-groups")
    groups = _joined_by_samples(members, groups, sets, percent)
    same_set = linkable.join(distinct.withColumnRenamed("doc_id", "b"), "set_digest").select(F.col("doc_id").alias("a"), "b")
    return (same_set.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
            .unionByName(_links_between_groups(members, groups, sets, percent)))


def _open_keys(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of keys that hold several groups, with the key's largest group and its number of documents outside that."""
    grouped = staged(members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                     .select("key", "size", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("group")), "grouped-keys")
    in_group = grouped.groupBy("key", "group").agg(F.count("*").alias("n"))
    several = staged(in_group.groupBy("key").agg(F.max_by("group", F.struct("n", "group")).alias("largest"),
                                                 (F.sum("n") - F.max("n")).alias("n_strays")).where("n_strays > 0"), "keys-of-several-groups")
    return grouped.join(several, "key")


def _similar_in_blocks(in_blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b that connect the similar documents of each block."""
    return (in_blocks.join(sets, "doc_id").select("block", "doc_id", "part", "shingles")
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(lambda batches: (_similar_in_block(b, percent) for b in each_block(batches)), "a long, b long"))


def _around_groups(many: DataFrame) -> DataFrame:
    """Each largest group of frequent keys as one key: all documents that share such a key with it, each once.

    ``pairs`` is how many comparisons the document would take part in if each key were compared for itself.
    """
    around = staged(many.groupBy("largest", "doc_id").agg(F.first("group").alias("group"), F.sum("n_strays").alias("pairs")), "around-groups")
    sizes = staged(around.groupBy("largest").agg(F.count("*").alias("size"), F.count_if(F.col("group") != F.col("largest")).alias("n_strays"),
                                                 F.sum("pairs").alias("pairs")), "sizes-around-groups")
    return around.drop("pairs").join(sizes, "largest").withColumn("key", F.col("largest"))


def _joined_by_samples(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The groups after documents of frequent keys were compared with a sample of the largest group around them.

    Copies of one text that differ too much from its first document are like others of its group.
    """
    many = _open_keys(members, groups).where(F.col("size") > LISTED_PAIRS_UP_TO)
    if many.isEmpty():
        return groups
    around = _around_groups(many).withColumn("size", F.lit(SAMPLED))
    in_hash_order = Window.partitionBy("largest").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = around.where("group = largest").withColumn("n", F.row_number().over(in_hash_order)).where(F.col("n") <= SAMPLED).drop("n")
    links = _similar_in_blocks(strays_in_blocks(around, BLOCK, sample), sets, percent)
    return staged(connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))),
                  "sampled-groups")


def _links_between_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b that connect similar documents which share a key but no group yet."""
    still_open = _open_keys(members, groups)
    few = still_open.where(F.col("size") <= LISTED_PAIRS_UP_TO)
    one, other = (few.select("key", F.col("doc_id").alias(d), F.col("n_shingles").alias(n), F.col("group").alias(g))
                  for d, n, g in (("a", "n", "group_a"), ("b", "m", "group_b")))
    alike_in_size = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    pairs = one.join(other, "key").where((F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b")) & alike_in_size)

    # Keys around the same group are compared as one, unless that takes more comparisons.
    many = still_open.where(F.col("size") > LISTED_PAIRS_UP_TO).drop("n_shingles")
    around = _around_groups(many).where("size * n_strays <= pairs").drop("pairs")
    by_key = many.join(around.select("largest").distinct(), "largest", "left_anti")
    in_many = _similar_in_blocks(strays_in_blocks(by_key.unionByName(around), BLOCK), sets, percent)
    return _similar(pairs.select("a", "b").distinct(), sets, percent).unionByName(in_many)


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 5,
                      percent: int = 80) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of distinct ``n_words``-word shingles,
    A-Z lowered, share at least ``percent`` percent of their union.  The component
    is the smallest id reachable by links, and the row with that id is kept.
    Texts that are null or without words are linked with nothing.  Rows that
    share an id count as one document with several texts, and all are kept when
    it is; a row with a null id is linked with nothing and kept.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    with small_batches(docs.sparkSession):
        signed = staged(_signed(docs, n_words), "shingle-signatures")
        components = connected_components(_links(docs, signed, n_words, percent))
    component = F.coalesce("component", "doc_id")
    return (signed.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, of which one document per group of near copies is left.

    Rows whose text is null or has no words stay, as do rows with a null id.
    Rows that share an id stay or go together.
    """
    dropped_id = unused_name(docs, "dropped_id")
    dropped = group_near_copies(docs, id_col, text_col).where("NOT kept").select(F.col("doc_id").alias(dropped_id))
    return docs.join(dropped, F.col(id_col) == F.col(dropped_id), "left_anti")


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies, by shingles of four words."""
    return group_near_copies(spark.read.parquet(table_path(tables_dir, "documents")), n_words=4)
