"""Token ids of a corpus as ORC files in document order.

Documents are range-partitioned by id, encoded, and written one sorted range
per file.  ORC stores the ids with integer run-length encoding; row indexes
and Bloom filters on ``doc_id`` let a reader skip stripes, and stripes can be
read in parallel.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velostat.llm.byte_bpe import broadcast_file
from velostat.llm.workers import sliced
from velostat.session import new_work_dir
from velostat.sources.tables import table_path

END_ID = 2
ORC_OPTIONS = {"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.row.index.stride": "1000"}
FILE_SCHEMA = "doc_id long, n_tokens int, ids array<int>, file_no int"

# When the encoded pieces have more bytes than this together, a worker starts anew, to bound its memory.
MAX_KNOWN_BYTES = 8_000_000
# Pieces that are encoded as one text.
JOINED = 1000


def _cut_pairs() -> np.ndarray:
    """For each two bytes, as one number, whether byte-level tokenizers always end a match between them.

    They do before white space that follows anything else, and between an ASCII
    letter and an ASCII character that is none.  After bytes of other characters
    that holds unless the character is white space itself.
    """
    byte = np.arange(256)
    letter = (byte | 32 >= ord("a")) & (byte | 32 <= ord("z")) & (byte < 128)
    space = (byte == 32) | (byte >= 9) & (byte <= 13)
    printable = (byte > 32) & (byte < 127)
    after_letter = letter[:, None] & (printable & ~letter)[None, :]
    return (after_letter | (printable | (byte >= 128))[:, None] & space[None, :]).ravel()


CUT_PAIRS = _cut_pairs()
# The last two bytes of white space beyond ASCII; a few other characters end alike, and texts aren't cut after these either.
WIDE_SPACES = np.array(sorted({int.from_bytes(c.encode()[-2:]) for c in map(chr, range(128, 0x3001)) if c.isspace()}))


def _piece_bounds(data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start in their UTF-8 bytes, and the end; the texts in ``whole`` are one piece each."""
    cut = np.zeros(len(data) + 1, bool)
    wide = data.astype(np.uint16)
    pairs = wide[:-1] << 8 | wide[1:]
    cut[1:-1] = CUT_PAIRS[pairs]
    after_wide = np.flatnonzero(cut[1:-1] & (data[:-1] >= 128)) + 1
    after_wide = after_wide[after_wide > 1]
    cut[after_wide[np.isin(pairs[after_wide - 2], WIDE_SPACES)]] = False
    for text in np.flatnonzero(whole):
        cut[offsets[text]:offsets[text + 1]] = False
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer file, each distinct piece of text once."""

    def __init__(self, tokenizer: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # A token of a byte-level vocabulary has a character for each byte that it stands for.
        self.n_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.n_bytes[number] = len(token)
        self._forget()

    def _forget(self) -> None:
        """Start without known pieces.  Piece n has ``sizes[n]`` ids from ``starts[n]`` on."""
        self.numbers, self.known_bytes = defaultdict(count().__next__), 0
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(one.ids, np.int32) for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[bytes], special: bool) -> None:
        """Encode new pieces.  Those between white space and anything else are joined, and their ids cut apart by length.

        ``special`` tells whether special strings may be among them; these are encoded alone.
        """
        texts = [piece.decode() for piece in pieces]
        fits = np.array([text[0] in " \n" and not text[-1].isspace() for text in texts], bool)
        if special:
            fits &= [not any(one in text for one in self.special) for text in texts]
        joined, alone = np.flatnonzero(fits), np.flatnonzero(~fits)
        found = self._encoded([texts[n] for n in alone])
        sizes = np.empty(len(pieces), np.int64)
        sizes[alone] = [len(ids) for ids in found]
        n_bytes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        for start in range(0, len(joined), JOINED):
            part = joined[start:start + JOINED]
            found += self._encoded(["".join([texts[n] for n in part])])
            ends = np.searchsorted(np.cumsum(self.n_bytes[found[-1]]), np.cumsum(n_bytes[part]), "right")
            sizes[part] = np.diff(ends, prepend=0)
        order = np.concatenate([alone, joined])
        starts = np.empty(len(pieces), np.int64)
        starts[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.ids = np.concatenate([self.ids, *found])
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])
        self.known_bytes += int(n_bytes.sum())

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each whole text and ``end_id``; null counts as empty, and special strings in a text are special tokens."""
        if self.known_bytes > MAX_KNOWN_BYTES:
            self._forget()
        texts = pc.fill_null(texts.cast(pa.string()), "")
        whole = np.zeros(len(texts), bool)
        for special in self.special:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        lengths = pc.binary_length(texts).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        if not offsets[-1]:
            return pa.array([[end_id]] * len(texts), pa.list_(pa.int32()))
        first = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[first:first + offsets[-1]]
        bounds = _piece_bounds(data, offsets, whole)
        pieces = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.sizes)))[::-1]
        if new:
            self._learn(new, bool(whole.any()))
        numbers = numbers[pieces.indices.to_numpy()]
        sizes = self.sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])]
        text_ends = ends[np.searchsorted(bounds, offsets)]
        ids = np.insert(ids, text_ends[1:], end_id)
        return pa.ListArray.from_arrays(pa.array(text_ends + np.arange(len(text_ends)), pa.int32()), pa.array(ids, pa.int32()))


@functools.lru_cache(maxsize=2)
def encoder_of(tokenizer: bytes) -> PieceEncoder:
    return PieceEncoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending document order.

    Null texts count as empty and hold the end id alone.  Rows with a null id
    come first; rows that share an id stand next to each other in any order.
    Other columns are ignored; an empty table gives files without rows.
    """
    tokenizer = broadcast_file(
        docs.sparkSession, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer.value)
        for batch in sliced(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), encoder.encode(batch.column(1), end_id)], ["doc_id", "ids"])

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "doc_id long, ids array<int>")
     .select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.spark_partition_id().alias("file_no"))
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of doc_id, n_tokens, ids and file_no; filters on doc_id skip files and stripes."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def token_positions(files: DataFrame) -> DataFrame:
    """Where each document lies in the stream of all ids: doc_id, start, n_tokens and ids_crc32.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            ids = [x.values.to_numpy().astype("<u4") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([zlib.crc32(x) for x in ids], pa.int64())], ["doc_id", "file_no", "n_tokens", "ids_crc32"])

    rows = files.select("doc_id", "ids", "file_no").mapInArrow(
        run, "doc_id long, file_no int, n_tokens long, ids_crc32 long")
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    file_starts = (files.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
                   .select("file_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start")))
    before = Window.partitionBy("file_no").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(F.broadcast(file_starts), "file_no")  # a row per file
            .select("doc_id", (F.col("file_start") + F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).alias("start"),
                    "n_tokens", "ids_crc32"))


def document_token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token files and return what they hold for each document."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return token_positions(read_token_files(spark, path))
