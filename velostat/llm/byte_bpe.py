"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until a part is short, the parts are encoded, and neighbours
are joined.  Joining re-encodes only a window around the seam, which grows to
both sides until it ends at places where the split pattern must start a new
match whatever surrounds it.  Tokens outside the window are then final.
Decoding concatenates the bytes of halves in the same way.

A space or line feed after a character that is no white space is such a place:
no alternative of the split pattern has white space after anything else.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.workers import ship_package, sliced
from velostat.sources.tables import table_path

# How texts are split before merging, as the vocabulary was made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
LEAF_TOKENS = 8192
_SEAM = re.compile(r"(?<=\S)[ \n]")


@functools.lru_cache(maxsize=4)
def encoding_of(ranks: bytes) -> tuple[tiktoken.Encoding, list[int]]:
    """The encoder for the text of a rank file, and the bytes that each id stands for."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = [0] * (max(table.values()) + 1)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def _seam_before(text: str, low: int, middle: int) -> int:
    """The last certain start of a match in (low, middle], or low."""
    width = 64
    while True:
        start = max(low, middle - width)
        found = [m.start() for m in _SEAM.finditer(text, start, min(middle + 1, len(text))) if m.start() > low]
        if found or start == low:
            return found[-1] if found else low
        width *= 2


def _seam_after(text: str, middle: int, high: int) -> int:
    """The first certain start of a match in [middle, high), or high."""
    found = _SEAM.search(text, middle, high)
    return found.start() if found else high


def _without(ids: list[int], n_bytes: int, lengths: list[int], at_end: bool) -> list[int]:
    """``ids`` without the tokens of the first or last ``n_bytes`` bytes."""
    n = 0
    while n_bytes > 0:
        n_bytes -= lengths[ids[-1 - n] if at_end else ids[n]]
        n += 1
    return ids[:len(ids) - n] if at_end else ids[n:]


def encode(text: str, encoder: tiktoken.Encoding, lengths: list[int], leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Token ids of a whole text; special strings are ordinary text."""
    def part(low: int, high: int) -> list[int]:
        if high - low <= leaf_chars:
            return encoder.encode_ordinary(text[low:high])
        middle = (low + high) // 2
        left, right = part(low, middle), part(middle, high)
        start, end = _seam_before(text, low, middle), _seam_after(text, middle, high)
        left = _without(left, len(text[start:middle].encode()), lengths, at_end=True)
        right = _without(right, len(text[middle:end].encode()), lengths, at_end=False)
        return left + encoder.encode_ordinary(text[start:end]) + right

    return part(0, len(text))


def decode(ids: list[int], encoder: tiktoken.Encoding) -> bytes:
    """The bytes of a token sequence."""
    if len(ids) <= LEAF_TOKENS:
        return encoder.decode_bytes(ids)
    middle = len(ids) // 2
    return decode(ids[:middle], encoder) + decode(ids[middle:], encoder)


def ranks_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def broadcast_file(spark: SparkSession, path: str):
    """A vocabulary file (about a megabyte) for every executor."""
    ship_package(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and ids, the tokens of the whole text.

    Null texts count as empty and have no tokens.  Ids may be null or repeat;
    other columns are ignored.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_path or ranks_file())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = encoding_of(ranks.value)
        for batch in sliced(batches):
            ids = [np.array(encode(text or "", encoder, lengths), np.int32) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Rows of doc_id and ids with ``decoded``, the bytes that the ids stand for."""
    ranks = broadcast_file(encoded.sparkSession, ranks_path or ranks_file())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = encoding_of(ranks.value)
        for batch in sliced(batches):
            texts = [decode(ids.values.to_numpy().tolist() if ids.is_valid else [], encoder) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document the number of tokens, and digests of the ids and of the text decoded from them."""
    return decode_ids(encode_texts(docs, ranks_path), ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token digests of every document."""
    return token_digests(spark.read.parquet(table_path(tables_dir, "documents")))
