"""Counting BPE tokens with a deterministic finite-state transducer.

The merge rules are compiled into a transducer over bytes.  Each transition
says by how much the number of tokens changes, so a word's count is the sum
along its path.  States are built when a text first needs them.

Why finitely many states suffice: BPE encodes a prefix of a word to a prefix
of tokens plus one last token, and a token may follow another exactly when
the pair encodes to itself.  A state therefore only holds, for every place
from which a vocabulary entry could still be completed, the last token before
that place and the number of tokens there.

Long texts are cut into chunks that are counted in parallel.  White space ends
every word, so a chunk's map from entry to exit state depends on the entry only
up to its first white space.  The map is kept as that head, the tokens counted
after it, and the open tail; maps of neighbours compose in text order.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.byte_bpe import broadcast_file
from velostat.llm.workers import sliced
from velostat.sources.tables import table_path

CHUNK_CHARS = 65536
TOKEN_LIMIT = 2048
WORD_END = "</w>"
# Built states and counted words are dropped and rebuilt beyond these sizes, to bound a worker's memory.
MAX_STATES = 400_000
MAX_WORDS = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class CountingTransducer:
    """Token counts of single words under merge rules with a word-end mark."""

    def __init__(self, vocabulary: list[str], merges: list) -> None:
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        # Nodes of the vocabulary's trie: following nodes, the token that ends here, tokens that end the word next.
        self.following, self.token, self.closing = [{}], [None], [{}]
        for entry in vocabulary:
            closed = entry.endswith(WORD_END) and entry != WORD_END
            letters = entry.removesuffix(WORD_END) if closed else entry
            node = 0
            for letter in letters[:-1] if closed else letters:
                if letter not in self.following[node]:
                    self.following[node][letter] = len(self.following)
                    self.following.append({})
                    self.token.append(None)
                    self.closing.append({})
                node = self.following[node][letter]
            if closed:
                self.closing[node][letters[-1]] = entry
            else:
                self.token[node] = entry
        self.may_follow: dict[tuple, bool] = {}
        self.reset()

    def reset(self) -> None:
        start = ((0, None, 0),)
        self.numbers, self.states, self.steps, self.ends = {start: 0}, [start], [{}], [{}]

    def _merged(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i)
                           for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _fits(self, before: str | None, token: str) -> bool:
        """Whether the two tokens stay as they are when they are encoded together."""
        pair = before, token
        if pair not in self.may_follow:
            letters = list(token.removesuffix(WORD_END))
            if token != "".join(letters):
                letters[-1] += WORD_END
            self.may_follow[pair] = before is None or self._merged([*before, *letters]) == [before, token]
        return self.may_follow[pair]

    def _build_step(self, state: int, letter: str) -> tuple[int, int]:
        open_places, last = [], None
        for node, before, count in self.states[state]:
            node = self.following[node].get(letter)
            if node is None:
                continue
            if last is None and self.token[node] and self._fits(before, self.token[node]):
                last, emitted = self.token[node], count + 1
            open_places.append((node, before, count))
        target = (*((node, before, count - emitted) for node, before, count in open_places
                    if self.following[node] or self.closing[node]), (0, last, 0))
        if target not in self.numbers:
            self.numbers[target] = len(self.states)
            self.states.append(target)
            self.steps.append({})
            self.ends.append({})
        self.steps[state][letter] = step = self.numbers[target], emitted
        return step

    def _build_end(self, state: int, letter: str) -> int:
        self.ends[state][letter] = emitted = next(
            count + 1 for node, before, count in self.states[state]
            if letter in self.closing[node] and self._fits(before, self.closing[node][letter]))
        return emitted

    def count(self, word: str) -> int:
        """Tokens of a word of byte symbols."""
        if len(self.states) > MAX_STATES:
            self.reset()
        state = total = 0
        for letter in word[:-1]:
            state, emitted = self.steps[state].get(letter) or self._build_step(state, letter)
            total += emitted
        return total + (self.ends[state].get(word[-1]) or self._build_end(state, word[-1]))


class TokenCounter:
    """Token counts of texts under a word-level BPE tokenizer file (lower case, NFC, white space dropped)."""

    def __init__(self, tokenizer: bytes) -> None:
        rules = json.loads(tokenizer)
        special = [t["content"] for t in rules["added_tokens"]]
        self.transducer = CountingTransducer([t for t in rules["model"]["vocab"] if t not in special],
                                             rules["model"]["merges"])
        self.special = re.compile("|".join(map(re.escape, special)))
        self.words = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols, self.counted = byte_symbols(), {}

    def count(self, text: str) -> int:
        """Tokens of a text; a special string in it is one token."""
        if "<|" not in text:
            return self._plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        if not text.isascii():  # a capital sigma becomes the plain small one wherever it stands
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        total = 0
        for word in self.words.findall(text.lower()):
            count = self.counted.get(word)
            if count is None:
                if len(self.counted) > MAX_WORDS:
                    self.counted.clear()
                count = self.counted[word] = self.transducer.count("".join([self.symbols[b] for b in word.encode()]))
            total += count
        return total

    def chunk_map(self, chunk: str, first: bool, last: bool) -> tuple[str, int, str | None]:
        """Head, tokens counted and open tail; the tail is None when no white space ends the head.

        The text's start and end close the first head and the last tail.
        """
        if first and last:
            return "", self.count(chunk), ""
        spaces = [found for c in " \n" for found in (chunk.find(c), chunk.rfind(c)) if found >= 0]
        if not spaces:
            return chunk, 0, None
        low, high = 0 if first else min(spaces), len(chunk) if last else max(spaces)
        return chunk[:low], self.count(chunk[low:high]), chunk[high:]

    def compose(self, left: tuple, right: tuple) -> tuple:
        """The map of two neighbouring chunks taken as one."""
        if left[2] is None:
            return left[0] + right[0], right[1], right[2]
        if right[2] is None:
            return left[0], left[1], left[2] + right[0]
        return left[0], left[1] + self.count(left[2] + right[0]) + right[1], right[2]


@functools.lru_cache(maxsize=2)
def counter_of(tokenizer: bytes) -> TokenCounter:
    return TokenCounter(tokenizer)


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = TOKEN_LIMIT, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_tokens and over_limit.

    Null texts count as empty: no bytes, no tokens.  Ids may be null or repeat;
    other columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = broadcast_file(docs.sparkSession, path)
    text = F.coalesce(F.col(text_col), F.lit(""))
    n_chunks = F.greatest(F.lit(1), F.ceil(F.length("text") / chunk_chars)).cast("int")
    chunks = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                    F.monotonically_increasing_id().alias("row_no"))
        .select("*", n_chunks.alias("n_chunks"), F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_no"))
        .select("doc_id", "row_no", "n_chunks", "chunk_no",
                F.when(F.col("n_chunks") == 1, F.col("text"))
                .otherwise(F.substring("text", F.col("chunk_no") * chunk_chars + 1, F.lit(chunk_chars))).alias("chunk")))

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(tokenizer.value)
        for batch in sliced(batches):
            n, k, texts = (batch.column(i).to_pylist() for i in (2, 3, 4))
            maps = [counter.chunk_map(t, i == 0, i == m - 1) for m, i, t in zip(n, k, texts)]
            heads, counts, tails = zip(*maps) if maps else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(heads, pa.string()),
                 pa.array(counts, pa.int64()), pa.array(tails, pa.string())],
                ["doc_id", "row_no", "n_chunks", "chunk_no", "n_bytes", "head", "counted", "tail"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, so_far, n_bytes = counter_of(tokenizer.value), None, 0
        for batch in sliced(batches):
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                doc_id, _, n, k, size, *chunk = row
                so_far, n_bytes = (counter.compose(so_far, chunk), n_bytes + size) if k else (chunk, size)
                if k == n - 1:
                    head, counted, tail = so_far
                    done.append((doc_id, n_bytes, counted + counter.count(head) + counter.count(tail or "")))
            columns = zip(*done) if done else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_bytes", "n_tokens"])

    mapped = chunks.mapInArrow(map_chunks, "doc_id long, row_no long, n_chunks int, chunk_no int, n_bytes long,"
                                           " head string, counted long, tail string")
    whole = mapped.repartition("row_no").sortWithinPartitions("row_no", "chunk_no")
    return (whole.mapInArrow(scan, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(spark.read.parquet(table_path(tables_dir, "documents")))
