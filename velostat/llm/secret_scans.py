"""Finding credentials in texts with one automaton for all rules.

The rules are compiled together into a deterministic automaton that reads a
text's bytes once, from the end, and tells where matches of any rule begin.
Only at these places a small automaton of the rule reads on to the match's end.
Matches of a rule are taken from the left, as long as possible, and never overlap.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.automata import Automaton, compile_patterns
from velostat.llm.workers import ship_package, sliced
from velostat.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match of ``pattern`` counts if ``keep``, where given, matches the same text too."""

    kind: str
    pattern: str
    keep: str | None = None
    any_case: bool = False


_NAMED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
RULES = (
    Rule("assign", _NAMED + "+", _NAMED + "{6,}", any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abeoprs]-[A-Za-z0-9-]+", "xox[abeoprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", "-----BEGIN ([A-Z0-9]+ )*PRIVATE KEY-----"),
    Rule("login_url", r"[a-z]+://[A-Za-z0-9._%+-]+:[A-Za-z0-9._~%!$&*+=-]+@[A-Za-z0-9]"),
)


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.begins = compile_patterns([(r.pattern, r.any_case) for r in rules], anywhere=True, backward=True)
        self.ends = [compile_patterns([(r.pattern, r.any_case), (r.keep or r.pattern, r.any_case)]) for r in rules]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """Start, number of the rule and end of each match that counts, in this order, in bytes."""
        moves, state, accepting, places = self.begins.moves, self.begins.start, self.begins.accepting, []
        for from_end, byte in enumerate(reversed(data), 1):
            state = moves[state | byte]
            if state >= accepting:
                places.append((from_end, state))
        found, free = [], [0] * len(self.ends)
        for from_end, state in reversed(places):
            start, rules = len(data) - from_end, self.begins.ended[state]
            for rule, automaton in enumerate(self.ends):
                if rules >> rule & 1 and start >= free[rule]:
                    free[rule], counts = _longest(automaton, data, start)
                    if counts:
                        found.append((start, rule, free[rule]))
        return found


def _longest(automaton: Automaton, data: bytes, start: int) -> tuple[int, bool]:
    """The end of the longest match from ``start`` on, and whether it counts."""
    moves, state, end, ended = automaton.moves, automaton.start, start, 0
    for place in range(start, len(data)):
        state = moves[state | data[place]]
        if state >= automaton.accepting:
            end, ended = place + 1, automaton.ended[state]
        elif state == automaton.dead:
            break
    return end, bool(ended & 2)


@functools.lru_cache(maxsize=4)
def scanner_of(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _in_characters(spans: list[tuple[int, int, int]], data: bytes) -> list[tuple[int, int, int]]:
    """The spans with their places counted in code points instead of bytes."""
    if data.isascii():
        return spans
    at, characters, places = 0, 0, {}
    for place in sorted({p for start, _, end in spans for p in (start, end)}):
        characters += len(data[at:place].decode())
        at, places[place] = place, characters
    return [(places[start], rule, places[end]) for start, rule, end in spans]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per input row: doc_id and secrets, an array of kind, start and end by start and then rule.

    Places count code points, the end exclusive.  Each rule's matches don't
    overlap; those of different rules may.  Null and empty texts hold none.  Ids
    may be null or repeat; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rules = tuple(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, kinds = scanner_of(rules), [rule.kind for rule in rules]
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in sliced(batches):
            found = []
            for text in batch.column(1):
                data = (text.as_py() or "").encode()
                found.append([(kinds[rule], start, end) for start, rule, end in _in_characters(scanner.spans(data), data)])
            found = [[dict(zip(("kind", "start", "end"), one)) for one in row] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["doc_id", "secrets"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def masked_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES,
                 mark: str = "*") -> DataFrame:
    """Rows of doc_id and text in which every character of a secret is replaced by ``mark``; null texts stay null."""
    ship_package(docs.sparkSession)
    rules = tuple(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = scanner_of(rules)
        for batch in sliced(batches):
            masked = []
            for text in batch.column(1).to_pylist():
                data, parts, at = (text or "").encode(), [], 0
                for start, _, end in _in_characters(scanner.spans(data), data):
                    parts += [text[at:start], mark * (end - max(at, start))]
                    at = max(at, end)
                masked.append("".join([*parts, text[at:]]) if parts else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(masked, pa.string())], ["doc_id", "text"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, text string")


def secret_digests(docs: DataFrame, base: Sequence[str] = ("assign", "access", "hex")) -> DataFrame:
    """Per document the number of secrets of each ``base`` kind, a digest of these, and all secrets as text."""
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(as_text(of_kind(*base)), 256).alias("base_sha256"),
        as_text(F.col("secrets")).alias("spans"))


def secrets_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secret_digests(spark.read.parquet(table_path(tables_dir, "documents")))
