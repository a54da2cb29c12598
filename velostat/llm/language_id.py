"""Language identification with error-correcting output codes.

Every language gets a codeword, and one binary classifier per bit predicts
that bit from hashed byte n-grams.  A text is given the language whose codeword
has the least logistic loss against all predicted margins, so that single
wrong bits are corrected.  A text whose second-best codeword comes close is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.ngrams import LETTERS, blocks, gram_codes, summed
from velostat.llm.workers import ship_package, sliced
from velostat.sources.tables import table_path

GRAM, GRAM_BITS = 3, 15
# Training reads about this many documents of each language, chosen by a hash of their ids.
DOCUMENTS_PER_LANGUAGE = 2000
AMBIGUOUS_BELOW = 0.75
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


def codewords(n_languages: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 for each language.

    Up to five languages take every possible split once; more take the best of
    some random codes by the least distance between two rows.
    """
    if n_languages <= 5:
        splits = np.arange(1, 2 ** max(0, n_languages - 1))
        return 1 - 2 * (splits[None, :] >> np.arange(n_languages)[:, None] & 1)
    draw, n_bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n_languages)))
    codes = [draw.choice([-1, 1], (n_languages, n_bits)) for _ in range(50)]
    closeness = [np.max(c @ c.T - 2 * n_bits * np.eye(n_languages)) for c in codes]
    return codes[int(np.argmin(closeness))]


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit
    weights: np.ndarray  # n-gram x bit: log-odds of +1

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The place of each text's language in ``languages``, and its probability among them."""
        codes, starts = gram_codes(texts, GRAM, GRAM_BITS, LETTERS)
        # The root keeps the margins of long texts, whose n-grams aren't independent, within reason.
        margins = summed(self.weights, codes, starts) / np.sqrt(np.diff([*starts, len(codes)]))[:, None]
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None, :, :]).sum(axis=2)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        return best, chance[np.arange(len(texts)), best]


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows whose language is not null; n-grams are counted on the executors."""
    ship_package(labelled.sparkSession)
    labelled = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
                               ).where("lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((2 ** GRAM_BITS, 0), np.float32))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(per_language / sizes[lang]))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 2 ** GRAM_BITS), np.int64)
        for batch in sliced(batches):
            langs = np.array([languages.index(x) for x in batch.column(1).to_pylist()])
            at = 0
            for block in blocks(batch.column(0).to_pylist()):
                codes, starts = gram_codes(block, GRAM, GRAM_BITS, LETTERS)
                rows = np.repeat(langs[at:at + len(block)], np.diff([*starts, len(codes)]))
                counts += np.bincount(rows << GRAM_BITS | codes, minlength=counts.size).reshape(counts.shape)
                at += len(block)
        lang, gram = counts.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(gram, pa.int32()),
                                          pa.array(counts[lang, gram])], ["lang", "gram", "n"])

    # At most a row for each language and hash value comes back.
    found = (labelled.where(draw < share[F.col("lang")]).select("text", "lang")
             .mapInArrow(count, "lang int, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((len(languages), 2 ** GRAM_BITS), 0.5)
    counts[found["lang"], found["gram"]] += found["n"]
    shares, codes = counts / counts.sum(axis=1, keepdims=True), codewords(len(languages))
    weights = [np.log(shares[bit > 0].mean(axis=0)) - np.log(shares[bit < 0].mean(axis=0)) for bit in codes.T]
    return LanguageModel(languages, codes, np.array(weights, np.float32).reshape(-1, 2 ** GRAM_BITS).T.copy())


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, lang_pred, score (0 to 1) and ambiguous.

    ``score`` is the chance of the predicted language among those learned.  A
    text that is null or has no letter is ``und`` with the score 0, as is every
    text when no language was learned.  Only the text is looked at.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**GRAM_BITS numbers a bit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in sliced(batches):
            texts = batch.column(1).to_pylist()
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            spoken = [i for i, t in enumerate(texts) if t and _LETTER.search(t)] if len(names) > 1 else []
            at = 0
            for block in blocks([texts[i] for i in spoken]):
                rows = spoken[at:at + len(block)]
                best[rows], score[rows] = shared.value.predict(block)
                at += len(block)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
            .withColumn("ambiguous", F.col("score") < AMBIGUOUS_BELOW))


def held_out(doc_id):
    """Whether a document is kept from training: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                                                 "score", "ambiguous")
