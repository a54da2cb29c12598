"""Document quality from the text and from the site it comes from.

A text classifier gives each document's odds of being good: n-grams that are
significantly more frequent in low-quality or in toxic documents, and a few
measures of the text's form, weighed by logistic regression.  Grouped
aggregation gives the share of good documents per host and per path.  By
empirical Bayes, a path's share is shrunk toward its host's and a host's toward
the corpus's, the more so the fewer documents it has; how much is learned from
how far sites really differ.  The site's odds then replace the corpus's odds
that the text classifier was trained under.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.ngrams import LOWERED, blocks, gram_codes, summed
from velostat.llm.staging import staged, unused_name
from velostat.llm.workers import ship_package, sliced
from velostat.sources.tables import table_path

GRAM, GRAM_BITS = 5, 18
# Training reads about this many labelled documents, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
# An n-gram counts as a sign when it is this many standard deviations more frequent than by chance.
SIGNIFICANT = 5.0
REJECT_BELOW = 0.5
# A prior never counts as more documents than this.
MOST_PRIOR = 1e6


@dataclass
class QualityModel:
    signs: np.ndarray  # n-gram x (low quality, toxic): log-odds where significant, else 0
    weights: np.ndarray  # of text_features, the constant last


def text_features(texts: list[bytes], signs: np.ndarray) -> np.ndarray:
    """Signs of low quality and of toxicity in each text, and measures of its form."""
    codes, starts = gram_codes(texts, GRAM, GRAM_BITS, LOWERED)
    found, size = summed(signs, codes, starts), np.array([max(1, len(t)) for t in texts])
    form = []
    for text in texts:
        words = text.split()
        letters = sum(map(text.count, b"etainos")) + 1
        capitals = sum(map(text.count, (b"E", b"T", b"A", b"I", b"N", b"O", b"S")))
        form.append((capitals / (capitals + letters), 1 - len(set(words)) / max(1, len(words)),
                     sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words))))
    return np.column_stack([found / size[:, None] * 10, np.log1p(found), np.array(form).reshape(-1, 3),
                            np.log(size) / 10, np.ones(len(texts))])


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Newton's method for logistic regression."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0/1, toxic 0/1); good is quality 1 and toxic 0.

    Labels without a quality are left out, and a null toxic counts as 0.
    """
    labels = labels.where("quality IS NOT NULL")
    ship_package(docs.sparkSession)
    share = max_documents / max(1, labels.count())
    chosen = (labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
              .select(F.col("doc_id").alias("_labelled"), (F.col("quality") == 0).cast("int").alias("low"),
                      F.coalesce("toxic", F.lit(0)).alias("toxic")))
    rows = staged(docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
                  .join(chosen, F.col("_id") == F.col("_labelled")).select("text", "low", "toxic"), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, 2 ** GRAM_BITS), np.int64)
        for batch in sliced(batches):
            low, toxic = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            at = 0
            for block in blocks(batch.column(0).to_pylist()):
                codes, starts = gram_codes(block, GRAM, GRAM_BITS, LOWERED)
                for i, one in enumerate(np.split(codes, starts[1:]), at):
                    present = np.unique(one)
                    counts[0, present] += 1
                    counts[1, present] += low[i]
                    counts[2, present] += toxic[i]
                at += len(block)
        gram = counts[0].nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(gram), *map(pa.array, counts[:, gram])], ["gram", "n", "low", "toxic"])

    # At most a row for each hash value comes back.
    found = (rows.mapInArrow(count, "gram long, n long, low long, toxic long").groupBy("gram")
             .agg(F.sum("n").alias("n"), F.sum("low").alias("low"), F.sum("toxic").alias("toxic")).toPandas())
    total = rows.agg(F.count("*").alias("n"), F.avg("low").alias("low"), F.avg("toxic").alias("toxic")).first()
    signs = np.zeros((2 ** GRAM_BITS, 2), np.float32)
    for column, name in enumerate(("low", "toxic")):
        if not total[name]:
            continue
        by_chance = found["n"] * total[name]
        sure = (found[name] - by_chance) / np.sqrt(by_chance * (1 - total[name]) + 1) > SIGNIFICANT
        odds = np.log((found[name] + 0.5) / (found["n"] - found[name] + 0.5)) - np.log(total[name] / (1 - total[name] + 1e-9))
        signs[found["gram"][sure], column] = np.maximum(odds[sure], 0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            x = [text_features(block, signs) for block in blocks(batch.column(0).to_pylist())]
            good = (batch.column(1).to_numpy() == 0) & (batch.column(2).to_numpy() == 0)
            if x:
                yield pa.RecordBatch.from_arrays([pa.array(list(np.concatenate(x))), pa.array(good)], ["x", "good"])

    seen = rows.mapInArrow(features, "x array<double>, good boolean").toPandas()  # about max_documents rows
    if seen["good"].nunique() < 2:  # nothing to tell apart
        return QualityModel(signs, np.zeros(text_features([b""], signs).shape[1]))
    return QualityModel(signs, _fit_logistic(np.stack(seen["x"]), seen["good"].to_numpy(float)))


def text_odds(docs: DataFrame, model: QualityModel, id_col: str, text_col: str, host_col: str, path_col: str) -> DataFrame:
    """Rows of doc_id, host, path and log_odds; null where there is no text to judge."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**GRAM_BITS pairs of numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = batch.column(3).to_pylist()
            odds = [text_features(block, shared.value.signs) @ shared.value.weights for block in blocks(texts)]
            odds = np.clip(np.concatenate(odds), -12, 12) if odds else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(odds, mask=np.array([not t for t in texts], bool))],
                ["doc_id", "host", "path", "log_odds"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(host_col).cast("string").alias("host"),
                       F.col(path_col).cast("string").alias("path"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, host string, path string, log_odds double")


def _shrunk(groups: DataFrame, prior):
    """Each group's share of good documents, shrunk toward ``prior``.

    ``groups`` has n and good.  The prior counts as so many documents as match
    the variance between groups beyond what chance gives (method of moments).
    """
    share, chance = F.col("good") / F.col("n"), prior * (1 - prior)
    weighted = lambda value: F.sum(F.col("n") * value) / F.sum("n")
    found = groups.where("n > 1").agg(weighted((share - prior) ** 2 - chance / F.col("n")).alias("between"),
                                      weighted(chance).alias("chance")).first()
    strength = MOST_PRIOR if found["between"] is None else min(
        MOST_PRIOR, max(1.0, found["chance"] / max(found["between"], 1e-9) - 1))
    return (F.col("good") + strength * prior) / (F.col("n") + strength)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source", path_col: str = "lang") -> DataFrame:
    """One row per input row: doc_id, text_quality, host_quality, path_quality, quality and kept.

    Null hosts and paths are groups of their own.  A null or empty text is
    judged by its site alone and has a null text_quality.  Ids may be null or
    repeat; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    scored = staged(text_odds(docs, model, id_col, text_col, host_col, path_col), "text-odds")
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    odds = lambda share: F.log(share / (1 - share))
    paths = staged(scored.where("log_odds IS NOT NULL").groupBy("host", "path")
                   .agg(F.count("*").alias("n"), F.sum(chance(F.col("log_odds"))).alias("good")), "path-counts")
    overall = F.lit(paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    hosts = staged(hosts.select(F.col("host").alias("_host"), _shrunk(hosts, overall).alias("host_quality")), "host-quality")
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
    paths = paths.select("_host", F.col("path").alias("_path"), "host_quality",
                         _shrunk(paths, F.col("host_quality")).alias("path_quality"))
    site = odds(F.coalesce("path_quality", overall))
    log_odds = F.coalesce(F.col("log_odds") + site - odds(overall), site)
    return (scored.join(paths, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")), "left")
            .select("doc_id", chance(F.col("log_odds")).alias("text_quality"), "host_quality", "path_quality",
                    chance(log_odds).alias("quality"))
            .withColumn("kept", F.col("quality") >= REJECT_BELOW))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that the classifier keeps.

    Rows that share an id stay when one of them is kept.
    """
    kept_id = unused_name(docs, "kept_id")
    kept = score_quality(docs, fit_quality(docs, labels)).where("kept").select(F.col("doc_id").alias(kept_id))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return score_quality(docs, fit_quality(docs, labels))
