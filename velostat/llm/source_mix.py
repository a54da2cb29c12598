"""Mixing sources to target weights by fitting each source's word budget exactly.

Documents are counted by exact length per source.  A source's target is first
met with whole copies of everything it has, then with a proportional share of
each length, up to several times the longest document short of the target.  A
bounded knapsack over the lengths left fills what is open.  The chosen number of documents of each length is then taken
in a seeded order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.llm.staging import staged, unused_name
from velostat.llm.workers import ship_package
from velostat.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2
# Budgets up to this size are met as closely as any choice of documents can.
KNAPSACK_WORDS = 100_000
# Documents of one source and length are ordered within this many parts, so a
# hot length is never sorted in one task.
ORDER_PARTS = 64


def source_targets(sizes: DataFrame, weights: tuple = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Words each source should give: source, source_size, target.

    ``sizes`` has source and size.  Sources in code-point order, null last,
    take the weights in turn and share ``share`` times all words.  A target
    stops at ``max_copies`` times its source's words, and the excess goes to
    the others by weight.
    """
    listed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, len(weights)).cast("int") + 1)
    # Going from the source that is full first, the level is what every weight
    # unit gets from the words and weights not yet used up.
    most = F.col("source_size") * F.lit(max_copies)
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = (filling.rowsBetween(Window.unboundedPreceding, -1),
                      filling.rowsBetween(0, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    levels = (listed.withColumn("weight", weight).withColumn("most", most)
              .withColumn("nth", F.row_number().over(filling))
              .withColumn("level", (F.sum("source_size").over(everyone) * F.lit(float(share))
                                    - F.coalesce(F.sum("most").over(before), F.lit(0)))
                          / F.sum("weight").over(onward)))
    first_open = F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("nth"))
    open_level = F.min_by("level", first_open).over(everyone)
    return (levels.withColumn("open_level", open_level)
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"),
                            F.coalesce(F.col("open_level") * F.col("weight"), F.col("most").cast("double")))
                    .alias("target")))


def fill_budget(budget: int, lengths: dict[int, int]) -> dict[int, int]:
    """How many documents of each length add up to the largest sum that ``budget`` allows.

    ``lengths`` maps a length to the documents available.  Every sum that can be
    reached remembers the step that first reached it.
    """
    reached, by_step, steps = np.zeros(budget + 1, bool), np.zeros(budget + 1, np.int32), []
    reached[0] = True
    for length in sorted(lengths):
        left, part = min(lengths[length], budget // length), 1
        while left and not reached[budget]:
            take = min(part, left)
            new = reached[:budget + 1 - length * take] & ~reached[length * take:]
            by_step[length * take:][new] = len(steps)
            reached[length * take:] |= new
            steps.append((length, take))
            left, part = left - take, part * 2
    total, chosen = int(np.flatnonzero(reached)[-1]), {}
    while total:
        length, take = steps[by_step[total]]
        total -= length * take
        chosen[length] = chosen.get(length, 0) + take
    return chosen


def _spread(budget: int, sizes: list[int], counts: list[int]) -> list[int]:
    """How many documents of each length to take, in proportion to their number and within the budget."""
    share, open_words, taken = budget / sum(s * n for s, n in zip(sizes, counts)), 0.0, []
    for size, n in zip(sizes, counts):
        open_words += share * size * n
        taken.append(min(n, int(open_words // size)))
        open_words -= taken[-1] * size
    return taken


def _choose_lengths(counts: pd.DataFrame) -> pd.DataFrame:
    """Copies every document of a source gets, and how many of each length get one more.

    Most of the budget is spread over all lengths; the rest, several times the
    longest document, is filled by the knapsack.  If that doesn't meet the budget
    exactly, the knapsack gets more of it, and for small sources all.
    """
    counts = counts.sort_values("size", ascending=False, ignore_index=True)
    source_size, target = int(counts["source_size"][0]), float(counts["target"][0])
    whole = int(target // source_size)
    budget = round(target - whole * source_size)
    sizes, available = counts["size"].tolist(), counts["n"].tolist()
    for held_back in (4 * sizes[0], max(4 * sizes[0], KNAPSACK_WORDS)):
        extra = _spread(max(0, budget - held_back), sizes, available)
        filled = fill_budget(budget - sum(s * x for s, x in zip(sizes, extra)), {s: n - x for s, n, x in zip(sizes, available, extra) if n > x})
        extra = [x + filled.get(s, 0) for s, x in zip(sizes, extra)]
        if sum(s * x for s, x in zip(sizes, extra)) == budget:
            break
    return pd.DataFrame({"source": counts["source"], "size": counts["size"], "whole": whole, "extra": extra})


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple = SOURCE_WEIGHTS, share: float = MIX_SHARE, seed: int = 17) -> DataFrame:
    """One row per input row: doc_id, size, source_size, target, taken.

    ``size`` counts the text's words (null: 0) and ``taken`` the words that the
    mix takes from the row, repeats counted: 0, 1 or 2 times its size.  A
    source without words has the target 0.  A null source is a source of its
    own, null ids are ordinary values, and of rows equal in id any may be taken
    first.  The same input and seed give the same mix.
    """
    ship_package(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = staged(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("part", F.pmod("draw", F.lit(ORDER_PARTS))),
        "document-sizes")
    targets = staged(source_targets(rows, weights, share), "source-targets")
    counts = rows.where("size > 0").groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    by_length = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    chosen = (by_length.join(targets, same_source(by_length, targets))
              .select(by_length["source"], "size", "n", "source_size", "target")
              .groupBy("source").applyInPandas(_choose_lengths, "source string, size long, whole int, extra long"))
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    quota = (counts.join(chosen, same_source(counts, chosen) & (counts["size"] == chosen["size"]))
             .select(counts["source"].alias("q_source"), counts["size"].alias("q_size"), F.col("part").alias("q_part"),
                     "whole", (F.col("extra") - F.col("before")).alias("open")))
    order = Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id")
    ranked = rows.withColumn("nth", F.row_number().over(order))
    copies = F.coalesce(F.col("whole") + (F.col("nth") <= F.col("open")).cast("int"), F.lit(0))
    taken = (ranked.join(quota, F.col("source").eqNullSafe(F.col("q_source")) & (F.col("size") == F.col("q_size"))
                         & (F.col("part") == F.col("q_part")), "left")
             .select("doc_id", "source", "size", (copies * F.col("size")).alias("taken")))
    return (taken.join(targets, same_source(taken, targets), "left")
            .select("doc_id", "size", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken, all columns unchanged.

    Rows that share an id are taken alike, as often as the most taken of them.
    """
    picked_id, copies, copy = (unused_name(docs, name) for name in ("picked_id", "copies", "copy"))
    picks = (mix_sources(docs, id_col, text_col, source_col).where("taken > 0")
             .groupBy(F.col("doc_id").alias(picked_id)).agg(F.max(F.expr("taken div size")).cast("int").alias(copies)))
    return (docs.join(picks, F.col(id_col).eqNullSafe(F.col(picked_id)))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns))


def source_mix_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes from every document."""
    return mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
