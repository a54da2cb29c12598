"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.staging import staged
from velostat.session import checkpoint_root


def _least_neighbours(links: DataFrame) -> DataFrame:
    """For each u the smallest of itself and its neighbours v, as low.

    Written as a table, so that a join with it is a broadcast while it is small
    and one whose hot keys adaptive execution can split when it isn't.
    """
    return staged(links.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "least-neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows of node and component, its smallest reachable node, for every node that has a link.

    ``links`` has the long columns a and b.  Each round hangs every node's
    larger neighbours, then its smaller ones, under the smallest of them, until
    each component is a star.  Minima are aggregated before the shuffle, so a
    node with very many links needs no room for them.
    """
    checkpoint_root(links.sparkSession)
    # Links point from the larger node u to the smaller node v.
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = staged(both.join(_least_neighbours(both), "u").where("v > u")
                        .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "larger-neighbours")
        smaller = larger.join(_least_neighbours(larger), "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        links = smaller.where("u <> v").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
