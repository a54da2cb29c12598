"""Exact deduplication that keeps very frequent texts out of the shuffle.

Texts are reduced to SHA-256 digests once.  A frequent-items sketch (Spark's
``approx_top_k``, a Misra-Gries summary) names the digests that hold a notable
share of all rows.  Their exact counts and surviving rows are then computed
with map-side aggregation and broadcast, so their rows are decided where they
lie.  All other digests are grouped by an ordinary shuffle of digests and ids;
texts are never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.llm.staging import staged, unused_name
from velostat.sources.tables import table_path

# A digest is frequent when it holds at least this share of all rows, so at
# most FREQUENT_SHARE of them exist and the broadcast table is bounded.
FREQUENT_SHARE = 1000
SKETCH_ITEMS = 8 * FREQUENT_SHARE


def text_digest(text):
    """SHA-256 (lowercase hex) of a text with A-Z lowered; null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered, 256)


def _frequent_digests(rows: DataFrame) -> DataFrame:
    """Digests that may hold 1/FREQUENT_SHARE of the rows or more (at most FREQUENT_SHARE rows)."""
    sketch = rows.agg(
        F.expr(f"approx_top_k(text_sha256, {FREQUENT_SHARE}, {SKETCH_ITEMS})").alias("top"),
        F.count("*").alias("total"))
    return (sketch.select("total", F.explode("top").alias("t"))
            .where((F.col("t.count") > 1) & (F.col("t.count") * FREQUENT_SHARE >= F.col("total")))
            .select(F.col("t.item").alias("text_sha256")))


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  The row with
    the largest id stays; a null id counts as the smallest.  Rows that repeat
    an id and a text differ in nothing, and exactly one of them is kept.  Null
    and empty texts form one group.  Other columns are ignored; an empty table
    gives an empty result.
    """
    rows = staged(
        docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256"))
        .withColumn("row_no", F.monotonically_increasing_id()),
        "text-digests")
    last = F.max(F.struct("doc_id", "row_no"))
    frequent = F.broadcast(_frequent_digests(rows))
    winners = (rows.join(frequent, "text_sha256", "left_semi")
               .groupBy("text_sha256").agg(last.alias("winner"), F.count("*").alias("group_size")))
    winners = F.broadcast(staged(winners, "frequent-texts"))  # at most FREQUENT_SHARE rows
    same_text = Window.partitionBy("text_sha256")
    decided = (
        rows.join(winners, "text_sha256")
        .select("doc_id", "text_sha256", "row_no", "winner", "group_size")
        .unionByName(
            rows.join(winners, "text_sha256", "left_anti")
            .select("doc_id", "text_sha256", "row_no", last.over(same_text).alias("winner"),
                    F.count("*").over(same_text).alias("group_size"))))
    return decided.select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("row_no") == F.col("winner.row_no")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, of which one per group of equal texts is left.

    Follows the same rules as :func:`mark_exact_copies`.
    """
    kept_id, kept_digest, digest, repeat = (unused_name(docs, name) for name in ("kept_id", "kept_digest", "digest", "repeat"))
    kept = (mark_exact_copies(docs, id_col, text_col).where("kept")
            .select(F.col("doc_id").alias(kept_id), F.col("text_sha256").alias(kept_digest)))
    matched = (docs.withColumn(digest, text_digest(F.col(text_col)))
               .join(kept, F.col(id_col).eqNullSafe(F.col(kept_id)) & (F.col(digest) == F.col(kept_digest)), "left_semi"))
    nth = F.row_number().over(Window.partitionBy(id_col, digest).orderBy(F.lit(1)))
    return matched.withColumn(repeat, nth).where(F.col(repeat) == 1).select(*docs.columns)


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_exact_copies(spark.read.parquet(table_path(tables_dir, "documents")))


# The same result as mark_exact_copies over documents.
EXACT_COPIES_SQL = """
WITH d AS (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
           FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
