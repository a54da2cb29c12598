"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes (spark, docs, tables_dir) and returns what it keeps.  ``run``
writes every stage's result to the shared work folder and hands it to the next,
so a lost executor never costs more than the stage it was lost in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostat.llm.byte_bpe import decode_ids, encode_texts
from velostat.llm.exact_copies import drop_exact_copies
from velostat.llm.near_copies import drop_near_copies
from velostat.llm.site_quality import good_documents
from velostat.llm.source_mix import mixed_documents
from velostat.llm.staging import staged
from velostat.llm.workers import small_batches
from velostat.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps, learned from the table of labels."""
    return good_documents(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to.

    The ids are stored in between, so that no task needs memory for encoding and decoding at once.
    """
    with small_batches(spark):
        encoded = staged(encode_texts(docs), "corpus-ids")
    decoded = decode_ids(encoded)
    return decoded.select("doc_id", "ids", decoded["decoded"].cast("string").alias("text"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_similar),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
