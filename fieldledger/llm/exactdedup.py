"""Exact duplicates by sorting contents.

Sampled splitters deal the texts out by range, an external sort puts equal
texts next to each other, and neighbours are compared in full. A text that
fills a large part of the table is split by a hash of the identifier, so no
task gets all of its copies; the parts' heads, one row each, are joined by the
text's SHA-256 digest.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.session import storage_root
from fieldledger.sources.tables import read_table

#: Parts that the copies of one text are split into.
PARTS = 16
#: Characters that splitters are made of; they alone travel to the driver.
SPLITTER = 100


def folded(text: str = "text") -> Column:
    """The text as it is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def duplicate_texts(docs: DataFrame, parts: int = PARTS) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The row with the largest doc_id stays. Of repeated rows with that
    doc_id one stays; rows without doc_id count in group_size and one of them
    stays only if no row of the group has a doc_id. Other columns are ignored.
    """
    storage_root(docs.sparkSession)
    dealt = docs.select("doc_id", folded().alias("body"), F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
    dealt = dealt.withColumn("head", F.substring("body", 1, SPLITTER)).repartitionByRange("head", "part")
    equal = Window.partitionBy("head", "part", "body")
    runs = dealt.select(
        "doc_id",
        "part",
        F.sha2("body", 256).alias("text_sha256"),
        F.row_number().over(equal.orderBy(F.col("doc_id").desc_nulls_last())).alias("place"),
        F.count("*").over(equal).alias("size"),
    ).checkpoint()
    heads = runs.where("place = 1").select("text_sha256", "part", F.col("doc_id").alias("head"), "size")
    whole = heads.groupBy("text_sha256").agg(F.max("head").alias("keep_id"), F.sum("size").alias("group_size"))
    # Every part gets the result of its text, so copies are joined part by part.
    answers = heads.select("text_sha256", "part").join(whole, "text_sha256")
    stays = (F.col("place") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return runs.join(answers, ["text_sha256", "part"]).select("doc_id", "keep_id", "group_size", stays.alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows that stay, one for each distinct text, with all their columns."""
    stays = duplicate_texts(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept"))
    marked = docs.withColumn("_digest", F.sha2(folded(), 256))
    kept = marked.join(stays, marked["doc_id"].eqNullSafe(stays["_id"]) & (marked["_digest"] == stays["_kept"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_digest"]).select(docs.columns)


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return duplicate_texts(read_table(spark, root, "documents"))
