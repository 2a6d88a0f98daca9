"""Training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder of the landed tables) and returns a
DataFrame that is stored and read again as the next stage's docs. All but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.exactdedup import without_copies
from fieldledger.llm.graphs import free_unused_files
from fieldledger.llm.mixing import interleave_sources
from fieldledger.llm.nearcopies import near_copies
from fieldledger.llm.packing import packed_sequences
from fieldledger.llm.toxicity import score_toxicity, toxicity_examples
from fieldledger.session import new_output_dir
from fieldledger.sources.tables import read_table


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Documents whose doc_id is in kept; documents without doc_id stay."""
    named = docs.where("doc_id is not null").join(kept.select("doc_id"), "doc_id", "left_semi")
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that their nearest labelled examples don't call toxic."""
    scores = score_toxicity(docs, toxicity_examples(docs, read_table(spark, root, "labels")))
    return only(docs, scores.where("predicted = 0"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return only(docs, near_copies(docs).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, stored in the order that follows the sources' target weights."""
    return interleave_sources(docs).repartitionByRange("slot").sortWithinPartitions("slot", "place").select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048 tokens, which follow the sources' target weights.

    Stored rows have no dependable order, so each document's place in the
    mixture is worked out again; it depends on ids and sources alone.
    """
    return packed_sequences(interleave_sources(docs), order=("slot", "place"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under root, each stored in the shared folder before the next.

    What a stage leaves behind (shuffle files, broadcasts, the driver's heap) is freed before the next one.
    """
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        free_unused_files(spark)
    return docs
