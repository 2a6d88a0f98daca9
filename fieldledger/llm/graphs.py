"""Connected components of links between identifiers."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.session import storage_root


def free_unused_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints of DataFrames that are gone.

    Spark deletes them only after the driver's JVM has collected its garbage,
    which may not happen during a whole loop of small jobs.
    """
    gc.collect()
    spark._jvm.System.gc()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every identifier in links (columns a and b); component is the smallest one reachable.

    Each round hangs larger neighbours on the smallest neighbour, first from
    every node's view, then from the larger end of every link, until all links
    lead straight to their component's smallest identifier. Links are only
    aggregated and joined, so a node with very many of them is no one task's
    load. Links with a null end are left out.
    """
    storage_root(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = links.where("a is not null and b is not null and a != b").select(larger, smaller).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        far = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = far.groupBy("a").agg(F.min("b").alias("low"))
        near = far.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = near.select("e.a", "e.b").where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        free_unused_files(links.sparkSession)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
