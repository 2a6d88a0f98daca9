"""Divide rows into shards of near equal size with a k-d tree over their metadata.

A node of the tree holds some rows and the shards they go to. It is split
across the metadata column in which its rows spread widest, at the weighted
median, so each side gets the bytes of its number of shards; leaves are
single shards. So rows of one shard have similar metadata.

Medians are exact: each level sorts slim rows (no texts) by node and value,
with ties broken down to the single row, and compares running sums of their
sizes with the middle. No value and no node, however large, is one task's load.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldledger.session import storage_root
from fieldledger.sources.tables import read_table

#: Most shards of one call; the tree's nodes are broadcast.
MOST_SHARDS = 65_536


def coordinate(docs: DataFrame, name: str) -> Column:
    """A number that sorts like the column: strings by their first six bytes."""
    if isinstance(docs.schema[name].dataType, StringType):
        head = F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), 1, 6)), 12, "0")
        return F.conv(head, 16, 10).cast("double")
    return F.col(name).cast("double")


def running_sums(rows: DataFrame, group: str, order: Sequence[str], weight: str) -> DataFrame:
    """Adds before and whole: the weight of the rows sorted before each one in its group, and the group's."""
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_part", F.spark_partition_id())

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups, weights = batch.column(group).to_numpy(), batch.column(weight).to_numpy()
            total = np.cumsum(weights)
            starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            offset = np.append(0, total)[starts]
            if groups[0] == last:
                offset[0] -= carried
            before = total - weights - np.repeat(offset, np.diff(np.append(starts, len(groups))))
            last, carried = groups[-1], int(before[-1] + weights[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before)], names=[*batch.schema.names, "before"])

    schema = ranged.withColumn("before", F.lit(0).cast("bigint")).schema
    summed = ranged.mapInArrow(add, schema).checkpoint()
    parts = summed.groupBy(group, "_part").agg(F.sum(weight).alias("_sum"))
    sorted_parts = Window.partitionBy(group).orderBy("_part")
    parts = parts.select(group, "_part", (F.sum("_sum").over(sorted_parts) - F.col("_sum")).alias("_first"), F.sum("_sum").over(Window.partitionBy(group)).alias("whole"))
    return summed.join(parts, [group, "_part"]).withColumn("before", F.col("before") + F.col("_first")).drop("_part", "_first")


def split_nodes(rows: DataFrame, widths: dict[str, float]) -> DataFrame:
    """Rows with the node (shard: its first; shards: how many) of the next level of the tree."""
    names = list(widths)
    spread = [F.coalesce((F.max(c) - F.min(c)) / (widths[c] or 1.0), F.lit(0.0)) for c in names]
    # Of equally wide columns the first is taken.
    widest = F.array_max(F.array(*(F.struct(s.alias("width"), F.lit(-k).alias("k")) for k, s in enumerate(spread))))["k"]
    nodes = rows.where("shards > 1").groupBy("shard").agg((-widest).alias("_widest"))
    value = F.element_at(F.array(*names), F.col("_widest") + 1)
    placed = rows.join(F.broadcast(nodes), "shard", "left").withColumn("_value", value).drop("_widest")
    placed = running_sums(placed, "shard", ["_value", "text_crc32", "row"], "size")
    lower = F.floor(F.col("shards") / 2)
    # Two numbers of bytes are compared through products, which stay exact.
    left = (2 * F.col("before") + F.col("size")).cast("decimal(38,0)") * F.col("shards") <= 2 * F.col("whole").cast("decimal(30,0)") * lower
    right = (F.col("shards") > 1) & ~left
    shards = F.when(F.col("shards") == 1, 1).when(left, lower).otherwise(F.col("shards") - lower)
    return placed.select("doc_id", "size", "text_crc32", "row", *names, (F.col("shard") + F.when(right, lower).otherwise(0)).alias("shard"), shards.alias("shards"))


def shard_by_metadata(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None, columns: Sequence[str] = ("source", "lang", "n_chars")) -> DataFrame:
    """One row per input row: doc_id, size, text_crc32, shard, slot.

    size is the text's UTF-8 bytes and one more; slot numbers a shard's rows
    from 0. Shards are as many as given, or as it takes for none to hold much
    more than target_bytes; their sizes differ by little more than one text.
    columns: metadata, numbers or strings, that rows of a shard should share.

    Null metadata sorts first; a null text is empty. Equal metadata is split by
    the text's checksum, so equal texts stay together where a split does not
    fall among them, and repeated rows are split like all others. An empty
    table has no rows in the result. Further columns are ignored.
    """
    storage_root(docs.sparkSession)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    checksum = F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")))
    names = [f"_at{k}" for k in range(len(columns))]
    rows = docs.select("doc_id", size.alias("size"), checksum.alias("text_crc32"), *(coordinate(docs, c).alias(n) for c, n in zip(columns, names, strict=True)))
    # The identifier sorts rows alike in every run; only repeated ones are told apart by their place.
    rows = rows.withColumn("row", F.struct("doc_id", F.monotonically_increasing_id().alias("place"))).checkpoint()
    whole = rows.agg(F.sum("size").alias("bytes"), *((F.max(n) - F.min(n)).alias(n) for n in names)).first()
    if shards is None:
        shards = -(-(whole["bytes"] or 0) // target_bytes) or 1
    if not 0 < shards <= MOST_SHARDS:
        raise ValueError(f"{shards} shards; between 1 and {MOST_SHARDS} are possible")
    rows = rows.withColumns({"shard": F.lit(0).cast("bigint"), "shards": F.lit(shards).cast("bigint")})
    for _ in range((shards - 1).bit_length()):
        rows = split_nodes(rows, {n: whole[n] or 0.0 for n in names})
    placed = running_sums(rows.withColumn("one", F.lit(1).cast("bigint")), "shard", ["row"], "one")
    return placed.select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), F.col("before").alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of eight shards of near equal bytes."""
    placed = shard_by_metadata(read_table(spark, root, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
