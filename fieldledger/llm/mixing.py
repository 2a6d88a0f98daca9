"""Interleave sources by target weights with proportionate fairness.

Every source's documents are cut into blocks. With weight w, block j (from 0)
is released at slot floor(j / w) and due before slot ceil((j + 1) / w); at each
slot the released block with the earliest deadline goes next. At every point
of the order each source is then less than one block off its target.

Weights are kept as exact fractions, so this holds at any length. Blocks grow
with the table once there are many, which bounds their number: only the order
of blocks is worked out in one place, never that of rows.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.session import storage_root
from fieldledger.sources.tables import read_table

#: Full blocks of all sources together, at most; every source may have one more.
MOST_BLOCKS = 100_000
#: Sources whose order can be worked out in one place.
MOST_SOURCES = 100_000
#: Rows numbered together in one task.
ROWS_NUMBERED = 5_000


def fair_order(weights: list[float], blocks: list[int]) -> list[tuple[int, int, int]]:
    """(slot, source, its block) in order: the earliest deadline among the released blocks.

    When a source has ended, its slots go to no one: later slots are left out
    where no block is released, and the others keep the ratio of their weights.
    """
    ratios = [w.as_integer_ratio() for w in map(float, weights)]
    common = max(below for _, below in ratios)  # all are powers of two
    parts = [above * (common // below) for above, below in ratios]
    whole = sum(parts)
    waiting = [(0, k, 0) for k, n in enumerate(blocks) if n]
    ready, order, now = [], [], 0
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, k, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * whole // parts[k]), k, j))
        _, k, j = heapq.heappop(ready)
        order.append((now, k, j))
        now += 1
        if j + 1 < blocks[k]:
            heapq.heappush(waiting, ((j + 1) * whole // parts[k], k, j + 1))
    return order


def interleave_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5, block_rows: int = 20) -> DataFrame:
    """All rows with source_block, slot and place: sorted by (slot, place) they follow the target weights.

    weights: target share of each source, sources not named get the smallest
    one; by default a source's weight is its number of rows to the power
    ``flatten``, which lifts small sources. Rows without source form a source
    of their own. Nothing is dropped or repeated. block_rows: rows of a block,
    more where the table would have over 100,000 blocks. Columns of the input
    that have one of the three names are replaced; all others are kept.
    """
    docs = docs.drop("source_block", "slot", "place")
    spark = docs.sparkSession
    storage_root(spark)
    if weights and min(weights.values()) <= 0:
        raise ValueError("target weights must be positive")
    counted = docs.groupBy("source").count().limit(MOST_SOURCES + 1).collect()
    if len(counted) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them before mixing")
    counted.sort(key=lambda r: (r["source"] is not None, r["source"]))
    if not counted:
        return docs.select("*", *(F.lit(0).cast("bigint").alias(c) for c in ("source_block", "slot", "place")))
    given = [(weights or {}).get(r["source"], min(weights.values())) if weights else r["count"] ** flatten for r in counted]
    block_rows = max(block_rows, -(-sum(r["count"] for r in counted) // MOST_BLOCKS))
    order = fair_order(given, [-(-r["count"] // block_rows) for r in counted])
    slots = spark.createDataFrame(pd.DataFrame(order, columns=["slot", "number", "source_block"]), "slot bigint, number bigint, source_block bigint")
    kind = docs.schema["source"].dataType.simpleString()
    numbers = spark.createDataFrame([(k, r["source"]) for k, r in enumerate(counted)], f"number bigint, named {kind}")

    # Own columns stand beside the whole row, so no name can clash.
    rows = docs.select(F.struct("*").alias("row")).join(F.broadcast(numbers), F.col("row.source").eqNullSafe(F.col("named"))).drop("named")
    # Rows are numbered within hashed parts of a source; the parts' sizes give each part's first number.
    n_parts = -(-max(r["count"] for r in counted) // ROWS_NUMBERED)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("row.doc_id", F.lit("deal")), F.lit(n_parts)))
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("number", "part").count().select("number", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("number", "part").orderBy(F.xxhash64("row.doc_id"), "row.doc_id")
    numbered = dealt.withColumn("at", F.row_number().over(inside) - 1).join(first, ["number", "part"]).withColumn("at", F.col("at") + F.col("first"))
    blocks = numbered.withColumn("source_block", F.floor(F.col("at") / block_rows)).withColumn("place", F.col("at") % block_rows)
    return blocks.join(F.broadcast(slots), ["number", "source_block"]).select("row.*", "source_block", "slot", "place")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the mixture: (slot, place) orders the whole table."""
    docs = read_table(spark, root, "documents").select("doc_id", "source")
    return interleave_sources(docs)
