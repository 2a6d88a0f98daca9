"""Pack tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut; all pieces are then packed. Packing
starts from best fit and goes on by local search: between underfull sequences,
one document is moved, or exchanged for one or two others, whenever that
raises the sum of squared fills, which empties sequences one after another. It
ends at a lower bound, which best fit often reaches by itself.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.tokens import BytePairs
from fieldledger.llm.words import small_batches
from fieldledger.session import storage_root
from fieldledger.sources.tables import read_table

LENGTH = 2048
#: Id that ends every document.
END = 0
#: Pieces packed together in one task.
GROUP = 50_000
#: Where documents have an order: pieces that may share sequences, and pieces handled by one task.
NEAR, RANGE = 2_000, 20_000
#: Bytes of text read at a time.
READ = 2_000_000


def token_pieces(docs: DataFrame, tokenizer: str, order: Sequence[str] = ()) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and the order columns of every piece; only the first of a long document may be shorter."""
    pairs = BytePairs(tokenizer, special=True)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", READ):
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(pairs.encode(text or ""), END).astype("<u4")
                n = len(ids)
                edges = [0, *range(n % LENGTH or LENGTH, n + 1, LENGTH)] if n > LENGTH else [0, n]
                rows += [(row, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            row, *columns = map(np.array, zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), columns[0].astype(np.int32), *columns[1:], *(batch.column(c).take(pa.array(row)) for c in order)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", *order],
            )

    texts = docs.select("doc_id", "text", *order)
    kind = texts.schema["doc_id"].dataType.simpleString()
    places = "".join(f", {c} {texts.schema[c].dataType.simpleString()}" for c in order)
    return texts.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint{places}")


def best_fit(lengths: np.ndarray, room: int = LENGTH) -> list[list[int]]:
    """Longest first, each piece into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    free = 0  # bit r is set if a bin has exactly r tokens of room
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            at = by_room[left].pop()
            if not by_room[left]:
                free &= ~(1 << left)
        else:
            left, at = room, len(bins)
            bins.append([])
        bins[at].append(k)
        by_room[left - size].append(at)
        free |= 1 << (left - size)
    return bins


def fewest_bins(lengths: np.ndarray, room: int = LENGTH) -> int:
    """A number of bins that no packing can do without.

    Pieces over half a bin need one each. For every least length s, pieces
    over room - s leave no place for those of s or more, which must share the
    rest.
    """
    count = np.bincount(lengths, minlength=room + 1)
    total = np.append(0, np.cumsum(count * np.arange(room + 1)))
    over = np.append(0, np.cumsum(count))
    half = room // 2
    least = np.arange(half + 1)
    alone = len(lengths) - over[half + 1]
    middle = over[room - least + 1] - over[half + 1]
    free = middle * room - (total[room - least + 1] - total[half + 1])
    shared = total[half + 1] - total[least]
    return int(alone + max(0, (-(-(shared - free) // room)).max()))


class Offers:
    """Single pieces and pairs from one bin that other bins may take, found by their length."""

    def __init__(self, room: int):
        self.by_length: list[list[tuple[int, ...]]] = [[] for _ in range(room + 1)]
        self.held = 0  # bit n is set if something of length n is offered

    def add(self, pieces: tuple[int, ...], length: int) -> None:
        if length < len(self.by_length):
            self.by_length[length].append(pieces)
            self.held |= 1 << length

    def longest(self, most: int, where: list[int], settled: list[bool]) -> tuple[int, tuple[int, ...]]:
        """The longest offer up to a length; offers that have changed bins since are dropped."""
        while found := self.held & ((1 << (most + 1)) - 1):
            length = found.bit_length() - 1
            stack = self.by_length[length]
            while stack:
                pieces = stack[-1]
                if where[pieces[0]] == where[pieces[-1]] and not settled[where[pieces[0]]]:
                    return length, pieces
                stack.pop()
            self.held &= ~(1 << length)
        return 0, ()


def exchange_pieces(bins: list[set[int]], lengths: list[int], room: int) -> int:
    """Let bins, the fullest first, take pieces from less full ones; returns how many were emptied.

    A bin takes one or two pieces of another bin for one of its own or for
    none, whichever fills it most. The other bin is less full and loses as
    much, so the sum of squared fills rises.
    """
    fill = [sum(lengths[k] for k in b) for b in bins]
    where = [0] * len(lengths)
    settled = [f >= room for f in fill]
    offers = Offers(room)

    def offer(own: Iterable[int], others: Iterable[int]) -> None:
        for k in own:
            offers.add((k,), lengths[k])
            for other in others:
                if other != k:
                    offers.add((k, other), lengths[k] + lengths[other])

    for at, b in enumerate(bins):
        for k in b:
            where[k] = at
        if not settled[at]:
            # Pairs with a bin's longest pieces are enough: the others fit as they are.
            offer(b, sorted(b, key=lambda k: -lengths[k])[:4])
    emptied = 0
    for high in sorted((k for k, f in enumerate(fill) if f < room), key=lambda k: -fill[k]):
        settled[high] = True
        while 0 < fill[high] < room:
            gain, given, taken = 0, None, ()
            for length, k in {0: None, **{lengths[k]: k for k in bins[high]}}.items():
                found, pieces = offers.longest(min(length + room - fill[high], room), where, settled)
                if found - length > gain:
                    gain, given, taken = found - length, k, pieces
            if not gain:
                break
            low = where[taken[0]]
            for k in taken:
                bins[low].remove(k)
                bins[high].add(k)
                where[k] = high
            if given is not None:
                bins[high].remove(given)
                bins[low].add(given)
                where[given] = low
                offer([given], bins[low])
            fill[high] += gain
            fill[low] -= gain
            emptied += not fill[low]
    return emptied


def local_search(bins: list[list[int]], lengths: np.ndarray, room: int = LENGTH) -> list[list[int]]:
    """Exchange pieces between underfull bins until no more bins empty, or no fewer can hold all pieces."""
    fewest, sizes = fewest_bins(lengths, room), lengths.tolist()
    if len(bins) <= fewest:
        return bins
    held = [set(b) for b in bins]
    while len(held) > fewest and exchange_pieces(held, sizes, room):
        held = [b for b in held if b]
    return [sorted(b) for b in held if b]


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Adds sequence_id and offset to the pieces; hashed groups of them are packed side by side."""
    groups = -(-pieces.count() // GROUP) or 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins = local_search(best_fit(lengths), lengths)
        order = np.array([k for b in bins for k in b], dtype=np.int64)
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        rows = rows.iloc[order].reset_index(drop=True)
        rows["sequence_id"] = number * groups + rows.pop("_group")
        rows["offset"] = rows.groupby(number)["length"].cumsum() - rows["length"]
        return rows

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("_group")
    schema = pieces.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")).schema
    return pieces.select("*", group).groupBy("_group").applyInPandas(pack, schema)


def pack_in_order(pieces: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds sequence_id and offset in place of the order columns; only pieces near each other in the order share sequences.

    Sequences are numbered along the order, by the place of their longest
    piece. Each task numbers its range of the order from a start of its own,
    so numbers rise but have gaps.
    """
    ranges = -(-pieces.count() // RANGE) or 1
    names = [c for c in pieces.columns if c not in order]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(batch.num_rows for batch in batches):
            return
        rows = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in (*order, "doc_id", "piece")])
        first = rows.column("_range")[0].as_py() << 32
        for near in np.array_split(np.arange(rows.num_rows), -(-rows.num_rows // NEAR)):
            part = rows.slice(near[0], len(near))
            lengths = part.column("length").to_numpy()
            bins = sorted(local_search(best_fit(lengths), lengths), key=lambda b: max(b, key=lambda k: (lengths[k], -k)))
            offsets = np.concatenate([np.cumsum(lengths[b]) - lengths[b] for b in bins])
            number = first + np.repeat(np.arange(len(bins)), [len(b) for b in bins])
            first += len(bins)
            packed = part.select(names).take(pa.array([k for b in bins for k in b]))
            yield from packed.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offsets)).combine_chunks().to_batches()

    schema = pieces.select(*names, F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")).schema
    return pieces.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id().cast("bigint")).mapInArrow(pack, schema)


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, order: Sequence[str] = ()) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null text counts as empty and is its end id alone. Rows without doc_id
    and repeated rows are packed like all others. Other columns are ignored.
    tokenizer: path of a byte-pair vocabulary, by default byte_bpe_50k.tiktoken
    in the folder that the environment variable TOKENIZER_DIR names.
    order: columns that sort the documents; sequences then follow that order.
    """
    storage_root(docs.sparkSession)
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, tokenizer, order).checkpoint()
    return pack_in_order(pieces, order) if order else pack_pieces(pieces)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_sequences(read_table(spark, root, "documents"))
