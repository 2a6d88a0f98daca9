"""Near copies by MinHash with sequential Bayesian verification.

A text's set is its distinct five-word shingles. Banded MinHash signatures
bring similar texts into common buckets. Candidates are compared a batch of
signature values at a time and dropped as soon as the posterior probability
that they are similar enough falls under a chosen miss probability. Survivors
are confirmed on their full sets.

Texts with equal sets are one node. In every bucket, texts are first compared
with the one that occurs in the fullest buckets. Then, as long as that links
components, texts outside a bucket's main component look for their most
similar partner in other components. Large buckets are dealt out in slices. So a group of many near copies needs a link
for each text, not one for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.graphs import components, free_unused_files
from fieldledger.llm.words import (
    PRIME,
    Words,
    distinct,
    hash_runs,
    hash_words,
    mix,
    runs_inside,
    small_batches,
    spans,
    split_words,
    sums,
)
from fieldledger.session import storage_root
from fieldledger.sources.tables import read_table

SHINGLE = 5
#: Percent of the union that two sets must share.
SIMILAR = 75
#: A pair at exactly that similarity shares no bucket with probability (1 - 0.75**4)**32, about 5 in a million.
BANDS, ROWS = 32, 4
#: Signature values compared at a time, and the posterior probability under which a pair is dropped.
BATCH, MISS = 16, 1e-6
#: Share from which two sets of short hashes are alike enough to be confirmed.
ALIKE = SIMILAR / 100 - 0.01
#: Members of a bucket compared in one task.
SLICE = 2000

FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and where each text's begin.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    hashes = hash_words(words)
    runs = runs_inside(words.bounds, SHINGLE)
    values, owner = hash_runs(hashes, SHINGLE)[runs], words.text_of[runs]
    few = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    short = np.zeros(len(few), dtype=np.uint64)
    for k in range(SHINGLE - 1):
        has = words.counts[few] > k
        short[has] = mix(short[has] * PRIME + hashes[words.bounds[few[has]] + k])
    values, owner = np.concatenate([values, short]), np.concatenate([owner, few])
    which, _ = distinct(values ^ mix(owner.astype(np.uint64) + PRIME))
    order = which[np.argsort(owner[which], kind="stable")]
    return values[order], np.searchsorted(owner[order], np.arange(len(words.counts) + 1))


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set, band keys, and one byte of each MinHash value."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            values, bounds = shingles(split_words(batch.column("text")))
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            least = np.zeros((batch.num_rows, BANDS * ROWS), dtype=np.uint64)
            for k, factor in enumerate(FACTORS if len(filled) else []):
                least[filled, k] = np.minimum.reduceat(values * factor, bounds[:-1][filled])
            keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((batch.num_rows, 1), dtype=np.uint64)
            for k in range(ROWS):
                keys = mix(keys * PRIME + least[:, k::ROWS])
            # The minima of large sets all begin with zero bits, so they are mixed before a byte is taken.
            marks = (mix(least) & np.uint64(255)).astype(np.uint8)
            digest = [sums(mix(values + np.uint64(k)).view(np.int64), bounds) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *map(pa.array, digest), pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())), pa.array([m.tobytes() for m in marks], pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "marks"],
            )

    texts = docs.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"doc_id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, marks binary")


def fewest_matches(least: float = SIMILAR / 100, miss: float = MISS) -> list[int]:
    """Matches needed after each batch for a posterior of at least ``miss`` that the similarity is ``least`` or more.

    With a uniform prior, that posterior after m matches of n is the chance of
    at most m successes in n + 1 trials of probability ``least``.
    """
    needed = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * least**m * (1 - least) ** (n + 1 - m)
        needed.append(m)
    return needed


def plausible(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers of the row pairs of two signature arrays that no batch rules out."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for k, needed in enumerate(fewest_matches()):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        alive, matches = alive[matches >= needed], matches[matches >= needed]
    return alive


def as_rows(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """A binary column of equal lengths as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, width)


def prune_pairs(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs (a, b) whose signatures allow the similarity."""

    def prune(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (as_rows(batch.column(c), np.uint8, BANDS * ROWS) for c in ("marks_a", "marks_b"))
                yield batch.select(["a", "b"]).take(pa.array(plausible(left, right)))

    left = signed.select(F.col("id").alias("a"), F.col("marks").alias("marks_a"))
    right = signed.select(F.col("id").alias("b"), F.col("marks").alias("marks_b"))
    kind = signed.schema["id"].dataType.simpleString()
    return pairs.join(left, "a").join(right, "b").select("a", "b", "marks_a", "marks_b").mapInArrow(prune, f"a {kind}, b {kind}")


def confirm_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches([whole], "text_b"):
                # Rows come sorted by a, so a text compared with many is read once.
                names, back = np.unique(np.array(batch.column("a").to_pylist(), dtype=object), return_index=True, return_inverse=True)[1:]
                left, left_bounds = shingles(split_words(batch.column("text_a").take(pa.array(names))))
                right, right_bounds = shingles(split_words(batch.column("text_b")))
                keep = []
                for k, n in enumerate(back):
                    one, two = left[left_bounds[n] : left_bounds[n + 1]], right[right_bounds[k] : right_bounds[k + 1]]
                    common = len(np.intersect1d(one, two, assume_unique=True))
                    if 100 * common >= SIMILAR * (len(one) + len(two) - common):
                        keep.append(k)
                yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    kind = texts.schema["id"].dataType.simpleString()
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(confirm, f"a {kind}, b {kind}")


def short_sets(texts: DataFrame) -> DataFrame:
    """(id, set): each text's shingles as sorted 32-bit hashes, enough to count common ones closely."""

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            values, bounds = shingles(split_words(batch.column("text")))
            short = (values >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([np.sort(short[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], names=["id", "set"])

    return texts.mapInArrow(shorten, f"id {texts.schema['id'].dataType.simpleString()}, set binary")


def shares_of(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Common part of the union of a sorted set with each of the others."""
    sizes = np.array([len(x) for x in others])
    every = np.concatenate(others)
    common = np.add.reduceat(one[np.minimum(np.searchsorted(one, every), len(one) - 1)] == every, np.cumsum(sizes) - sizes, dtype=np.int64)
    return common / (len(one) + sizes - common)


def rare_partners(sets: list[np.ndarray], asks: np.ndarray, here: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Every set that asks, with the sets that are here and may share at least that part of the union with it.

    Members are ranked by how few of the sets hold them. Of two sets that are
    alike enough, the smaller one has one of its few rarest members among the
    somewhat more rarest ones of the larger, so all other pairs are ruled out
    without a look at them. Sets that share a template, but not enough else,
    have only members of their own there.
    """
    sizes = np.array([len(x) for x in sets])
    owner, starts = np.repeat(np.arange(len(sets)), sizes), np.cumsum(sizes) - sizes
    _, member, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member = member[np.lexsort((member, held[member], owner))]
    rank = np.arange(len(member)) - starts[owner]
    few, more = (sizes - np.ceil(share * sizes).astype(np.int64) + 1 for share in (2 * least / (1 + least), least))
    lists = []
    for own, other in ((more, few), (few, more)):
        listed = np.flatnonzero(here[owner] & (rank < other[owner]))
        listed = listed[np.argsort(member[listed], kind="stable")]
        lists.append((own, member[listed], owner[listed]))
    for k in np.flatnonzero(asks):
        found = []
        for own, listed, holder in lists:
            wanted = member[starts[k] : starts[k] + own[k]]
            found.append(holder[spans(np.searchsorted(listed, wanted), np.searchsorted(listed, wanted, side="right"))])
        yield k, np.unique(np.concatenate(found))


def likeliest_links(members: DataFrame, signed: DataFrame, sets: DataFrame, linked: DataFrame, asking: DataFrame | None) -> DataFrame:
    """Pairs (a, b) that share a bucket, lie in different components and look similar enough.

    In each bucket, one component holds the most texts; every other text is
    compared with all texts of other components. Buckets are dealt out in
    slices, each with a copy of those other texts. Only texts that share a rare
    shingle are compared, and a pair that shares several buckets in the first of
    them only. Each of those other texts names its most similar partner in a
    slice; if no text has one, no pair of components is linked. asking: the texts (id) that were linked by the last
    such search. Only they can have further partners, as components only grow.
    """
    placed = members.join(linked, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    shares = placed.groupBy("key", "component").count()
    homes = shares.groupBy("key").agg(F.max(F.struct("count", "component"))["component"].alias("home"), F.sum("count").alias("n"), F.count("*").alias("parts"))
    slices = F.ceil(F.col("n") / SLICE).cast("int")
    asks = F.col("component") != F.col("home")
    if asking is not None:
        asks = F.col("again").isNotNull()
        placed = placed.join(asking.withColumn("again", F.lit(True)), "id", "left")
        homes = homes.join(placed.where(asks).select("key").distinct(), "key", "left_semi")
    open_ones = placed.join(homes.where("parts > 1"), "key").select("key", "id", "component", asks.alias("asks"), slices.alias("slices"))
    described = open_ones.join(signed.select("id", "bands", "marks"), "id").join(sets, "id")
    own = F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")
    dealt = described.select("key", "id", "component", "bands", "marks", "set", "asks", own.alias("own"), F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(F.array(own))).alias("slice"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = lambda name: np.array(table.column(name).to_pylist())
        key, ids, component = column("key")[0], column("id"), column("component")
        bands, marks = column("bands"), as_rows(table.column("marks"), np.uint8, BANDS * ROWS)
        sets = [np.frombuffer(x, np.uint32) for x in table.column("set").to_pylist()]
        place = int(np.flatnonzero(bands[0] == key)[0])
        found = []
        for k, others in rare_partners(sets, column("asks"), column("own") == column("slice"), ALIKE):
            others = others[component[others] != component[k]]
            others = others[plausible(np.broadcast_to(marks[k], (len(others), marks.shape[1])), marks[others])]
            others = others[~(bands[others, :place] == bands[k, :place]).any(axis=1)]
            if len(others):
                share = shares_of(sets[k], [sets[n] for n in others])
                others = others[[share.argmax()]] if share.max() >= ALIKE else others[:0]
            found.append(np.stack([np.minimum(ids[others], ids[k]), np.maximum(ids[others], ids[k])]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=ids.dtype)
        return pa.table({"a": a, "b": b})

    kind = signed.schema["id"].dataType.simpleString()
    return dealt.groupBy("key", "slice").applyInArrow(compare, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id reachable over links between texts
    whose sets share at least 75 % of their union; the row with that doc_id is
    kept. Texts without words (null or blank) are linked with nothing. Rows
    without doc_id are linked with nothing, get no component_id and are kept.
    Repeated rows with one doc_id share its fate. Other columns are ignored.
    """
    storage_root(docs.sparkSession)
    signed = signatures(docs).checkpoint()
    known = signed.where("doc_id is not null and n_shingles > 0")
    sets = known.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("id"))
    first = known.join(sets.select("id"), known.doc_id == sets.id, "left_semi")
    first = first.select(F.col("doc_id").alias("id"), "set_a", "bands", "marks").dropDuplicates(["id", "set_a"])

    buckets = first.select("id", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = buckets.join(shared, "key").checkpoint()
    fullest = members.groupBy("id").agg(F.sum("n").alias("weight")).checkpoint()
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(fullest.select("id"), "id", "left_semi").checkpoint()
    hubs = members.join(fullest, "id").groupBy("key").agg(F.max(F.struct("weight", "id")).alias("hub"))
    near = members.join(hubs, "key").where("id != hub.id").groupBy(F.col("id").alias("b")).agg(F.max("hub")["id"].alias("a"))
    links = confirm_pairs(prune_pairs(near.select("a", "b"), first), texts).checkpoint()
    short = short_sets(texts).checkpoint()
    asking = None
    while True:
        linked = components(links)
        more = confirm_pairs(likeliest_links(members, first, short, linked, asking).distinct(), texts).checkpoint()
        if more.isEmpty():
            break
        # The components found so far stand for the links they came from.
        links = linked.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more)
        free_unused_files(docs.sparkSession)
        asking = more.select(F.explode(F.array("a", "b")).alias("id")).distinct()

    node = sets.join(linked, "id", "left").select("set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("found"))
    rows = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(node, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(read_table(spark, root, "documents"))
