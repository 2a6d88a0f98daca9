"""Align the tokens of two tokenizers over every text.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, the text falls into groups: the smallest spans that both cut alike. Two
tokens are linked where their bytes overlap; how often two ids are linked
over the whole corpus tells which ids correspond.

Texts are encoded in blocks of bounded size, and a block is handled as Arrow
columns: tokens of all its texts in one flat column with the index of their
text, ends as sums of token lengths that start anew with each text, and a hash
join of both token tables on (text, end). Every row of that join is one link,
as no token ends inside it. A block's link counts are partial counts, which
Spark adds up and joins back.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.llm.tokens import BytePairs, token_bytes
from fieldledger.llm.words import small_batches
from fieldledger.session import new_output_dir
from fieldledger.sources.tables import read_table

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 4_000_000
INTS, COUNTS = pa.list_(pa.int32()), pa.list_(pa.int64())


@lru_cache(maxsize=2)
def byte_pair_pieces(ranks: str) -> pa.Array:
    """Bytes of every byte-pair id."""
    known = {n: token for token, n in token_bytes(ranks).items()}
    return pa.array([known.get(n, b"") for n in range(max(known) + 1)], pa.large_binary())


@lru_cache(maxsize=2)
def sentence_pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, pa.Array]:
    """The piece tokenizer and the bytes of every id of its vocabulary."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [encoder.id_to_piece(n) for n in range(encoder.get_piece_size())]
    return encoder, pa.array([bytes([int(p[3:5], 16)]) if encoder.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)], pa.large_binary())


def flat_tokens(encoded: list, pieces: pa.Array, texts: list[bytes]) -> tuple[pa.Table, np.ndarray]:
    """(text, end, id) of every token in order, and which texts the tokens' bytes spell in full."""
    sizes = np.array([len(ids) for ids in encoded])
    offsets = np.append(0, np.cumsum(sizes))
    ids = pa.array(np.concatenate([np.zeros(0, np.int32), *(np.asarray(ids, dtype=np.int32) for ids in encoded)]), pa.int32())
    lists = pa.LargeListArray.from_arrays(pa.array(offsets), ids)
    spelled = pieces.take(ids)
    ends = np.append(0, pc.cumulative_sum(pc.binary_length(spelled).cast(pa.int64())).to_numpy())
    joined = memoryview(spelled.buffers()[2] or b"").cast("B")
    whole = np.array([joined[ends[a] : ends[b]] == text for a, b, text in zip(offsets[:-1], offsets[1:], texts, strict=True)], dtype=bool)
    parents = pc.list_parent_indices(lists)
    begins = pa.array(ends[offsets[:-1]]).take(parents)
    return pa.table({"text": parents, "end": pc.subtract(pa.array(ends[1:]), begins), "id": pc.list_flatten(lists)}), whole


def join_lists(values: pa.Array, sizes: np.ndarray, by: str) -> pa.Array:
    """Strings joined into one for every so many of them."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values), by)


def align_block(texts: list[str | None], first: BytePairs, second: bytes) -> dict[str, pa.Array]:
    """Columns of a block's texts: token, group and link counts, the groups' digest, and links as (pair, times).

    pairs_a, pairs_b and pairs_n, the block's distinct linked ids with their
    number of links, are lists on the first row and null on all others.
    """
    encoder, second_pieces = sentence_pieces(second)
    spelled = [f" {t}".encode() if t else b"" for t in texts]
    a, whole_a = flat_tokens([first.encode(f" {t}") if t else [] for t in texts], byte_pair_pieces(first.ranks), spelled)
    b, whole_b = flat_tokens(encoder.encode([t or "" for t in texts], num_threads=1), second_pieces, spelled)
    whole = pa.array(whole_a & whole_b)
    a, b = (t.filter(whole.take(t["text"].combine_chunks())) for t in (a, b))

    links = a.rename_columns(["text", "end", "a"]).join(b.rename_columns(["text", "end", "b"]), ["text", "end"], join_type="full outer", use_threads=False)
    links = links.sort_by([("text", "ascending"), ("end", "ascending")]).combine_chunks()
    ends_a, ends_b = (pc.is_valid(links[c]).to_numpy() for c in ("a", "b"))
    both, text = ends_a & ends_b, links["text"].to_numpy()
    count = lambda rows: np.bincount(text[rows], minlength=len(texts))
    n_groups = count(both)

    # Tokens that end after a shared end, up to the next one, form a group.
    group = np.cumsum(both) - both
    sides = [join_lists(t["id"].combine_chunks().cast(pa.string()), np.bincount(group[ends], minlength=int(both.sum())), ",") for t, ends in ((a, ends_a), (b, ends_b))]
    groups = join_lists(pc.binary_join_element_wise(*sides, "|"), n_groups, ";").to_pylist()

    # A link's tokens are the next ones to end on either side.
    ids_a, ids_b = (pc.fill_null_backward(links[c]).cast(pa.int64()) for c in ("a", "b"))
    coded = pc.add(pc.shift_left(ids_a, 32), ids_b).combine_chunks().dictionary_encode()
    times = pa.table({"text": text, "pair": coded.indices}).group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by([("text", "ascending"), ("pair", "ascending")])
    cuts = pa.array(np.searchsorted(times["text"].to_numpy(), np.arange(len(texts) + 1)), pa.int32())
    total = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
    pairs = coded.dictionary.to_numpy()
    once = lambda values, kind: pa.array([values, *[None] * (len(texts) - 1)], kind)
    return {
        "n_a": pa.array(count(ends_a)),
        "n_b": pa.array(count(ends_b)),
        "n_groups": pa.array(n_groups),
        "n_links": pa.array(np.bincount(text, minlength=len(texts))),
        "groups_sha256": pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
        "pair": pa.ListArray.from_arrays(cuts, times["pair"].combine_chunks().cast(pa.int32())),
        "times": pa.ListArray.from_arrays(cuts, times["count_all"].combine_chunks().cast(pa.int32())),
        "pairs_a": once(pairs >> 32, INTS),
        "pairs_b": once(pairs & (2**32 - 1), INTS),
        "pairs_n": once(total, COUNTS),
    }


def align_texts(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Columns of :func:`align_block` for every row with its doc_id and block, stored in the shared folder."""
    pairs = BytePairs(first, special=False)
    with open(second, "rb") as f:
        model = f.read()

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, "text", BLOCK_BYTES):
            columns = align_block(batch.column("text").to_pylist(), pairs, model)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "block": pa.array([block] * batch.num_rows), **columns})
            block += 1

    texts = docs.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    counts = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
    aligned = texts.mapInArrow(align, f"doc_id {kind}, block bigint, {counts}, pair array<int>, times array<int>, pairs_a array<int>, pairs_b array<int>, pairs_n array<bigint>")
    path = new_output_dir(docs.sparkSession, "alignment")
    aligned.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def block_pairs(aligned: DataFrame) -> DataFrame:
    """(block, pair, a, b, n): every block's distinct linked ids; pair is their number in the block."""
    listed = aligned.where("pairs_a is not null").select("block", F.posexplode(F.arrays_zip("pairs_a", "pairs_b", "pairs_n")).alias("pair", "p"))
    return listed.select("block", "pair", F.col("p.pairs_a").alias("a"), F.col("p.pairs_b").alias("b"), F.col("p.pairs_n").alias("n"))


def linked_ids(pairs: DataFrame) -> DataFrame:
    """(a, b, count, best): links of each id pair over the corpus, and whether no other a has more links with b."""
    total = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    return total.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def token_alignment(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """One row per input row: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    n_best counts links to an id's most frequent partner (ties included),
    count_sum adds up the corpus-wide count of every link. Null and empty
    texts, and texts that a tokenizer does not give back byte by byte, have no
    tokens. Repeated rows and rows without doc_id count like all others; other
    columns are ignored.

    first: ranks of a byte-pair vocabulary, which reads the text after a
    space; second: a piece model, which puts that space itself. They default to
    byte_bpe_50k.tiktoken and piece_bpe_32k.model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    first = first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    second = second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_texts(docs, first, second)
    pairs = block_pairs(aligned)
    answers = pairs.join(linked_ids(pairs), ["a", "b"]).select(F.col("block").alias("of_block"), "pair", "count", "best")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def look_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        order = np.argsort(found["pair"].to_numpy())
        at, times = texts["pair"].combine_chunks(), texts["times"].combine_chunks().flatten().to_numpy()
        row, pair = pc.list_parent_indices(at), order[at.flatten().to_numpy()]
        sums = pa.table({
            "row": row,
            "n_best": times * found["best"].to_numpy()[pair].astype(np.int64),
            "count_sum": times * found["count"].to_numpy()[pair],
        }).group_by("row", use_threads=False).aggregate([("n_best", "sum"), ("count_sum", "sum")])
        placed = {c: np.zeros(texts.num_rows, dtype=np.int64) for c in ("n_best", "count_sum")}
        for c, values in placed.items():
            values[sums["row"].to_numpy()] = sums[f"{c}_sum"].to_numpy()
        return texts.select(names).append_column("n_best", pa.array(placed["n_best"])).append_column("count_sum", pa.array(placed["count_sum"]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = aligned.select(*names, "block", "pair", "times").groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(
        look_up, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"
    )
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair tokens of every document aligned with the pieces of another tokenizer."""
    return token_alignment(read_table(spark, root, "documents"))
