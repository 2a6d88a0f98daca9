"""Toxicity of whole texts by their nearest labelled examples.

Texts are TF-IDF vectors over all their terms, in which a term counts the more
the closer it goes with the label. An inverted index holds the examples'
postings in blocks with the largest weight of each term, so blocks that cannot
hold one of the nearest examples are skipped and the result is exact. Terms
that many examples hold are kept as a matrix, multiplied for many texts at once. The
examples' similarity-weighted votes are calibrated on the examples themselves,
each part judged by what the others teach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.words import ALNUM_BYTES, PRIME, distinct, hash_words, mix, small_batches, spans, split_words
from fieldledger.sources.tables import read_table

NEIGHBOURS = 15
#: Examples in a block of the index, and blocks opened before bounds are compared.
BLOCK, FIRST = 256, 2
#: A term is common if more than one example in so many holds it; texts multiplied with the matrix of common terms at once.
COMMON, AT_ONCE = 16, 64
#: What a term counts that does not go with the label, against 1 for one that decides it alone.
LEAST = 0.01
#: Parts of the examples that are judged by the others, and the most examples judged.
FOLDS, JUDGED = 3, 3000
#: Score from which a text is called toxic.
THRESHOLD = 0.7


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term hash and count of every distinct term of each text, by text."""
    words = split_words(column, word_bytes=ALNUM_BYTES)
    hashes, owner = hash_words(words).view(np.int64), words.text_of
    which, back = distinct(hashes.view(np.uint64) ^ mix(owner.astype(np.uint64) + PRIME))
    n = np.bincount(back, minlength=len(which))
    order = np.argsort(owner[which], kind="stable")
    return owner[which][order], hashes[which][order], n[order]


def example_texts(docs: DataFrame, labels: DataFrame, usable: Column, rows: int) -> DataFrame:
    """(doc_id, toxic, terms, counts) of so many labelled texts, chosen by hash.

    A document is toxic if any of its labels says so. Of several rows with one
    doc_id, the largest text is read.
    """
    rated = labels.where(F.col("toxic").isNotNull() & usable).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            owner, terms, n = text_terms(batch.column("text"))
            bounds = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(values, pa.int64())) for values in (terms, n)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), *lists], names=["doc_id", "toxic", "terms", "counts"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max("text").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(read, f"doc_id {kind}, toxic int, terms array<bigint>, counts array<bigint>")


@dataclass
class Examples:
    """Labelled examples as an inverted index; see :func:`build_examples`."""

    ids: list
    toxic: np.ndarray
    terms: np.ndarray
    worth: np.ndarray
    number: np.ndarray
    common: np.ndarray
    slots: np.ndarray
    block: np.ndarray
    most: np.ndarray
    cuts: np.ndarray
    owner: np.ndarray
    weight: np.ndarray
    steps: np.ndarray
    rates: np.ndarray


def term_worth(toxic: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """What each term counts: its inverse document frequency times its correlation with the label, LEAST if it has none.

    row and at: example and term number of each posting. One toxic text less
    is counted for each term, as any text has terms that no other has.
    """
    total, bad = len(toxic), toxic.sum()
    held = np.bincount(at).astype(float)
    both = np.maximum(np.bincount(at, toxic[row]) - 1, 0)
    gap = np.maximum(both * total - held * bad, 0)
    return np.log1p(total / held) * (LEAST + gap / np.sqrt(np.maximum(held * (total - held) * bad * (total - bad), 1)))


def build_examples(ids: list, toxic: np.ndarray, row: np.ndarray, term: np.ndarray, n: np.ndarray) -> Examples:
    """Index examples; row, term and n: example number, term hash and count of each posting.

    Common terms have a number and a row of weights. Every other term has a
    slot for every block of examples that holds it, with its largest weight
    there and its postings.
    """
    terms, at = np.unique(term, return_inverse=True)
    worth = term_worth(toxic, row, at)
    weight = (1 + np.log(n)) * worth[at]
    weight = (weight / np.sqrt(np.bincount(row, weight**2, len(ids)))[row]).astype(np.float32)
    often = np.bincount(at, minlength=len(terms)) * COMMON > len(ids)
    number = np.where(often, np.cumsum(often) - 1, -1)
    common, inside = np.zeros((often.sum(), len(ids)), dtype=np.float32), often[at]
    common[number[at[inside]], row[inside]] = weight[inside]
    order = np.lexsort((row, at))
    order = order[~inside[order]]
    at, row, weight = at[order], row[order], weight[order]
    blocks = -(-len(ids) // BLOCK)
    slot = at * blocks + row // BLOCK
    cuts = np.flatnonzero(np.diff(slot, prepend=-1))
    slot = slot[cuts]
    return Examples(
        ids,
        toxic,
        terms,
        worth,
        number,
        common,
        slots=np.searchsorted(slot, np.arange(len(terms) + 1) * blocks),
        block=(slot % blocks).astype(np.int32),
        most=np.maximum.reduceat(weight, cuts),
        cuts=np.append(cuts, len(row)),
        owner=row.astype(np.int32),
        weight=weight,
        steps=np.zeros(1),
        rates=np.zeros(1),
    )


def nearest(examples: Examples, terms: np.ndarray, weights: np.ndarray, common: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """The k examples of largest cosine (ties: the smaller number) and their cosines.

    common: what common terms add to the cosine with each example; terms and
    weights: the text's other terms. The blocks with the highest bounds are
    opened first, then all others whose bound reaches the k-th cosine found.
    """
    first, last = examples.slots[terms], examples.slots[terms + 1]
    slot, own = spans(first, last), np.repeat(weights, last - first)
    bound = np.maximum.reduceat(common, np.arange(0, len(common), BLOCK))
    bound = bound + np.bincount(examples.block[slot], own * examples.most[slot], len(bound))
    total, k = common.copy(), min(k, len(common))
    closed = bound > 0
    opening = closed & (bound >= np.sort(bound)[-FIRST:][0])
    while opening.any():
        inside = opening[examples.block[slot]]
        first, last = examples.cuts[slot[inside]], examples.cuts[slot[inside] + 1]
        posting = spans(first, last)
        total += np.bincount(examples.owner[posting], np.repeat(own[inside], last - first) * examples.weight[posting], len(total))
        closed &= ~opening
        opening = closed & (bound >= np.partition(total, -k)[-k] * (1 - 1e-9))
    # Rounded, so that the order in which products are added up does not show.
    total = total.round(9)
    found = np.flatnonzero((total > 0) & (total >= np.partition(total, -k)[-k]))
    found = found[np.lexsort((found, -total[found]))[:k]]
    return found, total[found]


def votes(examples: Examples, owner: np.ndarray, terms: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, float, np.ndarray, np.ndarray]]:
    """Text number, share of toxic neighbours (each counted by its squared cosine), neighbours and cosines.

    owner, terms and n: text number, term hash and count of each term, by text.
    Texts that share no term with the examples are left out.
    """
    at = np.minimum(np.searchsorted(examples.terms, terms), len(examples.terms) - 1)
    hit = np.flatnonzero(examples.terms[at] == terms)
    texts, row = np.unique(owner[hit], return_inverse=True)
    at, weight = at[hit], (1 + np.log(n[hit])) * examples.worth[at[hit]]
    weight = weight / np.sqrt(np.bincount(row, weight**2))[row] if len(hit) else weight
    number, bounds = examples.number[at], np.searchsorted(row, np.arange(len(texts) + 1))
    matrix = examples.common.astype(float)
    for start in range(0, len(texts), AT_ONCE):
        stop = min(start + AT_ONCE, len(texts))
        part = np.arange(bounds[start], bounds[stop])
        part = part[number[part] >= 0]
        asked = np.zeros((stop - start, len(examples.common)))
        asked[row[part] - start, number[part]] = weight[part]
        for k, common in enumerate(asked @ matrix, start):
            own = np.arange(bounds[k], bounds[k + 1])
            own = own[number[own] < 0]
            found, near = nearest(examples, at[own], weight[own], common)
            if len(found):
                yield int(texts[k]), round(float((near**2 @ examples.toxic[found]) / (near @ near)), 9), found, near


def calibrate(judged: list[tuple[float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Votes and the share of toxic texts from each on, never falling as the vote rises; judged: vote and label of texts."""
    # Pool neighbouring votes until their rates rise (isotonic regression), with a mild prior at each end.
    pools: list[list[float]] = []
    for v, y in sorted([(0.0, 0.0), (1.0, 1.0), *judged]):
        pools.append([v, float(y), 1.0])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, y1, n1 = pools.pop()
            pools[-1][1] += y1
            pools[-1][2] += n1
    return np.array([p[0] for p in pools]), np.array([(p[1] + 0.05) / (p[2] + 0.1) for p in pools])


def fit_examples(ids: list, toxic: np.ndarray, row: np.ndarray, term: np.ndarray, n: np.ndarray) -> Examples | None:
    """Index examples and calibrate their votes; none if all have the same label or none has a term."""
    if not 0 < toxic.sum() < len(toxic) or not len(row):
        return None
    part = np.arange(len(ids)) % FOLDS
    chosen = np.arange(len(ids)) // FOLDS % -(-len(ids) // JUDGED) == 0
    judged = []
    for k in range(FOLDS):
        others, own = np.flatnonzero(part != k), part[row] == k
        if not 0 < toxic[others].sum() < len(others) or own.all():
            continue
        taught = build_examples(others.tolist(), toxic[others], np.searchsorted(others, row[~own]), term[~own], n[~own])
        asked = own & chosen[row]
        judged += [(vote, toxic[text]) for text, vote, _, _ in votes(taught, row[asked], term[asked], n[asked])]
        del taught
    examples = build_examples(ids, toxic, row, term, n)
    examples.steps, examples.rates = calibrate(judged)
    return examples


def collect_examples(texts: DataFrame) -> tuple[list, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and labels of the texts of :func:`example_texts`, and text number, term hash and count of each posting."""
    # In the order of a hash, so that neighbouring ids fall into different parts.
    table = texts.orderBy(F.xxhash64("doc_id"), "doc_id").toArrow()
    sizes = pc.list_value_length(table.column("terms")).to_numpy()
    flat = [pc.list_flatten(table.column(name)).to_numpy() for name in ("terms", "counts")]
    toxic = np.array(table.column("toxic").to_pylist(), dtype=float)
    return table.column("doc_id").to_pylist(), toxic, np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), flat[0], flat[1].astype(np.int32)


def learn_examples(texts: DataFrame) -> Examples | None:
    """Index the labelled texts of :func:`example_texts`."""
    return fit_examples(*collect_examples(texts))


def score_toxicity(docs: DataFrame, examples: Examples | None) -> DataFrame:
    """doc_id, score, predicted, neighbours and similarities of every text.

    score is the calibrated probability of the label; neighbours are the
    examples that decided it, of equally similar ones those that come first in
    the index. Texts that share no term with the examples (null and empty ones
    too) have no toxic neighbour and get the lowest score; without examples
    every score is 0. Every row is scored by its own text, repeated ones too.
    Other columns are ignored.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            score = np.full(batch.num_rows, examples.rates[0] if examples else 0.0)
            neighbours, similar = [[] for _ in score], [[] for _ in score]
            for row, vote, found, near in votes(examples, *text_terms(batch.column("text"))) if examples else []:
                score[row] = examples.rates[np.searchsorted(examples.steps, vote, side="right") - 1]
                neighbours[row], similar[row] = [examples.ids[f] for f in found], near.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32)), pa.array(neighbours, pa.list_(batch.column("doc_id").type)), pa.array(similar, pa.list_(pa.float64()))],
                names=["doc_id", "score", "predicted", "neighbours", "similarities"],
            )

    texts = docs.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(judge, f"doc_id {kind}, score double, predicted int, neighbours array<{kind}>, similarities array<double>")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents, by checksum of the id, that examples are never taken from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_examples(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> Examples | None:
    """Examples from at most so many labelled documents outside the held-out third."""
    return learn_examples(example_texts(docs, labels, ~held_out(), rows))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = score_toxicity(docs, toxicity_examples(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "neighbours", "similarities")
