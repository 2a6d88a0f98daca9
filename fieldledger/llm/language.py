"""Language of whole texts, by labelling every word.

A linear-chain conditional random field gives each word a language: byte
n-grams of the word (those at its edges are its affixes), membership in a
lexicon, and learned transitions between neighbouring words. Forward-backward
yields each word's language probabilities, so texts that switch languages are
measured by their parts. A text's language is the one with the most expected
words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.chains import Chain, emissions, fit, marginals
from fieldledger.llm.words import Words, distinct, hash_words, mix, small_batches, split_words
from fieldledger.sources.tables import read_table

#: Feature numbers: n-grams are hashed to these, lexicon words follow.
NGRAM_SLOTS = 1 << 15
NGRAM_SIZES = (3,)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """languages: label names; lexicon: sorted hashes of known words; chain: the fitted field."""

    languages: list[str]
    lexicon: np.ndarray
    chain: Chain


def word_features(words: Words, which: np.ndarray, hashes: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of chosen words and where each word's features begin.

    Every word is framed by edge marks. Each place holds the n-grams that
    begin there; the place of the closing mark holds the lexicon entry.
    """
    sizes = words.ends[which] - words.starts[which]
    first = np.concatenate([[0], np.cumsum(sizes + 2)])
    framed = np.full(first[-1] + max(NGRAM_SIZES), 3, dtype=np.uint64)
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    framed[np.repeat(first[:-1] + 1, sizes) + inner] = words.data[np.repeat(words.starts[which], sizes) + inner]
    framed[first[:-1]], framed[first[1:] - 1] = 1, 2
    left = np.repeat(first[1:], sizes + 2) - np.arange(first[-1])
    out = np.zeros((first[-1], len(NGRAM_SIZES)), dtype=np.int64)
    code = np.zeros(first[-1], dtype=np.uint64)
    at = 0
    for n in range(1, max(NGRAM_SIZES) + 1):
        code = code * np.uint64(256) + framed[n - 1 : n - 1 + first[-1]]
        if n in NGRAM_SIZES:
            slot = (mix(code + np.uint64(n << 40)) % np.uint64(NGRAM_SLOTS - 1)).astype(np.int64) + 1
            out[:, at] = np.where(left >= n, slot, 0)
            at += 1
    if len(lexicon):
        found = np.minimum(np.searchsorted(lexicon, hashes[which]), len(lexicon) - 1)
        out[first[1:] - 1, 0] = np.where(lexicon[found] == hashes[which], NGRAM_SLOTS + found, 0)
    return out.ravel(), first * len(NGRAM_SIZES)


def fit_languages(passages: list[tuple[str, list[str]]], known_after: int = 3, join: int = 3) -> LanguageModel:
    """Learn from (language, words) passages.

    Passages are joined a few at a time, in random order, into sequences that
    switch languages, so that transitions are learned as well. A word enters
    the lexicon when it is seen so many times.
    """
    passages = [p for p in passages if p[1]]
    languages = sorted({language for language, _ in passages})
    order = np.random.default_rng(7).permutation(len(passages))
    words = split_words(pa.array([" ".join(passages[k][1]) for k in order], pa.string()))
    hashes = hash_words(words)
    kinds, counts = np.unique(hashes, return_counts=True)
    lexicon = kinds[counts >= known_after]
    which, back = distinct(hashes)
    features, pointers = word_features(words, which, hashes, lexicon)
    labels = np.repeat([languages.index(passages[k][0]) for k in order], words.counts).astype(np.int64)
    bounds = np.unique(np.append(words.bounds[::join], words.bounds[-1]))
    chain = fit(features, pointers, back, bounds, labels, NGRAM_SLOTS + len(lexicon), max(1, len(languages)))
    return LanguageModel(languages, lexicon, chain)


def training_passages(docs: DataFrame, usable: Column, rows: int, words: int) -> list[tuple[str, list[str]]]:
    """A passage of so many words from each of so many labelled texts, chosen by hash, not by order."""
    chosen = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", F.xxhash64("doc_id").alias("_deal")).orderBy("_deal", "doc_id").limit(rows)
    parts = F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")
    begin = F.pmod(F.xxhash64("doc_id", F.lit("begin")), F.greatest(F.size("_words") - words, F.lit(0)) + 1).cast("int") + 1
    picked = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", parts.alias("_words")).select("doc_id", "lang", F.slice("_words", begin, words).alias("passage"))
    return [(r.lang, r.passage) for r in picked.orderBy("doc_id", "lang").collect()]


def language_scores(model: LanguageModel, words: Words) -> np.ndarray:
    """Expected share of each text's words in each language (texts x languages)."""
    hashes = hash_words(words)
    which, back = distinct(hashes)
    features, pointers = word_features(words, which, hashes, model.lexicon)
    scores = emissions(model.chain, features, pointers)[back]
    likely, _ = marginals(scores, model.chain.moves, words.bounds)
    total = np.zeros((len(likely) + 1, len(model.languages)))
    np.cumsum(likely, axis=0, out=total[1:])
    return (total[words.bounds[1:]] - total[words.bounds[:-1]]) / np.maximum(words.counts, 1)[:, None]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and n_words of every text.

    ``und`` with score 0 stands for texts that are null or hold no letter, and
    for all texts if the model has seen no language. Other columns are ignored.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"))
            letters = np.array(batch.column("letters").to_pylist(), dtype=bool)
            if model.languages and len(words.starts):
                shares = language_scores(model, words)
                best = shares.argmax(axis=1)
                names, score = np.array(model.languages, dtype=object)[best], np.clip(shares.max(axis=1), 0, 1)
            else:
                letters, names, score = letters & False, np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.where(letters, names, UNKNOWN), pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(words.counts)],
                names=["doc_id", "lang_pred", "score", "n_words"],
            )

    texts = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, n_words bigint")


def document_languages(spark: SparkSession, root: str, rows: int = 2000, words: int = 60) -> DataFrame:
    """Language of every document, learned from a bounded sample of labelled ones.

    A quarter of the documents, chosen by checksum of their id, is held out
    from learning and marked, so accuracy can be measured on it.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(training_passages(docs, ~held_out, rows, words))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words")
