"""Quality of whole texts, line by line.

Plain counts find texts that are too short or repeat themselves. For the rest,
a linear-chain conditional random field reads a text as a sequence of lines;
its most probable path (Viterbi) marks each line as content or boilerplate,
and the share of words in content lines decides whether the text is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.chains import Chain, best_path, emissions, fit
from fieldledger.llm.words import (
    Words,
    byte_class,
    covered,
    hash_runs,
    hash_words,
    repeats_in_text,
    runs_inside,
    small_batches,
    split_words,
    sums,
)
from fieldledger.sources.tables import read_table

LINE_BYTES = byte_class(b"\n")
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
#: Percent of words in repeated windows above which a text fails.
MOST_REPEATED = 30

#: Shares of a line are put into these steps, each a feature of its own.
SHARE_STEPS = np.array([0.001, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7])
LENGTH_STEPS = np.array([2, 4, 8, 16, 32, 64, 128])
N_STEPS = 8
TRAITS = ("symbols", "capitals", "shouts", "digits", "repeated", "separate", "length", "seen")


def byte_mask(values: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


SYMBOL, CAPITAL, SHOUT = byte_mask(SYMBOLS), byte_mask(range(65, 91)), byte_mask(b"!?")
DIGIT, CONTINUED = byte_mask(b"0123456789"), byte_mask(range(128, 192))


def measure(column: pa.Array) -> tuple[dict[str, np.ndarray], Words, np.ndarray, np.ndarray]:
    """Counts for each text, its non-empty lines, their words, and their features."""
    words = split_words(column, fold=False)
    n_texts = len(column)
    lines = split_words(column, fold=False, word_bytes=LINE_BYTES)
    runs = runs_inside(words.bounds, WINDOW)
    twice, _ = repeats_in_text(hash_runs(hash_words(words), WINDOW)[runs], words.text_of[runs])
    repeated = covered(runs[twice], WINDOW, len(words.starts))
    line_words = np.searchsorted(words.starts, np.stack([lines.starts, lines.ends]))
    n_words = line_words[1] - line_words[0]
    _, seen = repeats_in_text(hash_words(lines), lines.text_of)
    seen &= n_words > 0
    size = np.maximum(lines.ends - lines.starts, 1)
    share = lambda mask: sums(mask[words.data], lines.starts, lines.ends) / size
    single = np.zeros(len(words.starts), dtype=bool)
    single[:] = (words.ends - words.starts == 1) & SYMBOL[words.data[words.starts]] if len(single) else False
    traits = [
        *(np.searchsorted(SHARE_STEPS, share(mask), side="right") for mask in (SYMBOL, CAPITAL, SHOUT, DIGIT)),
        np.searchsorted(SHARE_STEPS, sums(repeated, *line_words) / np.maximum(n_words, 1), side="right"),
        np.searchsorted(SHARE_STEPS, sums(single, *line_words) / np.maximum(n_words, 1), side="right"),
        np.searchsorted(LENGTH_STEPS, n_words, side="right"),
        seen.astype(np.int64),
    ]
    features = np.stack([1 + N_STEPS * k + x for k, x in enumerate(traits)], axis=1)
    letters = ~CONTINUED[words.data]
    counts = {
        "n_words": words.counts,
        "word_chars": sums(sums(letters, words.starts, words.ends), words.bounds) if len(words.starts) else np.zeros(n_texts, np.int64),
        "n_symbols": sums(SYMBOL[words.data], words.offsets),
        "n_dup_lines": sums(seen, lines.bounds),
        "n_repeat_words": sums(repeated, words.bounds),
    }
    return counts, lines, n_words, features


def training_lines(docs: DataFrame, labels: DataFrame, rows: int, lines: int) -> list:
    """Features of a run of neighbouring lines from each of so many labelled texts, chosen by hash."""
    rated = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality", F.xxhash64("doc_id").alias("_deal"))
    chosen = rated.orderBy("_deal", "doc_id", "quality").limit(rows)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            _, found, _, features = measure(batch.column("text"))
            deal = np.array(batch.column("_deal").to_pylist(), dtype=np.int64)
            begin = found.bounds[:-1] + deal % np.maximum(found.counts - lines + 1, 1)
            end = np.minimum(begin + lines, found.bounds[1:])
            cut = [features[a:b].ravel().tolist() for a, b in zip(begin, end, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int64()), pa.array(cut, pa.list_(pa.int64()))], names=["quality", "features"])

    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return picked.select("text", "quality", "_deal").mapInArrow(describe, "quality bigint, features array<bigint>").collect()


def fit_lines(examples: list) -> Chain:
    """Learn the field from runs of lines, each marked as its text is: 1 content, 0 boilerplate."""
    examples = sorted((int(r.quality), list(r.features)) for r in examples if r.features)
    width = len(TRAITS)
    features = np.array([x for _, run in examples for x in run], dtype=np.int64)
    sizes = np.array([len(run) // width for _, run in examples], dtype=np.int64)
    labels = np.repeat(np.array([int(q > 0) for q, _ in examples], dtype=np.int64), sizes)
    n = len(labels)
    return fit(features, np.arange(n + 1) * width, np.arange(n), np.append(0, np.cumsum(sizes)), labels, 1 + N_STEPS * width, 2, rounds=80)


def rate_texts(docs: DataFrame, chain: Chain, least_content: float = 0.5) -> DataFrame:
    """Counts and verdict for every text; null counts as a text without words.

    kept is false where the counts fail (under 20 words, or over 30 % of the
    words in repeated windows) and else if at least half of the words stand in
    lines marked as content. Without labelled examples all such texts are kept.
    """

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            counts, lines, n_words, features = measure(batch.column("text"))
            scores = emissions(chain, features.ravel(), np.arange(len(features) + 1) * len(TRAITS))
            scores[:, 1] += 1e-9  # a tie is content
            content = best_path(scores, chain.moves, lines.bounds) * n_words
            share = sums(content, lines.bounds) / np.maximum(counts["n_words"], 1)
            failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
            columns = {**counts, "base_failed": failed, "kept": ~failed & (share >= least_content), "content_share": share}
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns.values())], names=["doc_id", *columns])

    texts = docs.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    counted = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    return texts.mapInArrow(rate, f"doc_id {kind}, {counted}, base_failed boolean, kept boolean, content_share double")


def document_quality(spark: SparkSession, root: str, rows: int = 3000, lines: int = 40) -> DataFrame:
    """Quality of every document, learned from a bounded sample of those rated good or bad."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return rate_texts(docs, fit_lines(training_lines(docs, labels, rows, lines)))
