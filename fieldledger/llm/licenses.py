"""Licence notices in whole texts, by diagonal voting.

Every run of three words of every text is joined to the places where licence
templates have the same run. A run at place p of a text that stands at place q
of a template votes for the diagonal p - q; a copied notice puts many votes on
one diagonal, or on neighbouring ones where words were added or lost. Merged
diagonals are verified by how much of the template they cover.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.llm.words import ALNUM_BYTES, Words, hash_runs, hash_words, runs_inside, small_batches, split_words, sums
from fieldledger.sources.tables import read_table

RUN = 3
#: Words by which parts of one notice may be shifted against each other.
SHIFT = 2
#: Share of a template's runs that a span must hold.
LEAST_SHARE = 0.75

#: Wording of common licence notices, by label: short mentions and the published notices themselves.
TEMPLATES = {
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "apache-2": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions "
        "and limitations under the License.",
    ),
    "gpl-3": (
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "mpl-2": ("subject to the terms of the Mozilla Public License, v. 2.0",),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "all-rights-reserved": ("All rights reserved",),
}

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def notice_words(column: pa.Array) -> Words:
    return split_words(column, word_bytes=ALNUM_BYTES)


def phrase_places(words: Words, hashes: np.ndarray, phrase: str) -> np.ndarray:
    """Numbers of the words where the phrase begins."""
    wanted = hash_words(notice_words(pa.array([phrase])))
    at = runs_inside(words.bounds, len(wanted))
    for k, h in enumerate(wanted):
        at = at[hashes[at + k] == h]
    return at


def count_phrases(docs: DataFrame) -> DataFrame:
    """doc_id, sum (checksum of the text), n_words, n_base, first_word, last_word and found (labels) of every text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = notice_words(batch.column("text"))
            hashes = hash_words(words)
            places = {label: phrase_places(words, hashes, phrase) for label, phrase in PHRASES.items()}
            every = np.sort(np.concatenate(list(places.values())))
            cuts = np.searchsorted(every, words.bounds)
            none = cuts[1:] == cuts[:-1]
            first, last = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            first[~none] = every[cuts[:-1][~none]] - words.bounds[:-1][~none]
            last[~none] = every[cuts[1:][~none] - 1] - words.bounds[:-1][~none]
            found = [[] for _ in none]
            for label, at in places.items():
                for row in np.unique(np.searchsorted(words.bounds, at, side="right") - 1):
                    found[row].append(label)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("sum"), pa.array(words.counts), pa.array(np.diff(cuts)), pa.array(first, mask=none), pa.array(last, mask=none), pa.array(found, pa.list_(pa.string()))],
                names=["doc_id", "sum", "n_words", "n_base", "first_word", "last_word", "found"],
            )

    texts = docs.select("doc_id", F.xxhash64("text").alias("sum"), "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {kind}, sum bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, found array<string>")


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, sum, place, run): hash of every run of three words."""

    def roll(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = notice_words(batch.column("text"))
            at = runs_inside(words.bounds, RUN)
            owner = words.text_of[at]
            runs = hash_runs(hash_words(words), RUN)[at].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), batch.column("sum").take(pa.array(owner)), pa.array(at - words.bounds[owner]), pa.array(runs)],
                names=["doc_id", "sum", "place", "run"],
            )

    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("sum"), "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(roll, f"doc_id {kind}, sum bigint, place bigint, run bigint")


def template_runs(spark: SparkSession, templates: dict[str, tuple[str, ...]]) -> DataFrame:
    """(label, template, at, run, runs) of every run of every template: a few hundred rows."""
    rows = []
    for label, texts in templates.items():
        for k, text in enumerate(texts):
            runs = hash_runs(hash_words(notice_words(pa.array([text]))), RUN).view(np.int64).tolist()
            rows += [(label, f"{label} {k}", at, run, len(runs)) for at, run in enumerate(runs)]
    return spark.createDataFrame(rows, "label string, template string, at bigint, run bigint, runs bigint")


def notice_spans(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Copies of licence notices: doc_id, sum, label, template, first_word, last_word, share.

    share is the part of the template's runs found in the span. Each place of
    the template counts once, however often it is found, so neither repeated
    rows nor repeated words make up for a missing part. Rows of one doc_id
    with different texts are told apart by sum, the text's checksum.
    """
    known = template_runs(docs.sparkSession, templates or TEMPLATES)
    text = ["doc_id", "sum", "label", "template", "runs"]
    votes = word_runs(docs).join(F.broadcast(known), "run").withColumn("diagonal", F.col("place") - F.col("at"))
    lines = votes.groupBy(*text, "diagonal").agg(F.collect_set("at").alias("places"), F.min("place").alias("first"), F.max("place").alias("last"))
    order = Window.partitionBy("doc_id", "sum", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT, F.lit(True)).cast("int")
    merged = lines.withColumn("apart", apart).withColumn("span", F.sum("apart").over(order))
    found = F.size(F.array_distinct(F.flatten(F.collect_list("places"))))
    spans = merged.groupBy(*text, "span").agg((found / F.col("runs")).alias("share"), F.min("first").alias("first_word"), (F.max("last") + RUN - 1).alias("last_word"))
    compact = F.col("last_word") - F.col("first_word") < 2 * (F.col("runs") + RUN)
    return spans.where((F.col("share") >= LEAST_SHARE) & compact).select("doc_id", "sum", "label", "template", "first_word", "last_word", "share")


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of the phrases that name a licence, first_word
    and last_word are the outermost; labels adds the notices found by voting.
    score is 1 where a phrase occurs, else the largest share of a template
    found. Null texts count as empty; rows without doc_id get the phrases
    only. Repeated rows are each judged by their own text. Other columns are
    ignored.
    """
    found = notice_spans(docs).groupBy("doc_id", "sum").agg(F.collect_set("label").alias("copied"), F.max("share").alias("share"))
    every = F.array_sort(F.array_union("found", F.coalesce("copied", F.array().cast("array<string>"))))
    return count_phrases(docs).join(found, ["doc_id", "sum"], "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("found"), ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return license_labels(read_table(spark, root, "documents"))
