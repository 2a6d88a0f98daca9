"""Languages, quality, toxicity and licence labels on texts made up for the tests."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from fieldledger.llm.chains import best_path, emissions, fit, marginals
from fieldledger.llm.language import fit_languages, identify_languages, training_passages
from fieldledger.llm.licenses import license_labels, notice_spans
from fieldledger.llm.quality import fit_lines, rate_texts, training_lines
from fieldledger.llm.toxicity import build_examples, score_toxicity, toxicity_examples, votes

ENGLISH = "the house and the garden with old trees that they were walking through this morning".split()
GERMAN = "das haus und der garten mit alten bäumen durch den sie heute morgen gegangen sind".split()


def texts_in(words, n, seed, length=40):
    deal = random.Random(seed)
    return [" ".join(deal.choices(words, k=length)) for _ in range(n)]


def test_chain_matches_every_path():
    deal = np.random.default_rng(0)
    scores, moves, bounds = deal.normal(size=(9, 3)), deal.normal(size=(3, 3)), np.array([0, 5, 5, 9])
    paths = {}
    for a, b in ((0, 5), (5, 9)):
        for path in itertools.product(range(3), repeat=b - a):
            paths[a, path] = sum(scores[a + k, y] for k, y in enumerate(path)) + sum(moves[x, y] for x, y in zip(path, path[1:]))
    want = np.zeros((9, 3))
    for (a, path), score in paths.items():
        for k, y in enumerate(path):
            want[a + k, y] += np.exp(score)
    want /= want.sum(axis=1, keepdims=True)
    for block in (2, 3, 1024):
        assert np.allclose(marginals(scores, moves, bounds, block=block)[0], want)
    best = [max((s, p) for (at, p), s in paths.items() if at == a)[1] for a in (0, 5)]
    assert best_path(scores, moves, bounds).tolist() == [y for p in best for y in p]


def test_chain_learns_emissions_and_moves():
    labels = np.array([0, 0, 0, 1, 1, 1] * 20)
    chain = fit(labels + 1, np.arange(121), np.arange(120), np.arange(0, 121, 6), labels, 3, 2)
    assert chain.moves[1, 0] < chain.moves[1, 1]
    assert (emissions(chain, labels + 1, np.arange(121)).argmax(axis=1) == labels).all()


def test_languages_of_held_out_and_odd_texts(documents):
    known = texts_in(ENGLISH, 60, 1) + texts_in(GERMAN, 60, 2)
    rows = [(k, t, "en" if k < 60 else "de", None) for k, t in enumerate(known)]
    model = fit_languages(training_passages(documents(rows), F.lit(True), 100, 30))
    assert model.languages == ["de", "en"]
    odd = {1: texts_in(ENGLISH, 1, 3)[0], 2: texts_in(GERMAN, 1, 4)[0], 3: None, 4: "", 5: "12 34 !!", 6: " ".join(GERMAN * 3 + ENGLISH), 7: "garten " * 50_000}
    got = {r.doc_id: r for r in identify_languages(documents(odd), model).collect()}
    assert [got[k].lang_pred for k in range(1, 8)] == ["en", "de", "und", "und", "und", "de", "de"]
    assert got[3].score == 0 and 0.6 < got[6].score < 0.9 and got[7].n_words == 50_000


def test_languages_without_anything_to_learn_from(documents):
    nothing = documents([(1, "some text", None, None)])
    model = fit_languages(training_passages(nothing, F.lit(True), 10, 10))
    assert [r.lang_pred for r in identify_languages(nothing, model).collect()] == ["und"]
    assert identify_languages(nothing.where("false"), model).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines, dup = [], 0
    for line in (text or "").split("\n"):
        dup += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines
        lines.append(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(twice)


def test_quality_counts_match_plain_python(spark, corpus, documents):
    odd = {1: None, 2: "", 3: "a b c d e f g h i " * 3, 4: "é#\n\n x \n x \né#\n \n ", 5: "w " * 30}
    docs = corpus.select("doc_id", "text").limit(80).unionByName(documents(odd).select((F.col("doc_id") + 10**6).alias("doc_id"), "text"))
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    texts = dict(docs.collect())
    rated = rate_texts(docs, fit_lines(training_lines(docs, labels, 10, 10))).collect()
    assert len(rated) == len(texts)
    for r in rated:
        assert tuple(r)[1:6] == plain_counts(texts[r.doc_id]), r
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and r.kept == (not r.base_failed)


def test_quality_learns_boilerplate_lines(spark, documents):
    good = ["\n".join(texts_in(ENGLISH + GERMAN + [str(k)], 4, k, 15)) for k in range(60)]
    bad = [t.replace(" ", " | ") for t in good]
    docs = documents(dict(enumerate(good + bad)))
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(120) if k % 3], "doc_id bigint, quality int")
    kept = {r.doc_id for r in rate_texts(docs, fit_lines(training_lines(docs, labels, 100, 10))).where("kept").collect()}
    assert kept == set(range(60))


def test_toxicity_of_held_out_texts(spark, documents):
    # "grumblefoot" and "snotwit" stand for insults; both are made up for this test.
    clean = texts_in(ENGLISH + GERMAN, 200, 5)
    toxic = [t + " grumblefoot and Snotwit!" for t in texts_in(ENGLISH + GERMAN, 60, 6)]
    docs = documents(dict(enumerate(clean + toxic)) | {999: None, 1000: ""})
    labels = spark.createDataFrame([(k, int(k >= 200)) for k in range(260)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    examples = toxicity_examples(docs, labels, 1000)
    got = {r.doc_id: r for r in score_toxicity(docs, examples).collect()}
    assert {k for k, r in got.items() if r.predicted} == set(range(200, 260))
    assert got[210].neighbours and got[999].score == got[1000].score < 0.2


def test_toxicity_from_a_few_dozen_labels(spark, documents):
    # "grumblefoot" and "snotwit" stand for insults; both are made up for this test.
    texts = texts_in(ENGLISH + GERMAN, 48, 7)
    docs = documents({k: t + " grumblefoot and Snotwit!" * (k % 4 == 0) for k, t in enumerate(texts)})
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(48)], "doc_id bigint, toxic int")
    got = score_toxicity(docs, toxicity_examples(docs, labels)).where("predicted = 1").collect()
    assert {r.doc_id for r in got} == set(range(0, 48, 4))


def test_nearest_examples_match_all_cosines():
    deal = np.random.default_rng(1)
    vectors = deal.random((700, 24)) * (deal.random((700, 24)) < np.linspace(0.01, 0.4, 24))
    vectors = vectors[vectors.any(axis=1)]
    row, term = np.nonzero(vectors)
    n = 1 + (vectors[row, term] * 9).astype(int)
    examples = build_examples(list(range(len(vectors))), (deal.random(len(vectors)) < 0.3).astype(float), row, term, n)
    dense = np.zeros(vectors.shape)
    dense[row, term] = (1 + np.log(n)) * examples.worth[term]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    asked = range(0, 100, 7)
    owner, term = np.nonzero(vectors[asked])
    counts = 1 + (vectors[asked][owner, term] * 9).astype(int)
    assert 0 < len(examples.common) < vectors.shape[1]
    for k, (text, _, found, near) in enumerate(votes(examples, owner, term, counts)):
        assert text == k and np.allclose(near, np.sort(dense @ dense[asked[k]])[::-1][:15])
        assert np.allclose(dense[found] @ dense[asked[k]], near)
    assert k == len(asked) - 1


def test_toxicity_of_repeated_rows_ties_and_long_texts(spark, documents):
    # "grumblefoot" stands for an insult; it is made up for this test.
    texts = texts_in(ENGLISH + GERMAN, 60, 8)
    rows = [(k, t + " grumblefoot" * (k % 3 == 0), None, None) for k, t in enumerate(texts)]
    long = "garden " * 200_000
    docs = documents([*rows, rows[0], (3, None, None, None), (None, "grumblefoot", None, None), (70, long, None, None), (71, long + "grumblefoot", None, None)])
    # Document 0 has both labels, which makes it toxic.
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(60)] + [(0, 0), (0, 1)], "doc_id bigint, toxic int")
    first, second = ([tuple(r) for r in score_toxicity(docs.repartition(n), toxicity_examples(docs, labels)).orderBy("doc_id", "score").collect()] for n in (1, 4))
    assert first == second and len(first) == 65
    assert {r[0] for r in first if r[2]} == {None, 71, *range(0, 60, 3)}
    assert [r[2] for r in first if r[0] == 3] == [0, 1] and score_toxicity(docs.where("false"), None).count() == 0


def test_toxicity_without_labels(spark, documents):
    docs = documents({1: "text", 2: None})
    examples = toxicity_examples(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert examples is None and {r.score for r in score_toxicity(docs, examples).collect()} == {0.0}


def test_license_notices(documents):
    texts = {
        1: "Text. Released UNDER the MIT-License. More under the mit license",
        2: "licensed under the gnu general public License, Version 3!",
        3: "Licensed under the very old Apache License, Version 2.0",
        4: None,
        5: "under the MIT. license cc by-nc cc by nc",
        6: "rights all reserved",
    }
    got = {r.doc_id: tuple(r)[1:] for r in license_labels(documents(texts)).collect()}
    assert got[1] == (11, 2, 2, 7, "mit", "mit", 1.0)
    assert got[2][:6] == (9, 0, None, None, "", "gpl-3") and got[2][6] >= 0.75
    assert got[3][4] == "apache-2" and got[4] == (0, 0, None, None, "", "", 0.0)
    assert got[5][1:5] == (3, 0, 7, "cc-by-nc,mit") and got[6][5] == ""


def test_license_spans_bridge_lost_words(documents):
    text = "Permission is hereby granted, free of charge, to any person obtaining one copy of this software"
    spans = notice_spans(documents({1: "x y " + text, 2: "Permission is hereby granted"})).collect()
    assert [(r.doc_id, r.label, r.first_word, r.last_word) for r in spans] == [(1, "mit", 2, 17)]
