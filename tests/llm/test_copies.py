"""Exact and near copies against brute-force versions."""

import hashlib
import random
import string
from collections import defaultdict

import numpy as np

from fieldledger.llm.exactdedup import duplicate_texts, without_copies
from fieldledger.llm.graphs import components
from fieldledger.llm.nearcopies import fewest_matches, near_copies, plausible, rare_partners, signatures

from .conftest import words_of

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def exact_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(FOLD)].append(doc_id)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


def test_exact_copies_match_brute_force(documents):
    texts = {1: "Same text", 2: "same TEXT", 3: "same text ", 4: None, 5: "", 6: "ÄÖ", 7: "äö", 8: "x" * 200_000, 9: "X" * 200_000}
    texts |= {100 + k: "a hot text" for k in range(300)}
    got = {r.doc_id: tuple(r)[1:] for r in duplicate_texts(documents(texts)).collect()}
    assert got == exact_groups(texts.items())


def test_exact_copies_of_the_corpus(corpus):
    got = {r.doc_id: tuple(r)[1:] for r in duplicate_texts(corpus).collect()}
    assert got == exact_groups(corpus.select("doc_id", "text").collect())


def test_exact_copies_keep_one_of_repeated_rows(documents):
    rows = [(5, "a", None, None)] * 3 + [(2, "a", None, None), (None, "a", None, None), (None, "b", None, None), (None, "b", None, None)]
    got = duplicate_texts(documents(rows)).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id or 0, r.group_size) for r in got if r.kept) == [(0, 2), (5, 5)]


def test_one_row_of_each_text_stays(documents):
    rows = [(5, "a", "en", None)] * 3 + [(5, "other", None, None), (2, "A", None, None), (None, "a", None, None), (None, "b", None, None), (None, "b", None, None), (7, None, None, None), (8, "", None, None)]
    docs = documents(rows)
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "b"), (5, "a"), (5, "other"), (8, "")]


def test_exact_copies_of_nothing(documents):
    assert duplicate_texts(documents({1: "a"}).where("false")).count() == 0


def shingle_set(text):
    words = words_of(text)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def near_groups(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    lowest = {i: i for i in sets}

    def find(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                lowest[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def edited_copies(n, seed=3):
    """One long text and copies in which some words were replaced, so links form chains."""
    deal = random.Random(seed)
    base = [f"w{deal.randrange(10**6)}" for _ in range(120)]
    copies = {}
    for k in range(n):
        words = list(base)
        for at in deal.sample(range(len(words)), deal.randrange(6)):
            words[at] = f"new{deal.randrange(10**6)}"
        copies[1000 + k] = " ".join(words)
    return copies


def test_near_copies_match_brute_force(documents):
    texts = edited_copies(150) | {1: None, 2: "", 3: " \n ", 4: "one two", 5: "One\ttwo", 6: "one two three", 7: "a b c d e", 8: "a b c d e f"}
    texts |= {20 + k: "an exact copy of six words" for k in range(40)}
    got = {r.doc_id: tuple(r)[1:] for r in near_copies(documents(texts)).collect()}
    assert got == near_groups(texts.items())


def test_near_copies_of_the_corpus(corpus):
    got = {r.doc_id: tuple(r)[1:] for r in near_copies(corpus).collect()}
    assert got == near_groups(corpus.select("doc_id", "text").collect())


def test_near_copies_with_missing_and_repeated_identifiers(documents):
    rows = [(None, "a b c d e", None, None), (9, "a b c d e", None, None), (9, "a b c d e", None, None), (3, "A b c d e", None, None)]
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_copies(documents(rows)).collect())
    assert got == [(0, None, True), (3, 3, True), (9, 3, False), (9, 3, False)]
    assert near_copies(documents(rows).where("false")).count() == 0


def test_pruning_bounds_rise_with_the_evidence():
    needed = fewest_matches()
    assert needed == sorted(needed) and 0 < needed[0] < 12 and needed[-1] < 96


def test_unrelated_long_texts_are_pruned(documents):
    deal = np.random.default_rng(4)
    texts = [" ".join(map(str, deal.integers(0, 10**6, 1000))) for _ in range(20)]
    marks = {r.doc_id: np.frombuffer(r.marks, np.uint8) for r in signatures(documents(dict(enumerate([*texts, texts[0] + " end"])))).collect()}
    left, right = np.array([marks[0]] * 20), np.array([marks[k] for k in range(1, 21)])
    assert plausible(left, right).tolist() == [19]


def test_similar_sets_are_found_by_rare_members():
    deal = np.random.default_rng(8)
    base = deal.integers(0, 2**32, 80, dtype=np.uint32)
    edited = [np.append(base[deal.permutation(80)[: 80 - n]], deal.integers(0, 2**32, n, dtype=np.uint32)) for n in deal.integers(0, 25, 60)]
    sets = [np.sort(s) for s in [*edited, base[:1], base[:5]]]
    here = np.arange(len(sets)) % 3 > 0
    partners = dict(rare_partners(sets, ~here | (np.arange(len(sets)) > 9), here, 0.74))
    assert len(partners) > 50
    for a, found in partners.items():
        common = np.array([len(np.intersect1d(sets[a], two)) for two in sets])
        alike = common >= 0.74 * (len(sets[a]) + np.array([len(two) for two in sets]) - common)
        assert set(np.flatnonzero(alike & here)) <= set(found) <= set(np.flatnonzero(here))


def templated_pages(n, seed=5):
    """Pages that share some 69 % of their shingles, too few for a link."""
    deal = random.Random(seed)
    frame = " ".join(f"frame{k}" for k in range(170))
    return {k: f"{frame} " + " ".join(f"own{deal.randrange(10**9)}" for _ in range(36)) for k in range(n)}


def test_templated_pages_are_ruled_out_unseen(documents):
    pages = templated_pages(300)
    hashed = {}
    sets = [np.array(sorted(hashed.setdefault(s, len(hashed)) for s in shingle_set(text))) for text in pages.values()]
    every = np.ones(len(sets), dtype=bool)
    assert all(found.tolist() == [k] for k, found in rare_partners(sets, every, every, 0.74))
    assert all(r.kept for r in near_copies(documents(pages)).collect())


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, 100 + k) for k in range(1, 50)] + [(7, 7), (None, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {k: 1 for k in range(1, 31)} | {k: 100 for k in range(100, 150)}
