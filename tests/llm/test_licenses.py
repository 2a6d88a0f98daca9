"""Copied licence notices against a plain count of their words' places."""

import re

import pytest

from fieldledger.llm.licenses import LEAST_SHARE, RUN, SHIFT, TEMPLATES, license_labels, notice_spans

WORDS = lambda text: re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").lower())


def plain_spans(text):
    """Spans found by comparing every run of words with every place of every template."""
    words, out = WORDS(text), set()
    for label, notices in TEMPLATES.items():
        for notice in notices:
            wanted = WORDS(notice)
            runs = len(wanted) - RUN + 1
            hits = sorted((p - q, p, q) for p in range(len(words) - RUN + 1) for q in range(runs) if words[p : p + RUN] == wanted[q : q + RUN])
            spans = []
            for d, p, q in hits:
                if not spans or d - spans[-1][-1][0] > SHIFT:
                    spans.append([])
                spans[-1].append((d, p, q))
            for span in spans:
                first, last = min(p for _, p, _ in span), max(p for _, p, _ in span) + RUN - 1
                if len({q for *_, q in span}) >= LEAST_SHARE * runs and last - first < 2 * (runs + RUN):
                    out.add((label, first, last))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up documents around notices: whole, with changed words, in halves, and twice."""
    mit, bsd = TEMPLATES["mit"][2], TEMPLATES["bsd"][1]
    half = len(mit) // 2
    changed = mit.replace("merge, publish", "merge, print, publish").replace("persons", "people")
    return {1: f"Some words. {mit} More words.", 2: changed, 3: mit[:half], 4: mit[half:], 5: f"{bsd} and {bsd}", 6: "the software the software the software " * 20, 7: None, 8: "", 9: "x " * 20000 + bsd, 10: "all rights reserved all rights reserved"}


def test_spans_match_a_plain_search(documents, texts):
    got = {}
    for r in notice_spans(documents(texts)).collect():
        got.setdefault(r.doc_id, set()).add((r.label, r.first_word, r.last_word))
    assert got == {k: found for k, t in texts.items() if (found := plain_spans(t))}
    assert any(label == "mit" and last - first > 60 for label, first, last in got[1])


def test_halves_in_rows_of_one_document_make_no_notice(documents):
    words = TEMPLATES["isc"][0].split()
    halves = [" ".join(words[:16]), " ".join(words[16:])]
    rows = [(1, h, None, None) for h in halves] + [(2, halves[0], None, None)] * 2 + [(3, " ".join(words), None, None), (None, " ".join(words), None, None)]
    got = license_labels(documents(rows)).collect()
    assert len(got) == 6 and [r.doc_id for r in got if "isc" in r.labels] == [3]
    assert license_labels(documents(rows).where("false")).count() == 0
