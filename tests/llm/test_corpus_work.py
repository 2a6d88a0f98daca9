"""Word model, mixing, packing, web text and the pipeline against plain versions."""

import collections
import math
import time
import tracemalloc
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldledger.llm.mixing import fair_order, interleave_sources
from fieldledger.llm.packing import best_fit, fewest_bins, local_search, packed_sequences
from fieldledger.llm import webtext
from fieldledger.llm.webtext import main_texts, shared_runs, suffix_array


@pytest.mark.parametrize("weights", [[0.7, 0.2, 0.0999, 0.0001], [1 / 3, 1 / 3, 1 / 3], [5, 1, 1e-6], [1.0]])
def test_order_stays_within_one_block_of_the_exact_weights(weights):
    exact = [Fraction(w) / sum(map(Fraction, weights)) for w in weights]
    done = [0] * len(weights)
    for now, (slot, k, j) in enumerate(fair_order(weights, [10_000] * len(weights))[:10_000]):
        assert (slot, j) == (now, done[k])
        done[k] += 1
        assert all(abs((now + 1) * w - d) < 1 for w, d in zip(exact, done))


def test_order_goes_on_when_sources_end():
    order = fair_order([0.9, 0.1], [3, 20])
    assert sorted((k, j) for _, k, j in order) == [(0, j) for j in range(3)] + [(1, j) for j in range(20)]
    assert [s for s, *_ in order] == sorted({s for s, *_ in order})


def test_mixing_keeps_all_rows_and_follows_weights(documents):
    rows = [(k, "t", None, "a" if k % 10 else None if k % 20 else "b") for k in range(2000)] + [(7, "t", None, "a")] * 2
    mixed = interleave_sources(documents(rows), block_rows=5)
    got = sorted(mixed.collect(), key=lambda r: (r.slot, r.place))
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert len({(r.slot, r.place) for r in got}) == len(got)
    assert {r.source for r in got[:50]} == {"a", "b", None}
    given = interleave_sources(documents(rows), {"a": 1.0, "b": 3.0}, block_rows=1).where("slot < 40").groupBy("source").count().collect()
    assert dict(given)["b"] in (23, 24, 25)
    assert interleave_sources(documents(rows).where("false")).count() == 0


def test_packing_round_trip(documents):
    from tokenizers import Tokenizer
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: None, 2: "", 3: " lead", 4: "two  spaces\n\n and\ttab ", 5: "word " * 5000, 6: "a<|endoftext|> b c", 7: "nbsp   end", 8: "x  y  z", 9: "It's 12 o'clock, isn't it?", 10: "line.\nNext line \nlast"}
    got = packed_sequences(documents(texts)).collect()
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}
    pieces = collections.defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.length == len(part) <= 2048 and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.length))
    for k, own in pieces.items():
        assert sum(n for _, n in own) == len(ids[k]) and all(n == 2048 for _, n in own[1:])
    filled = collections.defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
    for own in filled.values():
        assert [a for a, _ in sorted(own)] == [0, *np.cumsum([n for _, n in sorted(own)])[:-1]]
    assert len(filled) == -(-sum(map(len, ids.values())) // 2048)
    assert packed_sequences(documents(texts).where("false")).count() == 0


def test_packed_sequences_follow_source_weights(spark, documents):
    rows = [(k, f"{k} " + "word " * (k * 37 % 900), None, "a" if k % 10 else "b") for k in range(6000)]
    got = corpus_pipeline.pack_documents(spark, documents(rows), "").collect()
    assert sorted(r.doc_id for r in got) == list(range(6000))
    filled = collections.defaultdict(list)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sum(n for n, _ in filled[r.sequence_id])
        filled[r.sequence_id].append((r.length, r.doc_id % 10 == 0))
    assert max(sum(n for n, _ in own) for own in filled.values()) <= 2048
    assert len(filled) <= -(-sum(r.length for r in got) // 2048) + 3
    # By the roots of their sizes a quarter of the documents come from b until it has ended.
    in_order = [b for own in filled.values() for _, b in own]
    assert 0.22 < np.mean(in_order[:2000]) < 0.28 and not any(in_order[4000:])


def test_local_search_empties_bins():
    lengths = np.array([6, 6, 4, 4, 3, 3, 2, 2])
    start = [[0, 4], [1, 5], [2, 3], [6, 7]]
    bins = local_search([list(b) for b in start], lengths, 10)
    assert len(bins) == 3 and sorted(k for b in bins for k in b) == list(range(8))
    assert all(lengths[b].sum() <= 10 for b in bins)
    assert len(best_fit(np.array([7, 6, 5, 4, 3]), 10)) == 3


def test_local_search_improves_on_best_fit():
    deal, saved = np.random.default_rng(3), 0
    for _ in range(300):
        lengths = deal.integers(15, 60, 30)
        start = best_fit(lengths, 100)
        bins = local_search([list(b) for b in start], lengths, 100)
        assert sorted(k for b in bins for k in b) == list(range(30)) and all(lengths[b].sum() <= 100 for b in bins)
        assert fewest_bins(lengths, 100) <= len(bins) <= len(start)
        saved += len(start) - len(bins)
    assert saved > 0


@pytest.mark.parametrize(("low", "high"), [(1025, 1500), (683, 720), (10, 900)])
def test_many_pieces_pack_in_seconds(low, high):
    lengths = np.random.default_rng(4).integers(low, high, 50_000)
    began = time.monotonic()
    bins = local_search(best_fit(lengths), lengths)
    assert time.monotonic() - began < 30
    assert sum(map(len, bins)) == 50_000 and all(lengths[b].sum() <= 2048 for b in bins)


def test_very_long_white_space_packs(documents):
    text = "a" + " " * 3_000_000 + "b"
    got = packed_sequences(documents({1: text, 2: "b"})).collect()
    assert sum(r.length for r in got if r.doc_id == 1) == 3_000_002  # the last space belongs to the word after it
    assert len({r.sequence_id for r in got}) == -(-3_000_004 // 2048)


def test_suffix_array_matches_brute_force():
    deal = np.random.default_rng(2)
    tokens, pages = deal.integers(0, 3, 300), np.repeat(np.arange(12), 25)
    tokens[50:75] = tokens[100:125]  # a copied page
    suffix = lambda k: tuple(tokens[k : (k // 25 + 1) * 25])
    order, shared = suffix_array(tokens, pages)
    assert [suffix(k) for k in order] == sorted(map(suffix, range(300)))
    alike = lambda a, b: next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert shared.tolist() == [0, *(alike(suffix(a), suffix(b)) for a, b in zip(order, order[1:]))]
    assert [len(x) for x in suffix_array(tokens[:0], pages[:0])] == [0, 0]


def test_runs_count_each_page_once():
    runs, n = shared_runs(["a b c d e f", "x a b c d e", "a b c d e a b c d e", "a b c d", ""])
    assert sorted(n) == [1] * (len(n) - 1) + [3]


def test_boilerplate_is_found_over_all_shards_of_a_host(spark, monkeypatch):
    monkeypatch.setattr(webtext, "PAGES", 10)
    # Made-up pages: a line on a third of them, in no shard often, and a passage that two pages quote.
    quote = "<p>quoted words that only two of all these pages hold</p>"
    rows = [(k, f"http://h/{k}", f"<p>own{k} text{k} number{k} of{k} page{k} {k}</p>" + ("<p>write to us at any time</p>" if k % 3 == 0 else "") + (quote if k < 2 else "")) for k in range(90)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert not any("write to us" in t for t in got.values()) and got[3] == "own3 text3 number3 of3 page3 3"
    assert sum("quoted words that only two" in t for t in got.values()) == 2


def test_boilerplate_goes_from_marked_articles_and_copied_articles_stay(spark):
    # Made-up pages: a line in some articles and, on most pages, outside them; and an article that half of the pages copy.
    line, copied = "<p>write to us at any time</p>", "<p>the same report stands on many of these pages</p>"
    article = lambda k: f"<article><p>own{k} text{k}</p>{line if k < 4 else ''}{copied if k % 2 else ''}</article>"
    rows = [(k, f"http://h/{k}", article(k) + (line if k > 2 else "")) for k in range(12)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {k: f"own{k} text{k}" + (" the same report stands on many of these pages" if k % 2 else "") for k in range(12)}


def test_pages_keep_their_articles_without_the_mark(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    words = lambda df: {r.page_id: collections.Counter(r.text.split()) for r in df.collect()}
    want = words(main_texts(pages))
    got = words(main_texts(pages.withColumn("html", F.regexp_replace("html", "(?i)</?(article|main)[^>]*>", ""))))
    kept = sum((got[k] & w).total() for k, w in want.items()) / sum(w.total() for w in want.values())
    assert kept > 0.98


def test_web_text(spark):
    marked = '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><li>Menu</li></nav><article><h1>A &amp; B</h1><p>One <b>bo</b>ld<br>two&nbsp; \n three<p>last</p><div class="reader comments"><p>No</p></div></article><footer>F</footer></body></html>'
    plain = "<body><div>All about us and our shop</div><p>{0} is what page {0}</p><p>Call us on any working day</p></body>"
    rows = [(1, "http://a/1", marked), (2, None, None), (3, "http://a/3", ""), (4, "http://a/4", "<p>open <b>text"), (5, "x", "<a href='\">broken <p>q")]
    rows += [(10 + k, f"http://b/{k}", plain.format(k)) for k in range(3)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit("other"))
    got = {r.page_id: r.text for r in main_texts(pages).collect()}
    assert got[1] == "A & B One bold two three last"
    assert (got[2], got[3], got[4]) == ("", "", "open text")
    assert [got[10 + k] for k in range(3)] == [f"{k} is what page {k}" for k in range(3)]
    assert main_texts(pages.where("false")).count() == 0


def test_pipeline_keeps_clean_documents(spark, small):
    packed = corpus_pipeline.run(spark, small)
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    texts = {r.text.lower() for r in docs.where(F.col("doc_id").isin(kept)).collect()}
    assert len(texts) == len(kept) > 0.7 * docs.count()
