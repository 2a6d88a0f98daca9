"""Main text of web pages, with boilerplate found by suffix arrays of each host.

A page's markup is read into text blocks. Blocks that the markup itself sets
apart (menus, footers, adverts and the like) are never text. The token streams
of all pages of a host are put one after another and their suffixes sorted:
neighbours that begin alike are runs of words that several pages hold. Runs on
a clear share of the host's pages are boilerplate, and only the words between
them are kept, so a passage that a few pages quote stays.

Copies of an article share long runs too. So each frequent run is checked: it
is boilerplate only if at least half of the pages that hold it do so outside a
marked article. Where a page marks its article, its text is taken from there.

A large host is sorted in shards. A run on a clear share of the host's pages is
on such a share of some shard's pages; those found there are counted on all.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.graphs import free_unused_files
from fieldledger.llm.words import Words, covered, hash_runs, hash_words, runs_inside, split_words
from fieldledger.session import new_output_dir
from fieldledger.sources.tables import read_table

#: Least words in a row that can be boilerplate, and the least pages and share of a host's pages that hold them.
LEAST_WORDS, LEAST_PAGES, LEAST_SHARE = 5, 3, 0.2
#: Pages of a host sorted in one task.
PAGES = 500

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>|<[a-z][^<>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ROLES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
#: Elements that run on within a line of text.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words of class, id or role, that set a part of the page apart from its text.
APART = set("head title nav header footer aside form menu button select dialog".split())
APART_ROLES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu nav navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split())
ARTICLE = {"article", "main"}


def page_blocks(page: str) -> tuple[str | None, list[str], list[str]]:
    """Text of the marked article (none if there is no mark), other blocks, and blocks set apart."""
    article, other, apart, parts = [], [], [], []
    stack: list[tuple[str, bool]] = []
    open_names: Counter = Counter()
    inside = away = 0
    marked, at = False, 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            (apart if away else article if inside else other).append(text)

    for tag in MARKUP.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name in INLINE:
            continue
        close_block()
        if tag["end"]:
            while open_names[name]:
                top, aside = stack.pop()
                open_names[top] -= 1
                inside -= top in ARTICLE
                away -= aside
                if top == name:
                    break
        elif name not in VOID and not tag["rest"].endswith("/"):
            roles = {w for value in ROLES.findall(tag["rest"]) for w in re.split(r"[^a-z]+", value.lower())}
            aside = name in APART or bool(roles & APART_ROLES)
            stack.append((name, aside))
            open_names[name] += 1
            inside += name in ARTICLE
            away += aside
            marked |= name in ARTICLE and not away
    parts.append(page[at:])
    close_block()
    return " ".join(article) if marked else None, other, apart


def suffix_array(tokens: np.ndarray, page_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, and how many tokens each shares with the one before it.

    Suffixes end with their page. They are ranked by their first 1, 2, 4, ...
    tokens until all differ or end, each time only those that are still alike;
    the ranks of each length then give the shared tokens of neighbours, the
    longest steps first.
    """
    n = len(tokens)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.searchsorted(page_of, page_of, side="right")
    ranks, alike, after, length = [np.zeros(n, dtype=np.int64)], np.arange(n), np.unique(tokens, return_inverse=True)[1], 1
    while len(alike):
        keys, which, counts = np.unique(ranks[-1][alike] * (n + 1) + after, return_inverse=True, return_counts=True)
        rank, before = keys // (n + 1), np.cumsum(counts) - counts
        ranks.append(ranks[-1].copy())
        ranks[-1][alike] = (rank + before - before[np.searchsorted(rank, rank)])[which]
        alike = alike[(counts[which] > 1) & (alike + length <= ends[alike])]
        at = alike + length
        after = np.where(at < ends[alike], ranks[-1][np.minimum(at, n - 1)] + 1, 0)
        length *= 2
    del ranks[0]
    order = np.argsort(ranks[-1], kind="stable")
    one, two, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        fits = np.maximum(one + (1 << k) - ends[order[:-1]], two + (1 << k) - ends[order[1:]]) <= 0
        same = fits & (ranks[k][np.minimum(one, n - 1)] == ranks[k][np.minimum(two, n - 1)])
        one, two = one + (same << k), two + (same << k)
        shared[1:] += same << k
    return order, shared


def page_words(streams: list[str]) -> tuple[Words, np.ndarray]:
    """Words of every page's blocks, and their hashes."""
    words = split_words(pa.array(streams, pa.string()), fold=False)
    return words, hash_words(words)


def run_names(hashes: np.ndarray) -> np.ndarray:
    """What the run of the least number of words from each place on is called on every shard."""
    return hash_runs(hashes, LEAST_WORDS).view(np.int64)


def shared_runs(streams: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of words on the pages, and how many of the pages hold each."""
    words, hashes = page_words(streams)
    page_of = words.text_of
    order, shared = suffix_array(hashes, page_of)
    whole = np.searchsorted(page_of, page_of, side="right")[order] - order >= LEAST_WORDS
    group = np.cumsum(shared < LEAST_WORDS)[whole]
    order = order[whole]
    pairs = np.unique(np.stack([group, page_of[order]], axis=1), axis=0) if len(order) else np.zeros((0, 2), np.int64)
    groups, first = np.unique(group, return_index=True)
    return run_names(hashes)[order[first]], np.bincount(np.searchsorted(groups, pairs[:, 0]), minlength=len(groups))


def pages_with(streams: list[str], runs: np.ndarray) -> np.ndarray:
    """For every run (sorted) and page whether the page holds it, as distinct numbers run * pages + page."""
    words, hashes = page_words(streams)
    at = runs_inside(words.bounds, LEAST_WORDS)
    at = at[np.isin(run_names(hashes)[at], runs)]
    return np.unique(np.searchsorted(runs, run_names(hashes)[at]) * len(streams) + words.text_of[at])


def without_runs(streams: list[str], runs: np.ndarray) -> list[str]:
    """The pages' words outside the given runs."""
    words, hashes = page_words(streams)
    at = runs_inside(words.bounds, LEAST_WORDS)
    drop = covered(at[np.isin(run_names(hashes)[at], runs)], LEAST_WORDS, len(hashes))
    texts = list(streams)
    for page in np.unique(words.text_of[drop]):
        a, b = words.bounds[page : page + 2]
        texts[page] = b" ".join(words.data[words.starts[k] : words.ends[k]].tobytes() for k in np.flatnonzero(~drop[a:b]) + a).decode()
    return texts


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per input row: page_id, url, text, n_chars.

    Character references are decoded and white space within a block becomes
    one space; blocks are joined by one space in page order. Null and empty
    pages have empty text. Pages without url are compared with each other.
    Repeated rows each give their row and count as pages of their own. Other
    columns are ignored.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit(""))

    kind = pages.schema["page_id"].dataType.simpleString()
    pages = pages.select("page_id", "url", host.alias("host"), "html")

    def stored(small: DataFrame, name: str) -> DataFrame:
        """Its size tells Spark how to join it, and the shuffled pages behind it can go."""
        path = new_output_dir(spark, name)
        small.write.parquet(path)
        free_unused_files(spark)
        return spark.read.schema(small.schema).parquet(path)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                article, other, _ = zip(*(page_blocks(p or "") for p in batch.column("html").to_pylist()), strict=True)
                batch = batch.drop_columns(["html"])
                yield batch.append_column("article", pa.array(article, pa.string())).append_column("rest", pa.array(map(" ".join, other), pa.string()))

    # Runs on a clear share of a shard's pages, whose suffixes are sorted together.
    hosts = stored(pages.groupBy("host").agg(F.count("*").alias("pages"), F.ceil(F.count("*") / PAGES).alias("shards")), "page-hosts")
    parsed = pages.mapInArrow(read, f"page_id {kind}, url string, host string, article string, rest string")
    shard = F.pmod(F.xxhash64("page_id", "url", "article", "rest"), F.col("shards"))
    dealt = parsed.join(hosts, "host").select("host", "shards", "article", "rest", F.concat_ws("/", shard, "host").alias("shard"))

    def search(table: pa.Table) -> pa.Table:
        runs, n = shared_runs([t or "" for t in table.column("article").to_pylist()] + table.column("rest").to_pylist())
        runs = runs[(n >= LEAST_SHARE * table.num_rows) & (n >= (LEAST_PAGES if table.column("shards")[0].as_py() == 1 else 1))]
        return pa.table({"host": pa.array([table.column("host")[0].as_py()] * len(runs), pa.string()), "run": runs})

    found = dealt.groupBy("shard").applyInArrow(search, "host string, run bigint")
    found = stored(found.groupBy("host").agg(F.collect_set("run").alias("runs")), "page-runs")

    def by_host(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.RecordBatch]]:
        """Read pages of one host at a time, with the host's runs in order."""
        for batch in read(batches):
            host = batch.column("host").dictionary_encode()
            for k, name in enumerate(host.dictionary.to_pylist()):
                own = batch.take(np.flatnonzero(host.indices.to_numpy() == k))
                yield name, np.sort(np.array(own.column("runs")[0].as_py() or [], dtype=np.int64)), own

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, runs, own in by_host(batches):
            inside = pages_with([t or "" for t in own.column("article").to_pylist()], runs)
            outside = pages_with(own.column("rest").to_pylist(), runs)
            n, n_outside = (np.bincount(held // own.num_rows, minlength=len(runs)) for held in (np.union1d(inside, outside), outside))
            yield pa.RecordBatch.from_pydict({"host": pa.array([name] * len(runs), pa.string()), "run": runs, "n": n, "outside": n_outside})

    counted = pages.join(found, "host").mapInArrow(count, "host string, run bigint, n bigint, outside bigint")
    counted = counted.groupBy("host", "run").agg(F.sum("n").alias("n"), F.sum("outside").alias("outside")).join(hosts, "host")
    boilerplate = counted.where((F.col("n") >= LEAST_PAGES) & (F.col("n") >= LEAST_SHARE * F.col("pages")) & (2 * F.col("outside") >= F.col("n")))
    boilerplate = stored(boilerplate.groupBy("host").agg(F.collect_list("run").alias("runs")), "page-boilerplate")

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs, own in by_host(batches):
            texts = [rest if article is None else article for article, rest in zip(own.column("article").to_pylist(), own.column("rest").to_pylist(), strict=True)]
            texts = without_runs(texts, runs) if len(runs) else texts
            yield own.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))

    texts = pages.join(boilerplate, "host", "left").mapInArrow(finish, f"page_id {kind}, url string, text string")
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page."""
    return main_texts(read_table(spark, root, "pages"))
