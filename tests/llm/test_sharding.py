"""Shards of near equal bytes."""

import zlib
from collections import defaultdict

import pytest

from fieldledger.llm.sharding import shard_by_metadata


def check_shards(got, texts, shards):
    """Every row once, slots without gaps, and sizes that differ by little more than the longest text."""
    size = lambda t: len((t or "").encode()) + 1
    assert sorted((r.doc_id is None, r.doc_id, r.size, r.text_crc32) for r in got) == sorted((i is None, i, size(t), zlib.crc32((t or "").encode())) for i, t in texts)
    held = defaultdict(list)
    for r in got:
        held[r.shard].append(r)
    assert set(held) <= set(range(shards))
    for rows in held.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    sizes = [sum(r.size for r in held[k]) for k in range(shards)]
    longest = max(size(t) for _, t in texts)
    assert max(sizes) - min(sizes) <= 2 * longest * shards.bit_length(), sizes
    return held


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_hold_equal_bytes_in_spite_of_hot_values(documents, shards):
    rows = [(k, "corn " * (k % 50), "en" if k % 3 else None, "a" if k % 3 else f"s{k % 7}") for k in range(1500)]
    rows += [(None, "same", None, "a")] * 300 + [(7, None, "de", None), (8, "ü" * 4000, "de", "b")]
    got = shard_by_metadata(documents(rows), shards=shards).collect()
    check_shards(got, [(r[0], r[1]) for r in rows], shards)


def test_rows_of_a_shard_share_metadata(documents):
    rows = [(k, "t" * 20, "en", "ab"[k % 2]) for k in range(400)]
    got = shard_by_metadata(documents(rows), shards=2).collect()
    held = check_shards(got, [(r[0], r[1]) for r in rows], 2)
    assert {frozenset("ab"[r.doc_id % 2] for r in part) for part in held.values()} == {frozenset("a"), frozenset("b")}


def test_target_size_sets_the_number_of_shards(documents):
    rows = {k: "x" * 99 for k in range(100)}
    got = shard_by_metadata(documents(rows), target_bytes=2500).collect()
    check_shards(got, list(rows.items()), 4)
    assert {r.shard for r in got} == {0, 1, 2, 3}
    assert shard_by_metadata(documents(rows).where("false"), target_bytes=10).count() == 0
    with pytest.raises(ValueError):
        shard_by_metadata(documents(rows), shards=0)
