"""Words of a batch of texts as numpy arrays.

Texts arrive as UTF-8 bytes, so ASCII rules (white space, A-Z) are applied to
bytes and every other character is left alone. All functions work on whole
batches without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: White space that separates words: space and the characters 9 to 13.
SPACES = b" \t\n\v\f\r"
#: Texts are handled together up to this many bytes, which bounds the arrays.
BATCH_BYTES = 8_000_000
#: Bytes hashed at a time.
HASH_BYTES = 1 << 20

PRIME = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_class(separators: bytes) -> np.ndarray:
    """Table over byte values: true where the byte is part of a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


WORD_BYTES = byte_class(SPACES)
#: Words of letters and digits: every other ASCII character separates.
ALNUM_BYTES = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_IS = np.arange(256, dtype=np.uint8)


@dataclass
class Words:
    """Words of the texts of one batch, in order.

    data: the texts' bytes one after another; offsets: where each text begins,
    with the end at last; starts, ends: each word's bytes; bounds: index of
    each text's first word, with the number of words at last.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def text_bytes(column: pa.Array, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column (null: empty), with A-Z lower-cased if fold."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return (LOWER[data] if fold else data), ends - ends[0]


def split_words(column: pa.Array, fold: bool = True, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Split every text of a column into its words."""
    data, offsets = text_bytes(column, fold)
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first[filled] = inside[filled]
    last[filled[1:] - 1] = inside[filled[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking 64-bit number for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * PRIME)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


UP, DOWN = powers(PRIME, HASH_BYTES), powers(INVERSE, HASH_BYTES)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal for equal words in any batch."""
    up, down = UP, DOWN
    out = np.empty(len(words.starts), dtype=np.uint64)
    at = 0
    while at < len(out):
        begin = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, begin + HASH_BYTES, side="right")))
        span = words.data[begin : words.ends[to - 1]]
        if len(span) > len(up):  # one very long word
            up, down = powers(PRIME, len(span)), powers(INVERSE, len(span))
        total = np.zeros(len(span) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[span] * up[: len(span)], out=total[1:])
        s, e = words.starts[at:to] - begin, words.ends[at:to] - begin
        out[at:to] = (total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)
        at = to
    return mix(out)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value occurs first, and which of them every value is."""
    back = pa.array(values).dictionary_encode().indices.to_numpy()
    which = np.zeros(int(back.max()) + 1 if len(back) else 0, dtype=np.int64)
    which[back[::-1]] = np.arange(len(back) - 1, -1, -1)
    return which, back


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of size consecutive values (one for every start that has them all)."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * PRIME + hashes[k : k + n]
    return mix(out)


def runs_inside(bounds: np.ndarray, size: int) -> np.ndarray:
    """Starts of the runs of size words that lie within one text."""
    n = max(0, int(bounds[-1]) - size + 1)
    inside = np.ones(n, dtype=bool)
    for k in range(1, size):
        cut = bounds[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] = False
    return np.flatnonzero(inside)


def repeats_in_text(values: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values their own text holds twice or more, and which it has held before."""
    which, back = distinct(values ^ mix(text_of.astype(np.uint64) + PRIME))
    return np.bincount(back, minlength=len(which))[back] > 1, which[back] < np.arange(len(back))


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n items lie in one of the runs of size items that begin at starts."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges[:-1]) > 0


def spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers from each first up to before its last, one span after the other."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def sums(values: np.ndarray, cuts: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
    """Sum of the values between neighbouring cuts, or from each cut to its end."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[cuts[1:]] - total[cuts[:-1]] if ends is None else total[ends] - total[cuts]


def small_batches(batches: Iterable[pa.RecordBatch], text: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most so many bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text), False)
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
