"""Linear-chain conditional random fields over batches of sequences.

Items (words or lines) of many sequences lie one after another; ``bounds``
holds where each sequence begins, with the number of items at last. Items are
described by feature numbers: those of item i are
``features[pointers[i]:pointers[i + 1]]``. Number 0 carries no weight.
Recursions step through positions and handle all sequences that are long
enough together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Feature weights (features x labels) and transition scores (label before x label)."""

    weights: np.ndarray
    moves: np.ndarray


def emissions(chain: Chain, features: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Score of every label for every item, from its features alone."""
    total = np.zeros((len(features) + 1, chain.weights.shape[1]))
    np.cumsum(chain.weights[features], axis=0, out=total[1:])
    return total[pointers[1:]] - total[pointers[:-1]]


def steps(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each position, the sequences that reach it and their item numbers there.

    Longer sequences come first, so every later step is a prefix of the one before.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    for t in range(int(lengths[0]) if len(lengths) else 0):
        n = int(np.searchsorted(-lengths, -t, side="left"))
        yield order[:n], starts[:n] + t


def scaled(x: np.ndarray) -> np.ndarray:
    """Each column divided by its sum."""
    return x / x.sum(axis=0)


def block_messages(own: np.ndarray, move: np.ndarray, at: list[tuple[int, int]], rank: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What reaches each block from the blocks before and after it in its sequence.

    Every block is summed up as one matrix, from the label before it to its
    last label; chaining the matrices takes a step a block, not a step an item.
    """
    k, n = len(move), len(rank)
    whole = np.repeat(np.eye(k)[:, :, None], n, axis=2)
    for t, (low, high) in enumerate(at):
        size = high - low
        now = (move.T @ whole[:, :, :size].reshape(k, -1)).reshape(k, k, size)
        if not t:
            now = np.where(first[rank], whole, now)
        now *= own[:, None, low:high]
        whole[:, :, :size] = now / now.sum(axis=(0, 1))
    ordered = np.empty_like(whole)
    ordered[:, :, rank] = whole
    entry, leave = np.ones((k, n)), np.ones((k, n))
    chained = list(steps(np.append(np.flatnonzero(first), n)))[1:]
    for _, now in chained:
        entry[:, now] = scaled(np.einsum("jin,in->jn", ordered[:, :, now - 1], entry[:, now - 1]))
    for _, now in reversed(chained):
        leave[:, now - 1] = scaled(np.einsum("jin,jn->in", ordered[:, :, now], leave[:, now]))
    return entry, leave


def marginals(scores: np.ndarray, moves: np.ndarray, bounds: np.ndarray, pairs: bool = False, block: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: probability of each label at each item.

    Also returns the expected number of moves between labels if pairs is true.
    Long sequences are handled in blocks side by side, with the same result.
    Inside, items are ordered by their place in the block, so that each step
    works on neighbouring memory.
    """
    move = np.exp(moves - moves.max())
    moved = np.zeros_like(move)
    if not len(scores):
        return np.zeros_like(scores), moved
    bounds = np.unique(bounds)
    pieces = -(-np.diff(bounds) // block)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    blocks = np.append(np.repeat(bounds[:-1], pieces) + place * block, bounds[-1])
    items = list(steps(blocks))
    rank, order = items[0][0], np.concatenate([i for _, i in items])
    ends = np.cumsum([len(i) for _, i in items])
    at = list(zip(np.append(0, ends[:-1]), ends, strict=True))
    own = np.exp(scores - scores.max(axis=1, keepdims=True)).T[:, order]
    first = place == 0
    entry = leave = np.ones((len(move), len(rank)))
    if not first.all():
        entry, leave = (x[:, rank] for x in block_messages(own, move, at, rank, first))
    before, after = np.empty_like(own), np.empty_like(own)
    now = np.where(first[rank], 1.0, move.T @ entry)
    for low, high in at:
        now = now[:, : high - low] * own[:, low:high]
        now /= now.sum(axis=0)
        before[:, low:high] = now
        now = move.T @ now
    now = np.empty((len(move), 0))
    for low, high in reversed(at):
        now = np.concatenate([now, leave[:, now.shape[1] : high - low]], axis=1)
        after[:, low:high] = now
        now = move @ (now * own[:, low:high])
        now /= now.sum(axis=0)
    if pairs:
        where = np.empty(len(order), dtype=np.int64)
        where[order] = np.arange(len(order))
        later = np.setdiff1d(np.arange(1, len(order)), bounds)
        left, right = before[:, where[later - 1]], (own * after)[:, where[later]]
        moved = move * ((left / np.einsum("in,ij,jn->n", left, move, right, optimize=True)) @ right.T)
    out = np.empty_like(scores)
    out[order] = scaled(before * after).T
    return out, moved


def best_path(scores: np.ndarray, moves: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Viterbi decoding: the labels of each sequence's most probable path."""
    best = scores.copy()
    came = np.zeros(scores.shape, dtype=np.int8)
    at = list(steps(bounds))
    for _, items in at[1:]:
        ways = best[items - 1][:, :, None] + moves
        came[items] = ways.argmax(axis=1)
        best[items] += ways.max(axis=1)
    labels = np.zeros(len(scores), dtype=np.int64)
    filled = bounds[1:] > bounds[:-1]
    last = bounds[1:][filled] - 1
    labels[last] = best[last].argmax(axis=1)
    for _, items in reversed(at[1:]):
        labels[items - 1] = came[items, labels[items]]
    return labels


def fit(features: np.ndarray, pointers: np.ndarray, kinds: np.ndarray, bounds: np.ndarray, labels: np.ndarray, n_features: int, n_labels: int, rounds: int = 40, rate: float = 0.3, shrink: float = 1e-4) -> Chain:
    """Maximise the likelihood of the given labels by full-batch gradient steps (Adam).

    kinds: for each item of the sequences, the number of the described item that it equals.
    """
    chain = Chain(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    if not len(labels):
        return chain
    given = np.eye(n_labels)[labels]
    later = np.setdiff1d(np.arange(1, len(labels)), bounds)
    seen = np.zeros((n_labels, n_labels))
    np.add.at(seen, (labels[later - 1], labels[later]), 1)
    sizes = np.diff(pointers)
    state = [[x, np.zeros_like(x), np.zeros_like(x)] for x in (chain.weights, chain.moves)]
    for n in range(1, rounds + 1):
        likely, moved = marginals(emissions(chain, features, pointers)[kinds], chain.moves, bounds, pairs=True)
        gap = [np.bincount(kinds, x, len(sizes)) for x in (given - likely).T]
        slope = np.stack([np.bincount(features, np.repeat(x, sizes), n_features) for x in gap], axis=1)
        for (x, mean, square), g in zip(state, (slope, seen - moved), strict=True):
            g = g / len(labels) - shrink * x
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x += rate * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-6)
        chain.weights[0] = 0
    return chain
