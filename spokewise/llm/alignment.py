"""Local alignment of short reference texts with passages of documents, by words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Alignments worked on at a time, and cells of their bands.
TOGETHER, CELLS = 512, 1 << 20


class References(NamedTuple):
    """Word hashes of reference texts, one after another."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> References:
        sizes = np.array([len(x) for x in texts], dtype=np.int64)
        return cls(np.concatenate([*texts, np.zeros(1, np.uint64)]), np.cumsum(sizes) - sizes, sizes)


class Matches(NamedTuple):
    score: np.ndarray  # share of the reference's words that match, less errors
    start: np.ndarray  # first aligned word
    end: np.ndarray  # word after the last


def band(size: np.ndarray) -> np.ndarray:
    """How many words an alignment may drift from its seed."""
    return np.maximum(4, size // 4)


def align(references: References, which: np.ndarray, words: np.ndarray, origin: np.ndarray,
          low: np.ndarray, high: np.ndarray, drift: np.ndarray | None = None) -> Matches:
    """Banded Smith-Waterman alignments, many at a time.

    Reference `which[k]` is laid so that its first word meets word `origin[k]`
    of `words`, within the document that spans `low[k]` to `high[k]`.  It may drift
    `drift[k]` words from there, or else as many as `band` allows.  A match
    counts 1; a wrong, missing or additional word -1.
    """
    drift = band(references.sizes[which]) if drift is None else drift
    out = Matches(np.zeros(len(which)), np.zeros(len(which), np.int64), np.zeros(len(which), np.int64))
    order = np.argsort(references.sizes[which], kind="stable")  # neighbours have similar sizes
    sizes, at = references.sizes[which][order], 0
    while at < len(order):
        some = order[at : min(at + TOGETHER, int(np.searchsorted(sizes, 2 * sizes[at], side="right")))]
        some = some[: max(1, CELLS // (2 * int(drift[some].max()) + 1))]
        at += len(some)
        for whole, part in zip(out, _align(references, which[some], words, origin[some], low[some], high[some], int(drift[some].max())), strict=True):
            whole[some] = part
    return out


def _align(references, which, words, origin, low, high, most):
    sizes = references.sizes[which]
    step = np.arange(2 * most + 1)
    score = np.zeros((len(which), len(step)), np.int32)
    start = np.zeros(score.shape, np.int64)
    best, first, last = np.zeros(len(which), np.int32), np.zeros(len(which), np.int64), np.zeros(len(which), np.int64)
    rows = np.arange(len(which))
    for i in range(int(sizes.max())):
        place = origin[:, None] + (i - most) + step
        inside = (place >= low[:, None]) & (place < high[:, None])
        same = inside & (words[np.clip(place, 0, len(words) - 1)] == references.words[np.minimum(references.starts[which] + i, len(references.words) - 1)][:, None])
        start = np.where(score > 0, start, place)
        now = score + np.where(same, 1, -1)
        skipped, from_skipped = np.full_like(score, -1), start.copy()  # a word of the reference is missing
        skipped[:, :-1], from_skipped[:, :-1] = score[:, 1:] - 1, start[:, 1:]
        start = np.where(skipped > now, from_skipped, start)
        now = np.where(inside, np.maximum(np.maximum(now, skipped), 0), 0)
        reach = np.maximum.accumulate(now + step, axis=1)  # the document has additional words
        source = np.maximum.accumulate(np.where(now + step == reach, step, 0), axis=1)
        score = np.where(inside, reach - step, 0).astype(np.int32)
        start = np.take_along_axis(start, source, 1)
        top = score.argmax(1)
        better = (score[rows, top] > best) & (i < sizes)
        best[better] = score[rows, top][better]
        first[better], last[better] = start[rows, top][better], place[rows, top][better] + 1
    return best / np.maximum(sizes, 1), first, last


def seeds_in(grams: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of `grams` that occur in the sorted `index`, and where there."""
    if not len(index) or not len(grams):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits = max(16, int(len(index)).bit_length() + 5)
    mask = np.uint64((1 << bits) - 1)
    maybe = np.zeros(1 << bits, bool)
    maybe[(index & mask).astype(np.int64)] = True
    at = np.flatnonzero(maybe[(grams & mask).astype(np.int64)])
    found = np.minimum(np.searchsorted(index, grams[at]), len(index) - 1)
    hit = index[found] == grams[at]
    return at[hit], found[hit]
