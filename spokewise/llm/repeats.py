"""Periodic stretches of words, found exactly.

A run is a stretch that repeats itself with some period and that neither
neighbouring word continues.  Candidates come from comparing the words at grid
points with those one period later; the distance between grid points grows with
the period, so that a text of n words needs about n log n of them.  How far each
match reaches is answered by `Matcher` in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokewise.llm.batches import map_texts
from spokewise.llm.text_arrays import Block, blocks, mix, ngrams, words

#: Every difference modulo SPAN occurs between two members of COVER.
SPAN, COVER = 13, (0, 1, 3, 9)
#: Words that a run has at least; grid points compared at a time.
LEAST, POINTS = 12, 1 << 21
#: Marks that equal no word and no other mark count up from here before they are scrambled.
_MARKS = 1 << 62


def _to_cover() -> np.ndarray:
    """For two residues, how many steps lead both of them into the cover."""
    inside = np.isin(np.arange(2 * SPAN) % SPAN, COVER)
    return np.array([[next(s for s in range(SPAN) if inside[a + s] and inside[b + s]) for b in range(SPAN)] for a in range(SPAN)])


_STEPS = _to_cover()
_RANK = np.array([COVER.index(r) if r in COVER else 0 for r in range(SPAN)])


class Matcher:
    """How many items two suffixes of one sequence have in common at their start.

    Only suffixes at cover positions are sorted, by blocks of SPAN items.  Any
    two positions reach such suffixes within SPAN steps; a table of range minima
    over neighbouring suffixes tells how many blocks these share.
    """

    def __init__(self, items: np.ndarray):
        ends = mix(np.arange(2 * SPAN + len(COVER), dtype=np.uint64) + np.uint64(_MARKS - 1024))
        self.items = np.concatenate((items, ends[: 2 * SPAN]))
        names = ngrams(self.items, SPAN)
        chains = [np.append(names[c::SPAN], ends[2 * SPAN + k]) for k, c in enumerate(COVER)]
        self.first = np.cumsum([0, *map(len, chains[:-1])])
        self.place, shared = self._sort(np.concatenate(chains))
        self.minima = [shared]
        while (half := 1 << (len(self.minima) - 1)) * 2 <= len(shared):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _sort(chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each suffix, and how many blocks neighbours in that order share."""
        rank = np.unique(chain, return_inverse=True)[1]
        levels, step = [rank.astype(np.int32)], 1
        while rank.max() + 1 < len(rank):
            after = np.zeros(len(rank), np.int64)
            after[:-step] = rank[step:] + 1
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
            levels.append(rank.astype(np.int32))
            step *= 2
        order = np.argsort(rank)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int32)
        for k in range(len(levels) - 1, -1, -1):
            same = (levels[k][a] == levels[k][b]) * np.int32(1 << k)
            shared += same
            a += same
            b += same
        return levels[-1], shared

    def _direct(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
        out = np.zeros(len(a), np.int64)
        live = np.flatnonzero(np.broadcast_to(limit, len(a)) > 0)
        for k in range(SPAN):
            live = live[self.items[a[live] + k] == self.items[b[live] + k]]
            out[live] += 1
            live = live[np.broadcast_to(limit, len(a))[live] > k + 1]
            if not len(live):
                break
        return out

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common items from the different positions `a` and `b` on."""
        steps = _STEPS[a % SPAN, b % SPAN]
        out = self._direct(a, b, steps)
        far = np.flatnonzero(out == steps)
        a, b = a[far] + steps[far], b[far] + steps[far]
        x, y = (self.place[self.first[_RANK[p % SPAN]] + p // SPAN] for p in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        common = np.empty(len(far), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            common[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        common *= SPAN
        out[far] += common + self._direct(a + common, b + common, SPAN)
        return out


class Runs(NamedTuple):
    text: np.ndarray  # which text a run lies in
    start: np.ndarray  # its first word within the text
    length: np.ndarray
    period: np.ndarray


def _grid(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts, word positions and periods such that every run is met at one of them."""
    text = np.repeat(np.arange(len(counts)), counts // 2)
    period = np.arange(len(text)) - np.repeat(np.cumsum(counts // 2) - counts // 2, counts // 2) + 1
    keep = counts[text] >= np.maximum(LEAST, 2 * period)
    text, period = text[keep], period[keep]
    step = np.maximum(LEAST - period, period)  # a run matches its own shift over at least so many words
    points = -(-(counts[text] - period) // step)
    upto, at = np.cumsum(points), 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + POINTS, side="right")))
        n = points[at:to]
        which = np.repeat(np.arange(at, to), n)
        yield text[which], (np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)) * step[which], period[which]
        at = to


def find_runs(hashes: np.ndarray, bounds: np.ndarray) -> Runs:
    """All runs of several texts, by text, start and period.

    `hashes` holds the words of one text after another and `bounds` where each
    begins.  A mark behind each text keeps matches within it.
    """
    counts = np.diff(bounds)
    first = bounds[:-1] + np.arange(len(counts))
    items = np.insert(hashes, bounds[1:], mix(np.arange(len(counts), dtype=np.uint64) + np.uint64(_MARKS)))
    found, matchers = [np.zeros((4, 0), np.int64)], None
    for text, at, period in _grid(counts):
        at = at + first[text]
        hit = np.flatnonzero(items[at] == items[at + period])
        if not len(hit):
            continue
        matchers = matchers or (Matcher(items), Matcher(items[::-1]))
        text, at, period = text[hit], at[hit], period[hit]
        start = at - matchers[1](len(items) - at, len(items) - at - period)
        length = at + period + matchers[0](at, at + period) - start
        found.append(np.stack([text, start - first[text], length, period])[:, length >= np.maximum(LEAST, 2 * period)])
    text, start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start, text))
    text, start, length, period = text[order], start[order], length[order], period[order]
    # A multiple of a period covers the same stretch; the smallest comes first.
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)
    text, start, length, period = text[new], start[new], length[new], period[new]
    order = np.lexsort((period, start, text))
    return Runs(text[order], start[order], length[order], period[order])


def _joined(block: Block, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One string a text: its words, given by their bytes, with single spaces between them."""
    size = ends - starts + 1
    upto = np.concatenate(([0], np.cumsum(size)))
    data = np.append(block.data, np.uint8(32))[np.repeat(starts - upto[:-1], size) + np.arange(upto[-1])]
    data[upto[1:] - 1] = 32
    last = upto[bounds[1:][np.diff(bounds) > 0]] - 1  # the space after a text's last word
    data = np.delete(data, last)
    offsets = upto[bounds] - np.concatenate(([0], np.cumsum(np.diff(bounds) > 0)))
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _work(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
    runs, kept = [], []
    for block in blocks(texts):
        w = words(block, lower=False)
        r = find_runs(w.hashes, w.bounds)
        edges = np.searchsorted(r.text, np.arange(len(w.bounds)))
        items = pa.StructArray.from_arrays([pa.array(x) for x in (r.start, r.length, r.period)], names=["start", "length", "period"])
        runs.append(pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), items))
        change = np.zeros(len(w.hashes) + 1, np.int64)
        at = w.bounds[r.text] + r.start
        np.add.at(change, at + r.period, 1)
        np.add.at(change, at + r.length, -1)
        keep = np.cumsum(change[:-1]) == 0
        left = np.concatenate(([0], np.cumsum(keep)))[w.bounds]
        kept.append(_joined(block, w.starts[keep], w.ends[keep], left))
    return [ids, pa.concat_arrays(runs), pa.concat_arrays(kept)]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Every run of each document, and its text with one round of each run.

    One row per row of `documents` (doc_id, text): doc_id, runs, an array of
    (start, length, period) in words by start and period, and collapsed, the words
    that no run repeats, with single spaces between them.  A run has at least 12
    words and two rounds.  Null, empty and blank texts have no runs and an empty
    collapsed text; repeated rows give repeated results.  Texts aren't cut, so
    a task's memory follows the longest one.
    """
    return map_texts(documents.withColumn("doc_id", documents["doc_id"].cast("long")), "doc_id", "text",
                     "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string", _work)
