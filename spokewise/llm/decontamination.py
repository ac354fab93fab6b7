"""Finding copies of benchmark items in training documents, edited ones included.

A match scores one for each matching word and loses one for each error, so its
matching words form at most one run more than it has errors.  Hence a passage that
scores k holds at least k - 1 of the item's pairs of neighbouring words.  Documents
with fewer are passed over, all others are aligned with the item, wherever enough
pairs lie close together.

To find those documents, an index leads from pairs of words to items.  Of each item
it needs only so many pairs that the rest alone can't be enough, and it leaves out
those that most items have.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from spokewise.llm.alignment import References, align, seeds_in
from spokewise.llm.batches import map_texts
from spokewise.llm.text_arrays import Words, blocks, ngrams, words

#: Items whose words are held in memory at a time; a larger benchmark takes several passes.
ITEMS_TOGETHER = 50_000
#: Words that an item has at least; shorter ones occur by chance.
SHORTEST = 3
#: Documents and items whose pairs of words are compared at a time.
COMPARED = 1 << 14


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Passages of `documents` (doc_id, text) that align with items of `benchmark` (item_id, text).

    One row per document and item: doc_id, item_id, score (share of the item's
    words that match, less errors; `least` or more), start_word and end_word of
    the passage.  Null texts count as empty; items of fewer than SHORTEST words match
    nothing, nor do passages without two neighbouring words of the item.  Repeated
    items and documents are reported once.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").dropDuplicates(["item_id"])
    portions = -(-items.count() // ITEMS_TOGETHER)
    found = [_find(documents, items.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == k), least) for k in range(portions)]
    if not found:
        return _find(documents.limit(0), items, least)
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def spans(first: np.ndarray, upto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each `first` to before its `upto`, and which of these ranges each is from."""
    many = upto - first
    which = np.repeat(np.arange(len(many)), many)
    return np.arange(len(which)) + (first - np.cumsum(many) + many)[which], which


class Items(NamedTuple):
    """Benchmark items and their pairs of neighbouring words, which are numbered in the order of `known`.

    In place of all pairs, chosen longer sequences can stand for an item.
    """

    references: References
    width: int  # words of a pair or sequence
    places: np.ndarray  # at which word of its item each of `pairs` begins
    known: np.ndarray  # hashes of all pairs, sorted
    pairs: np.ndarray  # of all items, one after another
    bounds: np.ndarray  # offsets of the items into `pairs`
    needed: np.ndarray  # how many of its pairs a match of an item holds
    drift: np.ndarray  # how many words a match may shift in all
    listed: np.ndarray  # items by pair, as far as the index needs them
    lists: np.ndarray  # offsets of the pairs into `listed`

    @classmethod
    def of(cls, texts: list[np.ndarray], least: float) -> Items:
        grams = [ngrams(t, 2) if len(t) >= SHORTEST else np.zeros(0, np.uint64) for t in texts]
        needed = np.maximum(np.ceil(least * np.array([len(t) for t in texts], np.int64) - 1e-9).astype(np.int64) - 1, 1)
        return cls.indexed(texts, grams, [np.arange(len(g)) for g in grams], 2, needed, least)

    @classmethod
    def indexed(cls, texts: list[np.ndarray], grams: list[np.ndarray], places: list[np.ndarray], width: int, needed: np.ndarray, least: float) -> Items:
        """Index given sequences of `width` words, of which a match of an item holds at least `needed`."""
        known, pairs, uses = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]), return_inverse=True, return_counts=True)
        many, sizes = np.array([len(g) for g in grams], np.int64), np.array([len(t) for t in texts], np.int64)
        bounds, owner = np.concatenate(([0], np.cumsum(many))), np.repeat(np.arange(len(many)), many)
        rare = np.lexsort((pairs, uses[pairs], owner))
        rare = rare[np.arange(len(rare)) - bounds[owner] <= (many - needed)[owner]]
        entries = np.unique(pairs[rare] * max(len(texts), 1) + owner[rare])
        lists = np.searchsorted(entries, np.arange(len(known) + 1) * max(len(texts), 1))
        # Each additional word costs one of the score and each missing one two.
        drift = np.floor((1 - least) * sizes + 1e-9).astype(np.int64)
        return cls(References.of(texts), width, np.concatenate([np.zeros(0, np.int64), *places]), known, pairs, bounds, needed, drift, entries % max(len(texts), 1), lists)

    def reach(self, item: np.ndarray) -> np.ndarray:
        """How far from the origins of `passages` a match may lie."""
        return (self.drift[item] + stride(self.drift[item])) // 2

    def passages(self, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where matches may lie: text, item, and the word that the item's first would meet."""
        none = (np.zeros(0, np.int64),) * 3
        at, pair = seeds_in(ngrams(w.hashes, self.width), self.known)
        text = np.searchsorted(w.bounds, at, side="right") - 1
        whole = at + self.width <= w.bounds[text + 1]
        held = text[whole] * len(self.known) + pair[whole]
        order = np.argsort(held, kind="stable")
        held, at = held[order], at[whole][order]
        if not len(held):
            return none
        once = held[np.flatnonzero(np.diff(held, prepend=-1))]
        entry, which = spans(self.lists[once % len(self.known)], self.lists[once % len(self.known) + 1])
        maybe = np.unique(once[which] // len(self.known) * len(self.needed) + self.listed[entry])
        found = [none]
        for k in range(0, len(maybe), COMPARED):
            text, item = np.divmod(maybe[k : k + COMPARED], len(self.needed))
            entry, which = spans(self.bounds[item], self.bounds[item + 1])
            key = text[which] * len(self.known) + self.pairs[entry]
            first = np.searchsorted(held, key)
            there = held[np.minimum(first, len(held) - 1)] == key
            enough = np.bincount(which, there, len(item)) >= self.needed[item]
            some = there & enough[which]
            place, which, key, first = self.places[entry][some], which[some], key[some], first[some]
            hit, of = spans(first, np.searchsorted(held, key, side="right"))
            found.append(self._close(text, item, which[of], at[hit] - place[of]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _close(self, text: np.ndarray, item: np.ndarray, which: np.ndarray, origin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Middles of the drifts that begin at an origin and hold enough pairs, one for all that begin in the same stride."""
        order = np.lexsort((origin, which))
        which, origin = which[order], origin[order]
        apart, drift = np.int64(1 << 40), self.drift[item][which]
        line = which * apart + origin
        near = np.searchsorted(line, line + drift, side="right") - np.arange(len(line))
        good = near >= self.needed[item][which]
        which, size = which[good], stride(drift[good])
        middle = origin[good] // size * size + (size - 1 + drift[good]) // 2
        new = (np.diff(which, prepend=-1) != 0) | (np.diff(middle, prepend=0) != 0)
        return text[which[new]], item[which[new]], middle[new]


def stride(drift: np.ndarray) -> np.ndarray:
    return np.maximum(1, drift // 2)


def _find(documents: DataFrame, items: DataFrame, least: float) -> DataFrame:
    rows = sorted((r.item_id, r.text) for r in items.collect())  # at most about ITEMS_TOGETHER
    hashed = [words(b) for b in blocks(pa.array([t for _, t in rows], pa.string()))]
    texts = [w.hashes[a:b] for w in hashed for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]
    shared = documents.sparkSession.sparkContext.broadcast((Items.of(texts, least), np.array([i for i, _ in rows], np.int64)))

    def score(ids: pa.Array, column: pa.Array) -> list[pa.Array]:
        index, names = shared.value
        numbers, found = np.asarray(ids), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for block in blocks(column):
            w = words(block)
            text, item, origin = index.passages(w)
            low = w.bounds[text]
            m = align(index.references, item, w.hashes, origin, low, w.bounds[text + 1], index.reach(item))
            good = m.score >= least
            found.append((numbers[block.first + text[good]], names[item[good]], m.score[good], (m.start - low)[good], (m.end - low)[good]))
        return [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]

    aligned = map_texts(documents.where("doc_id is not null"), "doc_id", "text",
                        "doc_id long, item_id long, score double, start_word long, end_word long", score)
    best = F.max_by(F.struct("score", "start_word", "end_word"), F.struct("score", -F.col("start_word")))
    return aligned.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
