"""Toxicity by comparing two Kneser-Ney models of letter sequences.

One model is learnt from toxic documents and one from ordinary ones.  Both predict a
byte from those before it and fall back on continuation counts of ever shorter
contexts; the last of these are shared by both classes, so that rare expressions are
smoothed alike.  The difference of the two log-likelihoods is summed over each word,
and a document's evidence is the mean over its most telling words, so a few insults
count as much in a long text as in a short one.  A logistic curve fitted on documents
that the models haven't seen turns it into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spokewise.llm.batches import map_texts
from spokewise.llm.labels import labelled_sample
from spokewise.llm.text_arrays import Block, blocks, lowered

ORDER = 5
DISCOUNT = 0.75
#: Words whose evidence counts.
TELLING = 5
_LETTERS = np.zeros(256, bool)  # bytes of letters; all others separate words
_LETTERS[97:123] = _LETTERS[128:] = True


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The ORDER bytes that end at each byte as an integer, and the text of each.

    ASCII letters are lowered; white space, digits and punctuation count as
    blanks, as do bytes before a text.
    """
    data = lowered(block.data)
    data = np.where(_LETTERS[data], data, np.uint8(32))
    texts = len(block.bounds) - 1
    owner = np.repeat(np.arange(texts, dtype=np.int32), np.diff(block.bounds))
    out = data.astype(np.uint64)
    for back in range(1, ORDER):
        before = np.full(len(data), 32, np.uint8)
        same = owner[back:] == owner[:-back] if back < len(data) else np.zeros(0, bool)
        before[back:][same] = data[:-back][same] if back < len(data) else 0
        out |= before.astype(np.uint64) << np.uint64(8 * back)
    return out, owner


def shared_letters(keys: np.ndarray) -> np.ndarray:
    """How readily each byte follows different contexts in either class, smoothed evenly."""
    _, first, many = np.unique(keys & np.uint64(255), return_inverse=True, return_counts=True)
    kinds = len(many)
    return ((np.maximum(many - DISCOUNT, 0) + DISCOUNT * kinds / 256) / max(many.sum(), 1))[first]


class Evidence(NamedTuple):
    """Log-likelihood ratios of byte sequences and contexts of every order."""

    keys: np.ndarray  # sorted
    ratio: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[at] == keys
        return hit, np.where(hit, self.ratio[at], 0)

    def per_sequence(self, keys: np.ndarray) -> np.ndarray:
        """Difference of the log-likelihoods of the last byte of each sequence."""
        total, left = np.zeros(len(keys)), np.arange(len(keys))
        for order in range(ORDER, 1, -1):
            hit, ratio = self.of(tagged(keys[left], order))
            total[left] += ratio
            left = left[~hit]
            # Unseen after this context: weigh the contexts' backing off and go on with a shorter one.
            total[left] += self.of(tagged(keys[left], order, context=True))[1]
        return total

    def per_text(self, block: Block) -> np.ndarray:
        """Mean evidence of each text's TELLING strongest words; 0 for texts without letters."""
        keys, owner = grams(block)
        texts = len(block.bounds) - 1
        if not len(keys):
            return np.zeros(texts)
        unique, where = np.unique(keys, return_inverse=True)
        each, blank = self.per_sequence(unique)[where], keys & np.uint64(255) == 32
        first = np.flatnonzero(np.concatenate(([True], blank[:-1] & ~blank[1:] | (owner[1:] != owner[:-1]))))
        value, text = np.add.reduceat(each, first), owner[first]  # a word includes the blanks after it
        order = np.lexsort((-value, text))
        value, text = value[order], text[order]
        many = np.bincount(text, minlength=texts)
        best = np.arange(len(text)) - (np.cumsum(many) - many)[text] < TELLING
        return np.bincount(text[best], value[best], texts) / np.clip(many, 1, TELLING)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * evidence + self.shift, -30, 30)))


def tagged(keys: np.ndarray, order: int, context: bool = False) -> np.ndarray:
    """The last `order` bytes of each key, or those but the last, marked with what they are."""
    short = keys & np.uint64((1 << (8 * order)) - 1)
    return (short >> np.uint64(8) if context else short) | np.uint64((2 * order + context) << 56)


def fit_evidence(keys: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> Evidence:
    """Fit both models on counts per sequence of ORDER bytes and tabulate their log ratios."""
    names, values = [], []

    def level(keys: np.ndarray, classes: list[np.ndarray], order: int) -> list[np.ndarray]:
        shorter, where = np.unique(keys & np.uint64((1 << (8 * (order - 1))) - 1), return_inverse=True)
        if order == 2:
            below = [shared_letters(keys & np.uint64(0xFFFF))[np.unique(where, return_index=True)[1]]] * 2
        else:
            below = level(shorter, [np.bincount(where, c > 0, len(shorter)) for c in classes], order - 1)
        context, first = np.unique(keys >> np.uint64(8), return_inverse=True)
        chance, backing = [], []
        for counts, lower in zip(classes, below, strict=True):
            total, kinds = np.bincount(first, counts, len(context)), np.bincount(first, counts > 0, len(context))
            backing.append(np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1))
            chance.append(np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[first] + backing[-1][first] * lower[where])
        names.extend([tagged(context << np.uint64(8), order, context=True), tagged(keys, order)])
        values.extend([np.log(backing[1] / backing[0]), np.log(chance[1] / chance[0])])
        return chance

    if not len(keys):
        return Evidence(np.zeros(0, np.uint64), np.zeros(0, np.float32))
    level(keys, [ordinary, toxic], ORDER)
    found, first = np.unique(np.concatenate(names), return_index=True)
    return Evidence(found, np.concatenate(values).astype(np.float32)[first])


def fit_curve(evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic curve, by Newton steps with a slight pull to zero."""
    spread = max(float(evidence.std()), 1e-9) if len(evidence) else 1.0
    x, at = np.stack([evidence / spread, np.ones(len(evidence))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 1e-2 * at
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        at = at + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(at[0] / spread), float(at[1])


def score_toxicity(documents: DataFrame, labels: DataFrame, allowed: Column, label: str = "toxic",
                   per_class: int = 2100, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher: label 1 likelier) and predicted (score >= threshold) per document.

    Fitted on at most `per_class` labelled documents of each class among the rows
    of `labels` for which `allowed` holds.  Null and empty texts have no evidence either way.
    Repeated documents are scored repeatedly.
    """
    sample, sizes = labelled_sample(documents, labels, label, allowed, per_class)
    fits = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(3)) < 2  # two thirds make the models, the rest fits the curve

    def count(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        toxic, out = np.asarray(ids) == 1, []
        for block in blocks(texts):
            keys, owner = grams(block)
            once = np.unique(keys | owner.astype(np.uint64) << np.uint64(8 * ORDER))  # per text, so that repeats don't weigh
            unique, where = np.unique(once & np.uint64((1 << 8 * ORDER) - 1), return_inverse=True)
            bad = np.bincount(where, toxic[block.first + (once >> np.uint64(8 * ORDER)).astype(np.int64)], len(unique))
            out.append((unique.view(np.int64), np.bincount(where, minlength=len(unique)) - bad, bad))
        return [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)]

    counted = (map_texts(sample.where(fits), "y", "text", "gram long, ordinary long, toxic long", count)
               .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow())
    keys = np.asarray(counted["gram"]).astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = fit_evidence(keys[order], np.asarray(counted["ordinary"])[order].astype(float), np.asarray(counted["toxic"])[order].astype(float))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def weigh(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        return [ids, pa.array(np.concatenate([shared.value.per_text(b) for b in blocks(texts)]))]

    held = map_texts(sample.where(~fits), "y", "text", "y long, evidence double", weigh).toPandas()
    y = held["y"].to_numpy(float)
    stands_for = [sizes.get(c, 0) / max((y == c).sum(), 1) for c in (0, 1)]
    weights = np.where(y == 1, stands_for[1], stands_for[0])
    scale, shift = fit_curve(held["evidence"].to_numpy(float), y, weights / max(weights.mean(), 1e-9) if len(y) else weights)

    def score(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        model = shared.value._replace(scale=scale, shift=shift)
        scores = np.concatenate([model.probability(model.per_text(b)) for b in blocks(texts)])
        return [ids, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return map_texts(documents, "doc_id", "text", "doc_id long, score double, predicted int", score)
