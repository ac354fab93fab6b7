"""Document quality by the labels of the nearest labelled documents.

Texts become counts of hashed byte triplets and of immediate word repeats.
Latent semantic analysis of a bounded labelled sample (weights by rarity, then
the leading singular directions) gives a small space.  The vectors of the sample
are broadcast; each document is compared with all of them by exact cosine
products in blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from spokewise.llm.batches import map_texts
from spokewise.llm.labels import labelled_sample
from spokewise.llm.text_arrays import Block, blocks, words

TERMS = 2048
#: Texts whose counts are held at a time.
TOGETHER = 512
REPEATS = 4  # the last terms count words equal to the one before them


def term_counts(block: Block) -> np.ndarray:
    """Texts x TERMS matrix of counts."""
    texts = len(block.bounds) - 1
    data, owner = block.data.astype(np.uint32), np.repeat(np.arange(texts), np.diff(block.bounds))
    out = np.zeros((texts, TERMS), dtype=np.float32)
    if len(data) > 2:
        hashed = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35))
        hashed ^= hashed >> np.uint32(15)
        inside = owner[:-2] == owner[2:]
        key = owner[:-2] * TERMS + hashed * np.uint32(0x27D4EB2F) // np.uint32((1 << 32) // (TERMS - REPEATS) + 1)
        out += np.bincount(key[inside], minlength=out.size).reshape(out.shape)
    found = words(block)
    if len(found.hashes) > 1:
        who = np.repeat(np.arange(texts), np.diff(found.bounds))
        same = (found.hashes[1:] == found.hashes[:-1]) & (who[1:] == who[:-1])
        out[:, -REPEATS:] = np.bincount(who[1:][same], minlength=texts)[:, None]
    return out


class Neighbours(NamedTuple):
    rarity: np.ndarray  # weight per term
    directions: np.ndarray  # TERMS x rank
    vectors: np.ndarray  # labelled documents x rank, unit length
    labels: np.ndarray
    weights: np.ndarray  # documents of its class that each labelled one stands for
    prior: float

    def project(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.rarity
        weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
        out = weighted @ self.directions
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray, k: int) -> np.ndarray:
        """Share of the similarity of the k nearest that label 1 holds."""
        close = self.project(counts) @ self.vectors.T
        k = min(k, close.shape[1])
        near = np.argpartition(-close, k - 1, axis=1)[:, :k]
        vote = np.maximum(np.take_along_axis(close, near, 1), 0) ** 8 * self.weights[near]
        total = vote.sum(1)
        return np.where(total > 1e-12, (vote * self.labels[near]).sum(1) / np.maximum(total, 1e-12), self.prior)


def fit_neighbours(counts: np.ndarray, labels: np.ndarray, sizes: dict[int, int], rank: int = 64) -> Neighbours:
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.1
    sampled = np.bincount(labels, minlength=2)
    weights = np.array([sizes.get(y, 0) / max(sampled[y], 1) for y in (0, 1)])[labels]
    blank = Neighbours(rarity, np.eye(TERMS, dtype=np.float32)[:, :rank], np.zeros((0, rank), np.float32), labels, weights, 0.5)
    if not len(counts):
        return blank
    weighted = np.log1p(counts) * rarity
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    model = blank._replace(directions=np.ascontiguousarray(directions[:, ::-1][:, :rank]).astype(np.float32),
                           prior=sizes.get(1, 0) / max(sum(sizes.values()), 1))
    return model._replace(vectors=model.project(counts))


def score_quality(documents: DataFrame, labels: DataFrame, allowed: Column, label: str = "quality",
                  per_class: int = 1500, neighbours: int = 15) -> DataFrame:
    """doc_id, score (0 to 1, higher: label 1 likelier) and predicted (score >= 0.5) per document.

    Fitted on at most `per_class` labelled documents of each class among the rows
    of `labels` for which `allowed` holds.  Null and empty texts resemble nothing
    and get the share of label 1.  Without any labels every score is 0.5.
    Repeated documents are scored repeatedly.
    """
    def count(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        rows = np.concatenate([term_counts(b) for b in blocks(texts, most=TOGETHER)]).astype("<f4")
        return [ids, pa.array([r.tobytes() for r in rows], pa.binary())]

    sample, sizes = labelled_sample(documents, labels, label, allowed, per_class)
    known = map_texts(sample, "y", "text", "y long, counts binary", count)
    rows = sorted(known.collect())  # at most 2 * per_class rows of fixed size
    counts = np.frombuffer(b"".join(r.counts for r in rows), "<f4").reshape(-1, TERMS)
    model = fit_neighbours(counts, np.array([r.y for r in rows], dtype=np.int64), sizes)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        if not len(model.vectors):
            scores = np.full(len(ids), 0.5)
        else:
            scores = np.concatenate([model.score(term_counts(b), neighbours) for b in blocks(texts, most=TOGETHER)]).astype(float)
        return [ids, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    return map_texts(documents, "doc_id", "text", "doc_id long, score double, predicted int", score)
