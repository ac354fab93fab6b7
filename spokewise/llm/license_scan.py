"""Licence notices in documents, with how much of the wording matches and where.

Each template is represented by winnowed fingerprints: of every two neighbouring
sequences of three words, the one with the smaller hash.  An inverted index leads from
these to the templates.  Documents that hold enough of a template's fingerprints close
together are aligned with it, which gives the matched share and the span.  Where several templates match,
as those of different versions do, the best aligned wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokewise.llm.alignment import align
from spokewise.llm.batches import map_texts
from spokewise.llm.decontamination import Items
from spokewise.llm.text_arrays import blocks, ngrams, words

#: Words of a fingerprint; templates of fewer than SHORT words keep all of theirs.
WIDTH, SHORT = 3, 7


def winnowed(text: np.ndarray) -> np.ndarray:
    """Where the fingerprints of a text begin, given the hashes of its words."""
    grams = ngrams(text, WIDTH)
    if len(text) < SHORT:
        return np.arange(len(grams))
    return np.unique(np.arange(len(grams) - 1) + (grams[1:] <= grams[:-1]))


def fingerprint_index(texts: list[np.ndarray], least: float) -> Items:
    """An additional word costs one of the score and two fingerprints at most, a wrong or missing one two and three."""
    places = [winnowed(t) for t in texts]
    lost = [int(2 * (1 - least) * len(t) + 1e-9) for t in texts]
    needed = np.array([max(1, len(p) - n) for p, n in zip(places, lost, strict=True)], np.int64)
    index = Items.indexed(texts, [ngrams(t, WIDTH)[p] for t, p in zip(texts, places, strict=True)], places, WIDTH, needed, least)
    # Those left may all lie behind an additional word, so a match may begin earlier as well as later.
    earlier = np.repeat(index.drift, [len(p) for p in places])
    return index._replace(places=index.places + earlier, drift=2 * index.drift)


def scan_licenses(documents: DataFrame, templates: dict[str, str], least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice found: doc_id, license, coverage, start_byte, end_byte.

    coverage is the share of the template's words that match, less errors, and is
    `least` or more.  Spans count UTF-8 bytes.  Of notices that overlap, the one
    with most matched words is kept, and of equal ones that with the higher coverage.
    Null and empty texts and templates of fewer than three words give no rows;
    repeated documents are reported repeatedly.
    """
    names = sorted(templates)
    texts = []
    for block in blocks(pa.array([templates[n] for n in names], pa.string())):
        w = words(block)
        texts += [w.hashes[a:b] for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]
    shared = documents.sparkSession.sparkContext.broadcast(fingerprint_index(texts, least))  # as large as the templates

    def scan(ids: pa.Array, column: pa.Array) -> list[pa.Array]:
        index = shared.value
        references = index.references
        rows = []
        for block in blocks(column):
            w = words(block)
            text, which, origin = index.passages(w)
            m = align(references, which, w.hashes, origin, w.bounds[text], w.bounds[text + 1], index.reach(which))
            good = np.flatnonzero(m.score >= least)
            good = good[np.lexsort((m.start[good], -m.score[good], -np.rint(m.score[good] * references.sizes[which[good]]), text[good]))]
            kept: list[int] = []
            taken: list[tuple[int, int]] = []
            for k in good:
                if kept and text[kept[-1]] != text[k]:
                    taken = []
                if all(m.end[k] <= a or m.start[k] >= b for a, b in taken):
                    kept.append(int(k))
                    taken.append((m.start[k], m.end[k]))
            base = block.bounds[text[kept]] if kept else []
            rows += zip(block.first + text[kept] if kept else [], which[kept] if kept else [], m.score[kept] if kept else [],
                        w.starts[m.start[kept]] - base if kept else [], w.ends[m.end[kept] - 1] - base if kept else [], strict=True)
        document, which, score, start, end = zip(*rows, strict=True) if rows else [()] * 5
        return [ids.take(pa.array(document, pa.int64())), pa.array([names[k] for k in which], pa.string()), pa.array(score, pa.float64()),
                pa.array(start, pa.int64()), pa.array(end, pa.int64())]

    return map_texts(documents, id_col, text_col, "doc_id long, license string, coverage double, start_byte long, end_byte long", scan)
