"""Vectorised text handling for Arrow batches.

Python workers receive texts as Arrow arrays.  The helpers here read the UTF-8
bytes of a whole block of texts as one NumPy array, so hashing words or byte
n-grams costs a few array passes per block instead of a Python call per word.

Words are maximal runs of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return); ASCII letters can be lowered.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Block(NamedTuple):
    """Texts `first` to `first + len(ends) - len(starts)` of a batch as bytes."""

    first: int
    data: np.ndarray  # uint8, all texts one after another
    bounds: np.ndarray  # int64, len(texts) + 1 offsets into data


class Words(NamedTuple):
    hashes: np.ndarray  # uint64 per word
    bounds: np.ndarray  # int64, len(texts) + 1 offsets into hashes
    starts: np.ndarray  # int64 per word: first byte within the block
    ends: np.ndarray  # int64 per word: byte after the last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that equal inputs alone stay equal (splitmix finaliser)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


def lowered(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def _powers(n: int) -> np.ndarray:
    out = np.full(n, np.uint64(_BASE))
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(256)


def blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES, most: int = 1 << 30) -> Iterator[Block]:
    """Cut a string column into blocks of about `block_bytes` and at most `most` texts; null counts as empty.

    A longer text forms a block of its own, so memory follows the longest text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + n + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
        to = min(n, at + most, max(at + 1, to))
        yield Block(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def words(block: Block, lower: bool = True) -> Words:
    """Hash every word of a block.

    The hash is a polynomial over the word's bytes modulo 2**64, scrambled at
    the end; it depends on the bytes alone, so it is equal on every machine.
    """
    data = _LOWER[block.data] if lower else block.data
    space = _SPACE[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(block.bounds), np.int64), none, none)
    inside = ~space
    first = inside.copy()
    first[1:] &= space[:-1]
    edges = block.bounds[:-1]
    edges = edges[edges < n]
    first[edges] = inside[edges]  # a text never continues the word before it
    starts = np.flatnonzero(first)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(block.bounds), np.int64), none, none)
    word_of = np.cumsum(first, dtype=np.int32)[inside] - 1
    lengths = np.bincount(word_of, minlength=len(starts))
    place = np.arange(len(word_of)) - (np.cumsum(lengths) - lengths)[word_of]
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    terms = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
    hashes = np.add.reduceat(terms, np.cumsum(lengths) - lengths)
    return Words(mix(hashes), np.searchsorted(starts, block.bounds), starts, starts + lengths)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each run of n neighbouring words; run i begins at word i."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        out = mix(out * np.uint64(_BASE) + hashes[k : len(hashes) - n + 1 + k])
    return out


def shingle_sets(block: Block, width: int) -> Iterator[np.ndarray]:
    """The distinct runs of `width` words of each text as sorted hashes.

    A text with fewer words has its whole word sequence as its only run; a text
    without words has none.
    """
    found = words(block)
    runs = ngrams(found.hashes, width)
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            yield mix(ngrams(found.hashes[a:b], b - a) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
