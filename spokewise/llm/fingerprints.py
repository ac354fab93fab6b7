"""Short digests of texts that stay alike when the texts do.

Byte triplets taken from each window of five bytes are hashed into 256 buckets.
The digest holds the text's length on a logarithmic scale and, for each bucket,
which quartile of all bucket counts it lies in.  Two digests are compared by the
differences of their quartiles and lengths, bounded to 0 (unrelated) to 1 (equal).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spokewise.llm.batches import freeing, slices
from spokewise.llm.text_arrays import Block, blocks

BUCKETS = 256
#: Places of the bytes of each triplet within a window.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
#: Mean difference of the quartiles of two unrelated texts.
UNRELATED = 1.25


def bucket_counts(block: Block) -> np.ndarray:
    texts = len(block.bounds) - 1
    out = np.zeros(texts * BUCKETS, dtype=np.int64)
    data = block.data.astype(np.uint32)
    owner = np.repeat(np.arange(texts, dtype=np.int64) * BUCKETS, np.diff(block.bounds))
    for salt, (a, b, c) in enumerate(TRIPLETS, 1):
        n = len(data) - c
        if n <= 0:
            continue
        hashed = data[a : a + n] * np.uint32(0x9E3779B1) + data[b : b + n] * np.uint32(0x85EBCA6B) + data[c:] * np.uint32(0xC2B2AE35) + np.uint32(salt)
        hashed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(24)
        inside = owner[:n] == owner[c:]
        out += np.bincount((owner[:n] + hashed)[inside], minlength=len(out))
    return out.reshape(texts, BUCKETS)


def digests(texts: pa.Array) -> pa.Array:
    """One hexadecimal digest per text; null counts as empty."""
    out: list[str] = []
    for block in blocks(texts):
        counts = bucket_counts(block)
        quartiles = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
        codes = (counts[:, :, None] > quartiles[:, None, :]).sum(2).astype(np.uint8)
        packed = codes[:, 0::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
        length = np.minimum(np.round(8 * np.log2(1 + np.diff(block.bounds))), 255).astype(np.uint8)
        out += [bytes(row).hex() for row in np.concatenate([length[:, None], packed], axis=1)]
    return pa.array(out, pa.string())


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by digests: `columns` maps a text column to its digest's name.

    All other columns stay.  Null and empty texts have the same digest.
    """
    order = [*columns, *[c for c in df.columns if c not in columns]]
    schema = ", ".join([f"`{columns[c]}` string" for c in columns] + [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in columns])
    names = [columns.get(c, c) for c in order]

    def run(batches):
        for batch in batches:
            for part in slices(batch, text=0):
                made = [digests(part.column(k)) for k in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*made, *part.columns[len(columns) :]], names=names)

    return df.select(*order).mapInArrow(freeing(run), schema)


def likeness(a: Column, b: Column) -> Column:
    """How alike two digests are, from 0 to 1; 0 if one is null."""
    def codes(hexed: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(bytes.fromhex("".join(hexed)), np.uint8).reshape(len(hexed), -1)
        return raw[:, 0].astype(float), np.stack([raw[:, 1:] >> shift & 3 for shift in (6, 4, 2, 0)], 2).reshape(len(hexed), -1).astype(np.int8)

    @F.pandas_udf("double")
    def compare(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for one, other in pairs:
            out, given = np.zeros(len(one)), (one.notna() & other.notna()).to_numpy()
            if given.any():
                (size, x), (size2, y) = codes(one[given]), codes(other[given])
                difference = np.abs(x - y).mean(1) / UNRELATED + np.abs(size - size2) / 255
                out[given] = np.clip(1 - difference, 0, 1)
            yield pd.Series(out)

    return compare(a, b)
