"""Running array code over the texts of a DataFrame in small slices."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def freeing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """`run`, after which the worker gives unused memory back to the system.

    Workers outlive their tasks, and several share an executor's memory.
    """

    def whole(batches: Iterator) -> Iterator:
        yield from run(batches)
        release_memory()

    return whole


def slices(batch: pa.RecordBatch, text: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold about `limit` bytes.

    A longer text forms a slice of its own.
    """
    column = batch.column(text)
    sizes = np.asarray(pc.binary_length(column).fill_null(0)).astype(np.int64)
    upto, at = np.cumsum(sizes), 0
    while at < batch.num_rows:
        done = upto[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(upto, done + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def map_texts(df: DataFrame, id_col: str, text_col: str, schema: str,
              work: Callable[[pa.Array, pa.Array], list[pa.Array]], limit: int = SLICE_BYTES) -> DataFrame:
    """Apply `work(ids, texts)` to slices of the two named columns.

    Other columns of `df` are left out, so their names can't clash with those of
    `schema`.  `work` returns one array for each field of `schema`.
    """
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=limit):
                yield pa.RecordBatch.from_arrays(work(part.column(0), part.column(1)), names=names)

    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(freeing(run), schema)
