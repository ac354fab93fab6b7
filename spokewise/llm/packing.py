"""Packing tokenised documents into training sequences of a fixed length.

The packing follows the minimum-bin-slack rule: take the longest piece that is
left, find with a subset-sum table over the lengths still available the
combination that fills its sequence best, and remove it.  Pieces of one length
are interchangeable, so the plan needs only the number of pieces per length, at
most one entry for each possible length whatever the corpus size.  A combination
is reused as often as its lengths last.  Pieces then find their places by their
rank among those of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from spokewise.llm.batches import freeing, slices
from spokewise.llm.encoding import encoder

PIECES = "doc_id long, piece int, start long, length long, ids binary, task int"


def token_pieces(df: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, append `end_id`, and cut those longer than `capacity`.

    One row per piece: doc_id, piece (from 0), start (ids of the document before
    it), length, ids (little-endian unsigned 32-bit), task (number of the task
    that made it).  Null and empty texts are one piece that holds the end id.
    """

    def work(batches):
        task, end, width = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            for part in slices(batch):
                encoded = [x + end for x in encoder(tokenizer).encode(part.column(1).to_pylist())]
                cuts = [(k, at) for k, x in enumerate(encoded) for at in range(0, len(x), width)]
                owner = np.array([k for k, _ in cuts])
                start = np.array([at for _, at in cuts]) // 4
                ids = [encoded[k][at : at + width] for k, at in cuts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array((start // capacity).astype(np.int32)), pa.array(start),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(np.full(len(ids), task, np.int32))],
                    names=["doc_id", "piece", "start", "length", "ids", "task"])

    return df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(freeing(work), PIECES)


def fullest(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The longest length left together with those that fill the sequence best.

    `left` maps lengths to how many pieces have them.  Bit s of `sums` says that
    some choice of the lengths seen so far adds up to s.
    """
    longest = max(left)
    room, sums, steps = capacity - longest, 1, []
    mask = (2 << room) - 1
    for length in sorted((x for x in left if x <= room), reverse=True):
        many, times = min(left[length] - (length == longest), room // length), 1
        while many > 0:
            times = min(times, many)
            steps.append((length, times, sums))
            sums |= sums << (length * times) & mask
            many, times = many - times, times * 2
        if sums >> room & 1:
            break
    chosen, total = {longest: 1}, sums.bit_length() - 1
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


class Plan(NamedTuple):
    """Runs of pieces of one length, sorted by length and first rank."""

    length: np.ndarray
    rank: np.ndarray  # first rank of the run
    sequence: np.ndarray  # first sequence it fills
    each: np.ndarray  # pieces of the run in each sequence
    offset: np.ndarray  # place of the first of them


def plan(counts: dict[int, int], capacity: int) -> Plan:
    """Pack `counts[length]` pieces of each length into sequences."""
    left = {k: n for k, n in counts.items() if n}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError("lengths must lie between 1 and the capacity")
    used, rows, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        chosen = fullest(left, capacity)
        times, offset = min(left[k] // m for k, m in chosen.items()), 0
        for length, each in chosen.items():
            rows.append((length, used[length], sequence, each, offset))
            offset += each * length
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return Plan(*(np.array(x, dtype=np.int64) for x in zip(*sorted(rows), strict=True))) if rows else Plan(*[np.zeros(0, np.int64)] * 5)


def place(plan_: Plan, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and ranks."""
    key = plan_.length << 44 | plan_.rank
    run = np.searchsorted(key, length << 44 | rank, side="right") - 1
    within, each = rank - plan_.rank[run], plan_.each[run]
    return plan_.sequence[run] + within // each, plan_.offset[run] + within % each * length


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces that have `length` and `task`.

    `pieces` is read three times and has to be a written table.  Sequences are
    filled without gaps from offset 0.  Ranks come from counts per task and
    length, so no length gathers its pieces in one place.
    """
    tally = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most `capacity` rows
    runs = plan(counts, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = tally.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    order = [c for c in ("doc_id", "piece") if c in pieces.columns] or ["length"]
    ranked = (pieces.withColumn("_within", F.row_number().over(Window.partitionBy("length", "task").orderBy(*order)) - 1)
              .join(first, ["length", "task"]).withColumn("_rank", F.col("_first") + F.col("_within")))
    kept = [c for c in pieces.columns if c != "task"]
    fields = [f for f in ranked.select(*kept).schema]

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = place(runs, frame["length"].to_numpy(np.int64), frame["_rank"].to_numpy(np.int64))
            yield frame[kept].assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", sequence_id long, offset long"
    return ranked.select(*kept, "_rank").mapInPandas(freeing(assign), schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences that `pack` planned, from pieces that still have their ids.

    One row per sequence: sequence_id, ids (all its tokens, little-endian unsigned
    32-bit), and pieces, an array of (doc_id, piece, length) in their order there.
    """
    piece = F.struct("offset", "doc_id", "piece", "length", "ids")
    rows = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("p"))  # at most `capacity` pieces
    ids = F.aggregate("p", F.lit(b""), lambda done, x: F.concat(done, x["ids"]))
    return rows.select("sequence_id", ids.alias("ids"), F.transform("p", lambda x: F.struct(x["doc_id"].alias("doc_id"), x["piece"].alias("piece"), x["length"].alias("length"))).alias("pieces"))
