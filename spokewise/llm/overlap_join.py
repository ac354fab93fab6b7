"""Similarity join on word n-gram sets, exact for a Jaccard threshold.

Overlap counts come from products of document-by-n-gram incidence blocks.  Only
documents that can reach the threshold meet in a block:

* Two sets that reach it differ in at most s n-grams, where s follows from the
  smaller size.  If the n-grams are dealt by hash into s + 1 or more blocks, at
  least one block is equal in both.  Documents are thus matched on the hash of
  each block.  Sizes are banded so that both sides deal into the same number.
* A block with one n-gram or none says little, since boilerplate alone can fill
  it.  Some more blocks are dealt, so that an equal one with several n-grams is
  left, and only documents with too many weak blocks for that match on those too.
* A common passage can still fill a block in many unlike documents.  Chained
  from block to block, these would form one cluster that grows faster than the
  corpus.  Documents with an equal block are thus compared by bitmaps of their
  sets first, which never tell apart two sets that reach the threshold.

Equal sets count as one node throughout, so exact copies cost no comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from spokewise.llm.batches import freeing, map_texts
from spokewise.llm.components import connected_components
from spokewise.llm.tables import broadcast_if_small, short_lived, written
from spokewise.llm.text_arrays import blocks, mix, shingle_sets

#: Documents of one block of the incidence matrix.
BLOCK_ROWS = 512
#: N-grams multiplied at a time.
BLOCK_COLUMNS = 8192


def band_starts(percent: int, upto: int) -> np.ndarray:
    """First size of each band; a partner lies in the same band or the next one."""
    starts = [1, 2]
    while starts[-1] <= upto:
        starts.append(max(starts[-1] + 1, 100 * (starts[-1] - 1) // percent + 1))
    return np.array(starts, dtype=np.int64)


@lru_cache(maxsize=None)
def blocks_of_band(size: int, most: int) -> int:
    """Blocks for sets of `size` n-grams that differ in up to `most`, so that a strong one stays equal."""
    for many in range(most + 1, 3 * (most + 1) // 2 + 2):
        mean = size / many
        weak = many * np.exp(-mean) * (1 + mean)
        if many - weak - 2.5 * np.sqrt(weak) > most:
            break
    return many


def signatures(shingles: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the n-gram blocks of one set, as the smaller and as the larger side of a pair."""
    size = len(shingles)
    own = int(np.searchsorted(starts, size, side="right")) - 1
    out = []
    for band in {own, max(own - 1, 0)}:
        largest = int(starts[band + 1]) - 1  # of the smaller side
        most = (100 - percent) * largest // percent
        if not most:
            continue  # only equal sets can reach the threshold
        many = blocks_of_band(largest, most)
        at = (shingles % np.uint64(many)).astype(np.int64)
        held, sums = np.bincount(at, minlength=many), np.zeros(many, np.uint64)
        order = np.argsort(at, kind="stable")
        filled = np.flatnonzero(held)
        sums[filled] = np.add.reduceat(mix(shingles[order]), np.cumsum(held[filled]) - held[filled])
        names = mix(sums + mix(np.arange(many) + np.int64(band << 32)))
        strong = held > 1
        differing = (100 - percent) * min(size, largest) // percent
        out.append(names if many - strong.sum() >= many - differing else names[strong])
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def parity_bits(shingles: np.ndarray) -> bytes:
    """Bitmap of a set, of at least two bits per n-gram, in which each n-gram flips one bit.

    The bitmaps of two sets differ in at most as many bits as the sets in n-grams.
    """
    width = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def sketch(documents: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """doc_id, size, node (hash of the whole set), signatures, bits.

    Of the documents of a slice with equal sets, only the first has signatures and bits.
    """
    schema = "doc_id long, size int, node long, signatures array<long>, bits binary"

    def work(ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        sizes, nodes, signs, bits, seen, starts = [], [], [], [], {0}, band_starts(percent, 1024)
        for block in blocks(texts):
            for shingles in shingle_sets(block, width):
                if len(shingles) >= starts[-2]:
                    starts = band_starts(percent, 2 * len(shingles))
                node = int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True))[0]) if len(shingles) else 0
                new = node not in seen
                seen.add(node)
                sizes.append(len(shingles))
                nodes.append(node)
                signs.append(signatures(shingles, starts, percent) if new else np.zeros(0, np.uint64))
                bits.append(parity_bits(shingles) if new else None)
        ends = np.cumsum([0] + [len(x) for x in signs]).astype(np.int32)
        flat = np.concatenate(signs).view(np.int64)
        return [ids, pa.array(sizes, pa.int32()), pa.array(np.array(nodes, dtype=np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(bits, pa.binary())]

    return map_texts(documents, id_col, text_col, schema, work)


def alike(nodes: np.ndarray, sizes: np.ndarray, bits: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose bitmaps leave open that they reach the threshold."""
    least = min(len(x) for x in bits)
    rows = np.empty((len(bits), least // 8), np.uint64)
    for k, x in enumerate(bits):  # wider bitmaps are folded
        rows[k] = np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, least // 8), axis=0)
    left, out = np.ones(len(nodes), dtype=bool), []
    for first in range(len(nodes)):
        if not left[first]:
            continue
        left[first], edge = False, [first]
        while edge:
            at, rest = edge.pop(), np.flatnonzero(left)
            if not len(rest):
                break
            apart = np.bitwise_count(rows[rest] ^ rows[at]).sum(axis=1, dtype=np.int64)
            found = rest[(100 + percent) * apart <= (100 - percent) * (sizes[rest] + sizes[at])]
            left[found] = False
            edge += found.tolist()
            out += [(int(nodes[x]), int(nodes[first])) for x in found]
    return out


def candidate_links(sketches: DataFrame, percent: int) -> DataFrame:
    """Links a, b that connect all nodes which share a signature and may reach the threshold."""
    in_order = Window.partitionBy("s").orderBy("node")
    matched = (sketches.select("node", F.explode("signatures").alias("s"))
               .withColumns({"before": F.lag("node").over(in_order), "after": F.lead("node").over(in_order)})
               .where("before != node or after != node"))
    # Near copies share many signatures; equal groups are compared once.
    groups = matched.groupBy("s").agg(F.array_sort(F.collect_set("node")).alias("nodes")).groupBy("nodes").agg(F.min("s").alias("s"))
    known = sketches.where("bits is not null").groupBy("node").agg(F.first("size").alias("size"), F.first("bits").alias("bits"))
    members = groups.select("s", F.explode("nodes").alias("node")).join(known, "node")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = np.asarray(batch.column(0))
            if len(keys) and keys[0] != keys[-1]:  # the last group may go on in the next batch
                whole = len(held) - len(keys) + int(np.searchsorted(keys, keys[-1]))
                yield compared(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None:
            yield compared(held)

    def compared(rows: pa.Table) -> pa.RecordBatch:
        keys, nodes, sizes = (np.asarray(rows[c]).astype(np.int64) for c in ("s", "node", "size"))
        bits, edges = rows["bits"].to_pylist(), np.append(np.flatnonzero(np.diff(keys, prepend=~keys[:1])), len(keys))
        out = [x for a, b in zip(edges[:-1], edges[1:], strict=True) for x in alike(nodes[a:b], sizes[a:b], bits[a:b], percent)]
        return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})

    return (members.select("s", "node", "size", "bits").repartition("s").sortWithinPartitions("s")
            .mapInArrow(freeing(work), "a long, b long"))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets reach the threshold with which, from blocks of the incidence product."""
    sizes = np.array([len(x) for x in sets])
    flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    column, row = (np.cumsum(seen > 1) - 1)[column[shared]], row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        a, b = np.searchsorted(column, [at, at + BLOCK_COLUMNS])
        part = np.zeros((len(sets), int(column[b - 1]) - at + 1), dtype=np.float32)
        part[row[a:b], column[a:b] - at] = 1
        overlap += part @ part.T
    return (100 + percent) * overlap >= percent * (sizes[:, None] + sizes[None, :]).astype(np.float32)


def star_links(nodes: np.ndarray, near: np.ndarray) -> list[tuple[int, int]]:
    """Links of each connected group of `nodes` to its first member."""
    left, out = np.ones(len(nodes), dtype=bool), []
    for first in range(len(nodes)):
        if not left[first]:
            continue
        left[first], edge = False, np.array([first])
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & left)
            left[edge] = False
            out += [(int(nodes[x]), int(nodes[first])) for x in edge]
    return out


def verified_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links a, b among rows of node, text that share `block`.

    Rows of one block arrive together; a block has at most about
    2 * BLOCK_ROWS of them.
    """
    def work(batches):
        key, nodes, sets = None, [], []
        for batch in batches:
            keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found, out = [s for b in blocks(batch.column(2)) for s in shingle_sets(b, width)], []
            for k, node, shingles in zip(keys, ids, found, strict=True):
                if k != key:
                    if len(nodes) > 1:
                        out += star_links(np.array(nodes), linked(sets, percent))
                    key, nodes, sets = k, [], []
                nodes.append(node)
                sets.append(shingles)
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})
        out = star_links(np.array(nodes), linked(sets, percent)) if len(nodes) > 1 else []
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})

    return (members.select("block", "node", "text").repartition("block").sortWithinPartitions("block")
            .mapInArrow(freeing(work), "a long, b long"))


def overlap_groups(documents: DataFrame, width: int = 3, percent: int = 90,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of `percent` or more.

    One row per row of `documents`: doc_id, n_shingles (size of its set) and
    component_id (the smallest doc_id reachable by links).  ASCII letters are
    lowered and words end at ASCII white space.  A document with fewer than
    `width` words has its word sequence as its only n-gram; one without words,
    null included, has none and is linked with nothing.
    """
    with short_lived(sketch(documents, width, percent, id_col, text_col), "sketches") as sketches:
        clusters = connected_components(candidate_links(sketches, percent))
        docs = written(sketches.select("doc_id", "size", "node"), "nodes")

    nodes = written(docs.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("first")), "nodes")
    size = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    dealt = (clusters.join(size, "root").join(nodes, "node")
             .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")))
    # Part i of a cluster meets part j in the block (i, j), i <= j.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = written(dealt.select("node", "first", "root", "part", "parts", other).where("parts = 1 or part != other").select(
        "node", "first", F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("block")), "blocks")
    texts = documents.select(F.col(id_col).alias("first"), F.col(text_col).alias("text"))
    members = texts.join(broadcast_if_small(dealt), "first")
    roots = connected_components(verified_links(members, width, percent))

    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = written(grouped.join(smallest, "root").select("node", "component_id"), "components")
    return (docs.join(named, "node", "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
