"""Token ids of a corpus as ORC files in document order.

Each file holds one contiguous range of document ids, sorted, with the ids of a
document as an integer array (run-length encoded by ORC).  Row indexes and a
Bloom filter on doc_id let a reader skip stripes and row groups, and stripes can
be read in parallel.  A small table beside them holds each shard's first token
position, so that no file has to be rewritten or scanned to place a document in
the whole token stream.

    <path>/documents   shard, doc_id, place (tokens before it in its shard), n_tokens, ids
    <path>/shards      shard, start (tokens in all shards before it), n_tokens
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spokewise.llm.batches import freeing, slices
from spokewise.llm.encoding import encoder

FIELDS = "shard int, doc_id long, place long, n_tokens long, ids array<int>"


def write_tokens(df: DataFrame, path: str, tokenizer: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append `end_id` to each and write the store.

    Null and empty texts hold the end id alone.  Rows that share an id are
    ordered by text.  An empty table gives an empty store.
    """

    def encode(batches):
        place, shard = 0, TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch):
                raw = encoder(tokenizer).encode(part.column(1).to_pylist())
                end = np.array([end_id], dtype="<u4").tobytes()
                sizes = np.array([len(x) // 4 + 1 for x in raw], dtype=np.int64)
                upto = np.concatenate(([0], np.cumsum(sizes)))
                flat = np.frombuffer(b"".join([y for x in raw for y in (x, end)]), dtype="<i4")
                ids = pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(raw), shard, np.int32)), part.column(0), pa.array(place + upto[:-1]), pa.array(sizes), ids],
                    names=["shard", "doc_id", "place", "n_tokens", "ids"])
                place += int(upto[-1])

    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(freeing(encode), FIELDS).write.option("compression", "zstd")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").orc(f"{path}/documents"))
    spark = df.sparkSession
    totals = spark.read.schema(FIELDS).orc(f"{path}/documents").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    totals.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens").coalesce(1).write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids of a written store."""
    documents = spark.read.schema(FIELDS).orc(f"{path}/documents")
    shards = spark.read.schema("shard int, start long, n_tokens long").orc(f"{path}/shards").select("shard", "start")
    return (documents.join(shards, "shard")
            .select("doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace `ids` by ids_crc32, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    import zlib

    def work(batches):
        for batch in batches:
            ids = batch.column(3)
            upto = ids.offsets.to_numpy()
            flat = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(upto[:-1], upto[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(freeing(work), "doc_id long, start long, n_tokens long, ids_crc32 long")
