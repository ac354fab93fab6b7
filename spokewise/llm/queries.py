"""Reports of the corpus operators over a folder of Parquet tables.

Each function takes the session and the folder that holds `documents.parquet`
and its companions, runs one operator over the whole table, and derives the
columns of the report from what the operator returns.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spokewise.llm.clustering import cluster_vectors
from spokewise.llm.decontamination import find_leaks
from spokewise.llm.language_model import score_texts
from spokewise.llm.license_scan import scan_licenses
from spokewise.llm.license_texts import TEMPLATES
from spokewise.llm.main_text import extract_main_text
from spokewise.llm.overlap_join import overlap_groups
from spokewise.llm.packing import pack, token_pieces
from spokewise.llm.quality import score_quality
from spokewise.llm.token_counts import count_tokens
from spokewise.llm.token_store import read_tokens, with_checksum, write_tokens
from spokewise.llm.toxicity import score_toxicity
from spokewise.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary, and which exceed 512."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and report what is read back from them."""
    path = new_work_dir(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return with_checksum(read_tokens(spark, path))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(documents: DataFrame, capacity: int = 2048) -> DataFrame:
    spark = documents.sparkSession
    pieces = token_pieces(documents, tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=capacity)
    path = new_work_dir(spark, "pieces")
    pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    return pack(spark.read.parquet(path), capacity)


def overlap_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word runs."""
    return overlap_groups(table(spark, folder, "documents"), width=3, percent=90)


def fold(folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out third."""
    scored = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), allowed=fold(3) != 1)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out quarter."""
    scored = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), allowed=fold(4) != 2)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited copies included."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents, with coverage and span."""
    return scan_licenses(table(spark, folder, "documents"), TEMPLATES)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document, learnt from those outside the held-out seventh."""
    scored = score_texts(table(spark, folder, "documents"), learn=fold(7) != 2)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    return extract_main_text(table(spark, folder, "pages"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, with the inertia of each and of all, and a digest of its centroid."""
    vectors, centroids = cluster_vectors(table(spark, folder, "embeddings"))
    digests = [(k, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for k, c in enumerate(centroids)]
    inertia = {r["cluster"]: r["inertia"] for r in vectors.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    known = spark.createDataFrame([(k, inertia.get(k, 0), sum(inertia.values()), d) for k, d in digests],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return vectors.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
