"""From raw documents to packed training sequences.

STAGES names the steps in order.  Each takes the session, the documents that the
step before it kept, and the folder with the companion tables, and returns a
DataFrame; all but the last return documents with all their columns.  `run`
writes each step's result to the shared folder and goes on from what it reads
back, so a lost executor never costs more than the current step.

Null texts count as empty everywhere.  Empty texts carry no evidence of toxicity,
resemble no document and hold no benchmark item; the quality classifier gives them
the share of good labels.  Rows with the same doc_id are kept or dropped together.
Each step takes a table without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokewise.llm.decontamination import find_leaks
from spokewise.llm.overlap_join import overlap_groups
from spokewise.llm.packing import pack, sequences, token_pieces
from spokewise.llm.quality import score_quality
from spokewise.llm.queries import table, tokenizer_file
from spokewise.llm.tables import broadcast_if_small, written
from spokewise.llm.toxicity import score_toxicity


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in `rejected`."""
    return docs.join(broadcast_if_small(written(rejected.select("doc_id").distinct(), "rejected")), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly of low quality."""
    return without(docs, score_quality(docs, table(spark, folder, "labels"), F.lit(True)).where("predicted = 0"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read more like the toxic than the ordinary labelled ones."""
    return without(docs, score_toxicity(docs, table(spark, folder, "labels"), F.lit(True)).where("predicted = 1"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without(docs, overlap_groups(docs, width=5, percent=80).where("doc_id != component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited copies included."""
    return without(docs, find_leaks(docs, table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the tokens of the remaining documents as sequences of at most 2048."""
    return sequences(pack(written(token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=0), "pieces")))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
