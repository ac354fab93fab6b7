"""Bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, allowed: Column, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """Up to `per_class` documents of each class, and how many rows each class has.

    `labels` has doc_id and a 0/1 column `label`; other values and null are left
    out, as are rows for which `allowed` isn't true.  The choice follows a hash
    of doc_id, so it is the same in every run.  The sample has doc_id, text, y.
    """
    rows = labels.where(allowed).select("doc_id", F.col(label).cast("long").alias("y")).where("y in (0, 1) and doc_id is not null")
    rows = rows.dropDuplicates(["doc_id"])
    sizes = {r.y: r.n for r in rows.groupBy("y").agg(F.count("*").alias("n")).collect()}
    pick = [rows.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    chosen = F.broadcast(pick[0].union(pick[1]))  # at most 2 * per_class rows
    return documents.select("doc_id", "text").join(chosen, "doc_id"), sizes
