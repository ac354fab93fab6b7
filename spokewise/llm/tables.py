"""Intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, functions as F

from spokewise.session import new_work_dir

#: Tables up to this many rows may be broadcast (a few narrow columns each).
BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This ends its lineage, so a lost executor costs no more than a task, and
    later steps can use the table more than once.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `written`, for a large table that nothing needs after the `with` block."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when a written narrow table has at most `rows` rows."""
    return F.broadcast(df) if df.count() <= rows else df
