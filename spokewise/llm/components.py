"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from spokewise.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, root.

    `links` has two columns of one type, `a` and `b`.  Each pass hangs the
    neighbours of a node onto the smallest of them, first the larger ones, then
    the smaller ones, until every node hangs on its root.  Passes grow with the
    logarithm of the longest chain.  Null ends and links of a node to itself are
    left out.
    """
    def down(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = written(down(links), "links")
    state = summary(now)
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = down(hung)
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"))
        hung = hung.join(lowest, "a").select("b", "m").union(lowest.select("a", "m")).toDF("a", "b")
        now = written(down(hung), "links")
        before, state = state, summary(now)
        if state == before:
            break
    roots = now.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
