"""Keep the latest raw row per key (and the blank-key filter before it)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def present_key(key: str) -> Column:
    """The trimmed key is neither NULL nor empty."""
    k = F.trim(F.col(key))
    return k.isNotNull() & (k != "")


def drop_blank_keys(raw: DataFrame, key: str) -> DataFrame:
    """Rows whose trimmed key is present; repeats stay, nothing is deduplicated."""
    return raw.where(present_key(key))


def load_order() -> list[Column]:
    """Latest first: load time, then incremental over master files, then
    file name, then row number. Deterministic even when loads tie."""
    return [F.col("_loaded_at").desc(),
            F.col("_source_file").contains("/incremental/").desc(),
            F.col("_source_file").desc(),
            F.col("_row_number").desc()]


def latest_rows(raw: DataFrame, key: str, per: Sequence[str] = (),
                drop_blank: bool = True, then: Sequence[Column] = ()) -> DataFrame:
    """One row per trimmed ``key`` (and per ``per`` columns): the latest one.

    The key comes back trimmed; every other column is the chosen row's.
    ``then`` breaks remaining ties, then the other columns' values do. ``row_number() = 1`` plans as a WindowGroupLimit below the shuffle, so a
    key repeated across many loads is cut to one row per map task before it
    moves.
    """
    df = raw.where(present_key(key)) if drop_blank else raw.where(F.trim(F.col(key)).isNotNull())
    df = df.withColumn(key, F.trim(F.col(key)))
    # Rows that tie on lineage but differ elsewhere: pick by their values, so
    # every run keeps the same row.
    skip = {key, *per, "_loaded_at", "_source_file", "_row_number"}
    rest = [F.col(c).desc_nulls_last() for c in df.columns
            if c not in skip and not c.startswith("_src")]
    w = Window.partitionBy(key, *per).orderBy(*load_order(), *then, *rest)
    return (df.withColumn("_pick", F.row_number().over(w))
              .where(F.col("_pick") == 1).drop("_pick"))
