"""The next row of a large table in descending order of an id."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Bytes of the column that a task orders, and ids drawn for each such range to find its border.
RANGE_BYTES, DRAWN = 16 << 20, 16


def with_next(df: DataFrame, column: str, name: str, id_col: str = "doc_id") -> DataFrame:
    """`df` plus `name`: `column` of the row with the next lower id; the last row gets the first one's.

    Rows are dealt to ranges of ids, each of which also gets the first row of the
    next, so no task sees all.  Rows with a null id come last, and repeated ids
    follow one another in no fixed order.
    """
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    size, rows, top = df.agg(F.sum(F.octet_length(column)), F.count("*"), F.max(order)).first()
    if not rows:
        return df.withColumn(name, F.col(column))
    ranges = 1 + (size or 0) // RANGE_BYTES
    every = max(1, rows // (ranges * DRAWN))
    drawn = df.select(order.alias("id")).where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).distinct().toArrow()["id"]  # about ranges * DRAWN
    drawn = np.sort(np.asarray(drawn).astype(np.int64))
    borders = np.unique(np.append(drawn[:: max(1, len(drawn) // ranges)], top))  # the highest id of each range

    @F.pandas_udf("array<long>")
    def places(ids: pd.Series) -> pd.Series:
        """The range of each id, and for the first id of a range also the one before it."""
        at = np.searchsorted(borders, ids.to_numpy())
        first = borders[np.minimum(at, len(borders) - 1)] == ids.to_numpy()
        return pd.Series([[a, (a + 1) % len(borders)] if f else [a] for a, f in zip(at.tolist(), first.tolist(), strict=True)])

    # Not a struct of the whole row, beside which the column would be shuffled once more.
    own, copy, range_ = (f"{name} {c}" for c in ("id", "copy", "range"))
    dealt = df.select(*df.columns, order.alias(own), F.posexplode(places(order)).alias(copy, range_))
    following = Window.partitionBy(range_).orderBy(copy, F.desc(own))
    return dealt.withColumn(name, F.lead(column).over(following)).where(F.col(copy) == 0).select(*df.columns, name)
