"""Incremental jobs equal the batch flow, across batch boundaries and restarts."""

from datetime import datetime

from pyspark.sql import functions as F
from spokewise.operators.validate import validate_rentals, validate_stations
from spokewise.streaming.changelog import ChangeLogTable

NOW = datetime(2024, 7, 3)
OPEN = {"_validated_at", "_loaded_at", "_row_number"}


def split_by_load(raw, folder, loads):
    """Write the raw rows of each load time as its own file, oldest first."""
    for i, t in enumerate(loads):
        raw.where(F.col("_loaded_at") == F.lit(t)).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def same(a, b, columns):
    a, b = a.select(*columns), b.select(*columns)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_change_log_compaction_keeps_tombstones(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = ChangeLogTable(spark, f"{scratch}/log", schema, ["k"])
    log.write_batch(0, spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], schema))
    log.write_batch(1, spark.createDataFrame([("a", 2)], schema),
                    deleted_keys=spark.createDataFrame([("b",)], "k string"))
    before = sorted(tuple(r) for r in log.current().collect())
    log.compact(1)
    assert sorted(tuple(r) for r in log.current().collect()) == before == [("a", 2), ("c", 1)]
    log.write_batch(2, spark.createDataFrame([("c", 3), ("b", 9)], schema))
    assert sorted(tuple(r) for r in log.current().collect()) == [("a", 2), ("b", 9), ("c", 3)]
    assert sorted(tuple(r) for r in log.current(before=2).collect()) == [("a", 2), ("c", 1)]
    # Found by the value that a row has now, not by one it had before.
    ones, threes = (spark.createDataFrame([(v,)], "v long") for v in (1, 3))
    assert log.matching(ones).count() == 0 and [tuple(r) for r in log.matching(threes).collect()] == [("c", 3)]
    assert [tuple(r) for r in log.matching(ones, before=2).collect()] == [("c", 1)]
    assert [tuple(r) for r in log.current(keys=spark.createDataFrame([("b",), ("z",)], "k string")).collect()] == [("b", 9)]
