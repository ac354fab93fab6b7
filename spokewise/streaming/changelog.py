"""Keyed tables kept as a log of changes, one partition per micro-batch.

Parquet files cannot be updated in place. Instead of rewriting a whole
table every few minutes, each micro-batch writes only the rows it changed
into its own ``batch=<id>`` partition; the current table is the newest image
of each key across partitions (a tombstone hides a key). A retried batch
overwrites its own partition, and readers working on batch ``n`` only read
partitions below ``n``, so a half-written retry is never seen. ``compact``
folds the log into one partition when it grows long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


class ChangeLogTable:
    """A keyed table stored as per-batch change partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: Sequence[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)
        self.schema = schema
        self.log_schema = T.StructType(list(schema.fields) + [
            T.StructField("_deleted", T.BooleanType()), T.StructField("batch", T.LongType())])

    def _base_batch(self, before: int | None) -> int | None:
        """The newest compacted snapshot usable for readers below ``before``."""
        done = [int(n.split("=", 1)[1]) for n in list_names(self.spark, f"{self.path}_base")
                if n.startswith("through=")
                and path_exists(self.spark, f"{self.path}_base/{n}/_SUCCESS")]
        usable = [b for b in done if before is None or b < before]
        return max(usable) if usable else None

    def _parts(self, before: int | None) -> int:
        """How many batches, and the snapshot if there is one, readers below ``before`` go through."""
        base_at = self._base_batch(before)
        batches = [int(n.split("=", 1)[1]) for n in list_names(self.spark, self.path) if n.startswith("batch=")]
        read = [b for b in batches if (before is None or b < before) and (base_at is None or b > base_at)]
        return len(read) + (base_at is not None)

    def is_empty(self, before: int) -> bool:
        """Whether readers below ``before`` find nothing written."""
        return self._parts(before) == 0

    def _log(self, before: int | None = None) -> DataFrame:
        base_at = self._base_batch(before)
        if path_exists(self.spark, self.path):
            log = self.spark.read.schema(self.log_schema).parquet(self.path)
            if before is not None:
                log = log.where(F.col("batch") < before)
            if base_at is not None:
                log = log.where(F.col("batch") > base_at)
        else:
            log = self.spark.createDataFrame([], self.log_schema)
        if base_at is not None:
            base = (self.spark.read.schema(self.schema).parquet(f"{self.path}_base/through={base_at}")
                    .withColumn("_deleted", F.lit(False))
                    .withColumn("batch", F.lit(base_at).cast("bigint")))
            log = base.unionByName(log)
        return log

    def current(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Newest image per key over the batches below ``before`` (all if None).

        With ``keys``, only their images are shuffled and ranked: Spark doesn't
        move a later join on the keys below the ranking by itself.  A single
        batch or snapshot has one image per key and isn't ranked.
        """
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch").desc())
        log = self._log(before)
        if keys is not None:
            log = log.join(keys, self.keys, "left_semi")
        latest = log
        if self._parts(before) > 1:
            latest = log.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
        return latest.where(~F.col("_deleted")).select(*self.schema.names)

    def matching(self, values: DataFrame, before: int | None = None) -> DataFrame:
        """The current rows whose value is in ``values``, one column named like theirs.

        Only keys of which some image ever had such a value are ranked, so that
        whole rows are shuffled for touched keys alone.  A single batch has no
        older images, so its rows are matched at once.
        """
        [column] = values.columns
        if self._parts(before) <= 1:
            return self.current(before).join(values, column, "left_semi").select(*self.schema.names)
        touched = self._log(before).join(values, column, "left_semi").select(*self.keys).distinct()
        return self.current(before, touched).join(values, column, "left_semi").select(*self.schema.names)

    def compact(self, through: int) -> None:
        """Snapshot the live rows of batches up to ``through`` as the new base.

        Readers then scan that snapshot plus later batch partitions only, so
        reads stop growing with the number of micro-batches. Older
        partitions stay where they are and are no longer read.  A snapshot that
        a repeated micro-batch finds finished stays as it is.
        """
        if self._base_batch(through + 1) == through:
            return
        snapshot = self.current(before=through + 1)
        snapshot.write.mode("overwrite").parquet(f"{self.path}_base/through={through}")

    def max_of(self, column: str) -> DataFrame:
        """One-row maximum of ``column`` over every image ever written."""
        return self._log().agg(F.max(column).alias(column))

    def written(self, batch_id: int) -> DataFrame:
        """The live rows batch ``batch_id`` wrote (a scan of its partition)."""
        part = f"{self.path}/batch={batch_id}"
        if not path_exists(self.spark, part):
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(T.StructType(list(self.log_schema.fields)[:-1])).parquet(part)
        return df.where(~F.col("_deleted")).select(*self.schema.names)

    def write_batch(self, batch_id: int, changed: DataFrame,
                    deleted_keys: DataFrame | None = None) -> DataFrame:
        """Write one batch's changed rows (and tombstones) as partition
        ``batch_id``; returns a scan of the rows written."""
        rows = changed.select(*self.schema.names).withColumn("_deleted", F.lit(False))
        if deleted_keys is not None:
            blanks = [F.col(c) if c in self.keys else F.lit(None).cast(f.dataType).alias(c)
                      for c, f in zip(self.schema.names, self.schema.fields)]
            tombs = deleted_keys.select(*blanks).withColumn("_deleted", F.lit(True))
            rows = rows.unionByName(tombs)
        (rows.withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path))
        return self.written(batch_id)
