"""The batch flow: raw tables → validated tables → dimensions → rental fact.

Each layer is written to the shared folder and read back, which cuts the
lineage between layers: a lost executor recomputes from the last written
layer, not from the raw files, and the KPI plans start from compact Parquet
scans with pushed-down filters.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokewise.entities import BIKES, RIDERS, STATIONS
from spokewise.functions.parsing import ntz
from spokewise.operators.curated import attach_keys, build_fact, first_created
from spokewise.operators.scd2 import load_events, scd2_apply
from spokewise.operators.validate import (VALIDATED_RENTAL_COLUMNS, type_bikes, type_riders, type_stations,
                                          validate_bikes, validate_rentals, validate_riders,
                                          validate_stations)
from spokewise.session import new_work_dir

RAW_TABLES = ("stations", "bikes", "riders", "rentals")


@dataclass
class RawTables:
    stations: DataFrame
    bikes: DataFrame
    riders: DataFrame
    rentals: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(*[read_table(spark, folder, n) for n in RAW_TABLES])


STAR_TABLES = ("val_stations", "val_bikes", "val_riders", "val_rentals",
               "dim_stations", "dim_bikes", "dim_riders", "fact_rentals")


class Star:
    """The tables of the star, each written when it is first read.

    A report on riders thus never waits for the rentals.  ``makers`` has for each
    table a function that writes it and returns a scan of it; threads that read
    one table at the same time share what the first of them writes.
    """

    def __init__(self, makers: Mapping[str, Callable[[], DataFrame]]):
        self._makers, self._made = makers, {}
        self._locks = {name: Lock() for name in makers}

    def table(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._made:
                self._made[name] = self._makers[name]()
            return self._made[name]

    def tables(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Several tables; those not written yet are written as concurrent jobs."""
        return run_together({name: lambda n=name: self.table(n) for name in names})

    def __getattr__(self, name: str) -> DataFrame:
        if name not in STAR_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def as_dict(self) -> dict[str, DataFrame]:
        return self.tables(STAR_TABLES)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing all that lies there, and return a scan of it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_fact(fact: DataFrame, path: str) -> DataFrame:
    """The fact, each file in order of start time, so that filters on it skip pages.

    Ordering within files needs no shuffle of the whole fact.
    """
    return write_table(fact.sortWithinPartitions("start_time"), path)


DIMENSION_TABLES = ("dim_riders", "dim_bikes", "dim_stations")


def build_star(raw: RawTables, now: datetime, root: str) -> Star:
    """The whole batch flow, each table written under ``root`` when it is first read.

    A dimension replays every load of its raw table in load order, from empty.
    Rentals look up their dimension keys while they are validated, so the three
    dimensions are written first, side by side; the fact is made from the
    validated rentals without a shuffle.
    """
    def write(name: str, make: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: write_table(make(), f"{root}/{name}")

    def keyed_rentals() -> DataFrame:
        dims = star.tables(DIMENSION_TABLES)
        return validate_rentals(raw.rentals, raw.bikes, raw.stations, now,
                                lambda ids: attach_keys(ids, *[dims[name] for name in DIMENSION_TABLES]))

    star = Star({
        "val_stations": write("val_stations", lambda: validate_stations(raw.stations, now)),
        "val_bikes": write("val_bikes", lambda: validate_bikes(raw.bikes, now)),
        "val_riders": write("val_riders", lambda: validate_riders(raw.riders, now)),
        "dim_stations": write("dim_stations", lambda: scd2_apply(load_events(raw.stations, STATIONS, type_stations), STATIONS)),
        "dim_bikes": write("dim_bikes", lambda: scd2_apply(load_events(raw.bikes, BIKES, type_bikes), BIKES)),
        "dim_riders": write("dim_riders", lambda: scd2_apply(load_events(raw.riders, RIDERS, type_riders), RIDERS)),
        "keyed_rentals": write("val_rentals", keyed_rentals),
        "val_rentals": lambda: star.table("keyed_rentals").select(*VALIDATED_RENTAL_COLUMNS),
        "fact_rentals": lambda: write_fact(build_fact(star.table("keyed_rentals"), now), f"{root}/fact_rentals"),
    })
    return star


def run_together(work: dict, threads: int = 8) -> dict:
    """Run independent writes as concurrent Spark jobs; returns their results."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = {name: pool.submit(fn) for name, fn in work.items()}
        return {name: f.result() for name, f in futures.items()}


def rerun_star(star: Star, raw: RawTables, now: datetime, root: str) -> Star:
    """Run the final batch once more over the same raw data at ``now``.

    Validation is recomputed; the dimensions fold the validated rows into
    the existing history (no change opens no version); the fact is rebuilt
    and keeps each rental's first ``_created_at``.
    """
    done = run_together({
        "stations": lambda: write_table(validate_stations(raw.stations, now), f"{root}/val_stations"),
        "bikes": lambda: write_table(validate_bikes(raw.bikes, now), f"{root}/val_bikes"),
        "riders": lambda: write_table(validate_riders(raw.riders, now), f"{root}/val_riders")})
    val_stations, val_bikes, val_riders = done["stations"], done["bikes"], done["riders"]
    stamp = ntz(now)
    dims = []
    for entity, validated, dim in ((STATIONS, val_stations, star.dim_stations),
                                   (BIKES, val_bikes, star.dim_bikes),
                                   (RIDERS, val_riders, star.dim_riders)):
        events = validated.withColumn("_event_at", stamp)
        dims.append(write_table(scd2_apply(events, entity, state=dim),
                                f"{root}/dim_{entity.name}"))
    dim_stations, dim_bikes, dim_riders = dims
    keyed = write_table(
        validate_rentals(raw.rentals, raw.bikes, raw.stations, now,
                         lambda ids: first_created(attach_keys(ids, dim_riders, dim_bikes, dim_stations), star.fact_rentals)),
        f"{root}/val_rentals")
    fact = write_fact(build_fact(keyed, now), f"{root}/fact_rentals")
    written = (val_stations, val_bikes, val_riders, keyed.select(*VALIDATED_RENTAL_COLUMNS),
               dim_stations, dim_bikes, dim_riders, fact)
    return Star({name: lambda df=df: df for name, df in zip(STAR_TABLES, written, strict=True)})


_BUILT: dict[tuple, Star] = {}


def input_state(spark: SparkSession, folder: str) -> tuple:
    """Name, size and modification time of every file of the raw tables."""
    out = []
    for name in RAW_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        out += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found]
    return tuple(sorted(out))


def star_for(spark: SparkSession, folder: str, now: datetime) -> Star:
    """The star built from the raw tables in ``folder`` as of ``now``.

    Each table is built once per application and state of the input files and
    kept in the shared folder, the way the curated layer is served to its
    readers. When files are added or replaced, the next report builds the
    tables that it reads again.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), now, input_state(spark, folder))
    if key not in _BUILT:
        root = new_work_dir(spark, "star")
        _BUILT[key] = build_star(read_raw(spark, folder), now, root)
    return _BUILT[key]
