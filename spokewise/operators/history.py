"""Attributes that held at some time, from type-2 history.

Versions and events of a key are put in one order and the last version is carried
forward to the events after it: no join on a range of times.  Keys are cut into
slices of days, so that a busy station is spread over many tasks; a summary with
one row per key and slice hands the last version on from slice to slice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from spokewise.entities import BIKES, RIDERS, STATIONS


def with_version(events: DataFrame, key: str, at: str, versions: DataFrame, version_key: str,
                 columns: Mapping[str, str], days: int = 90, among: DataFrame | None = None) -> DataFrame:
    """``events`` plus, under new names, ``columns`` of the version of ``key`` that held at ``at``.

    A version holds from its valid_from until before its valid_to.  Events
    without a key or time, or before the first version, get NULLs; none is
    dropped or repeated.  ``days`` is the length of a slice.  ``among`` has the
    same keys and times where ``events`` is costly to compute twice.
    """
    row, version = F.struct(*events.columns), F.struct("valid_to", *columns)
    row_type, version_type = (df.select(s.alias("s")).schema["s"].dataType for df, s in ((events, row), (versions, version)))
    no_version = F.lit(None).cast(version_type)
    known = F.col(key).isNotNull() & F.col(at).isNotNull()

    def slice_of(time: str) -> Column:
        return F.floor(F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")) / days)

    # Events without a key or time have no versions beside them, and are dealt out by their values.
    rows = events.select(F.when(known, F.col(key)).alias("key"), F.when(known, F.col(at)).alias("at"), F.lit(2).alias("rank"), row.alias("row"),
                         no_version.alias("version"), F.when(known, slice_of(at)).otherwise(F.xxhash64(*events.columns)).alias("slice"))
    opened = versions.where(F.col(version_key).isNotNull()).select(
        F.col(version_key).alias("key"), F.col("valid_from").alias("at"), F.lit(1).alias("rank"),
        F.lit(None).cast(row_type).alias("row"), version.alias("version"), slice_of("valid_from").alias("slice"))
    used = (events if among is None else among).where(known).select(
        F.col(key).alias("key"), slice_of(at).alias("slice"), F.lit(None).cast("timestamp_ntz").alias("at"), no_version.alias("version"))
    last = used.unionByName(opened.drop("rank", "row")).groupBy("key", "slice").agg(F.max_by("version", "at").alias("version"))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("version", F.last("version", ignorenulls=True).over(earlier)).where(F.col("version").isNotNull())
    ordered = rows.unionByName(opened).unionByName(carried.withColumn("rank", F.lit(0)), allowMissingColumns=True)
    upto = Window.partitionBy("key", "slice").orderBy(F.col("at").asc_nulls_first(), "rank").rowsBetween(Window.unboundedPreceding, 0)
    filled = ordered.withColumn("version", F.last("version", ignorenulls=True).over(upto)).where("rank = 2")
    holds = F.col("version.valid_to").isNull() | (F.col("version.valid_to") > F.col("at"))
    return filled.select("row.*", *[F.when(holds, F.col("version")[c]).alias(name) for c, name in columns.items()])


def rentals_at_trip_time(fact: DataFrame, dim_riders: DataFrame, dim_bikes: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Each rental with the rider, bike and start station as they were when the trip began."""
    trips = fact.select("rental_id", "start_time", "price", "user_id", "bike_id", "start_station_id")
    begun = trips
    trips = with_version(trips, "user_id", "start_time", dim_riders, RIDERS.key, {"region": "region", "kyc_status": "kyc_status"})
    trips = with_version(trips, "bike_id", "start_time", dim_bikes, BIKES.key, {
        "status": "bike_status", "battery_level": "battery_level", "odometer_km": "odometer_km", "firmware_version": "firmware_version"}, among=begun)
    trips = with_version(trips, "start_station_id", "start_time", dim_stations, STATIONS.key, {
        "station_name": "start_station_name", "city_zone": "start_city_zone", "capacity": "start_capacity", "status": "start_station_status"}, days=1, among=begun)
    return trips.drop("user_id", "bike_id", "start_station_id")
