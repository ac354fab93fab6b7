"""Rentals that have one bike out at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from spokewise.operators.occupancy import micros

HOUR = 3_600_000_000
STEP = 8  # each class of lengths is this many times the one before


def double_booked(rentals: DataFrame) -> DataFrame:
    """Pairs of rentals of one bike whose times overlap, the one that starts earlier first.

    ``rentals`` holds one row per rental and is read several times.  Time is cut
    into slices, and a rental meets those that start in a slice it touches, so
    that each pair is found once, by an equality join.  Slices are about as long
    as the rentals they serve: a bike that is never returned takes two rows, not
    one for every hour, and a bike with very many rentals is spread over tasks.
    """
    start, end = micros(F.col("start_time")), micros(F.col("end_time"))
    trips = (rentals.where("bike_id != '' and end_time > start_time")
             .select("bike_id", "rental_id", "user_id", "start_time", "end_time", start.alias("start"), end.alias("end"))
             .withColumn("size", F.greatest(F.ceil(F.log(float(STEP), (F.col("end") - F.col("start")) / HOUR)), F.lit(0)).cast("int")))
    # A dozen sizes at most: the longest possible rental takes 9999 years.
    sizes = [r["size"] for r in trips.select("size").distinct().collect()] or [0]
    width = F.element_at(F.array(*[F.lit(HOUR * STEP ** n) for n in range(max(sizes) + 1)]), F.col("size") + 1)
    first = trips.withColumn("slice", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((F.col("end") - 1) / width))))
    second = trips.withColumn("size", F.explode(F.array(*[F.lit(n) for n in sizes]))).withColumn("slice", F.floor(F.col("start") / width))
    a, b = first.alias("a"), second.alias("b")
    earlier = (F.col("a.start") < F.col("b.start")) | ((F.col("a.start") == F.col("b.start")) & (F.col("a.rental_id") < F.col("b.rental_id")))
    same_slice = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("bike_id", "size", "slice")]
    return a.join(b, [*same_slice, earlier, F.col("a.end") > F.col("b.start")]).select(
        "a.bike_id", F.col("a.rental_id").alias("first_rental_id"), F.col("b.rental_id").alias("second_rental_id"),
        F.col("b.start_time").alias("overlap_start"), F.least("a.end_time", "b.end_time").alias("overlap_end"),
        (F.col("a.user_id") == F.col("b.user_id")).alias("same_rider"))
