"""Which bikes to move where, so that stations have a bike and a free dock again.

The plan always takes the closest pair of a station with bikes to spare and one
with room.  It is worked out for all places at once: a pair that is the closest for
both its stations can't be affected by any other, so all such pairs are settled
together, and then the next.  Pairs are looked for within a small distance first and
within a larger one only for the stations still left, so no step pairs all stations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from spokewise.functions.geo import EARTH_RADIUS_KM, haversine_km
from spokewise.session import new_work_dir

MOVES = "from_station_id string, to_station_id string, bikes_moved long, distance_km double"
REACHES_KM = (1, 4, 16, 64, 256, 1024, 4096, 20038)  # the last is half the way round the earth


def standing_bikes(rentals: DataFrame) -> DataFrame:
    """Bikes per station, each where its last trip ended: station_id, bikes."""
    last = F.max(F.struct("end_time", "rental_id", "end_station_id"))["end_station_id"]
    return (rentals.where("bike_id != '' and end_time is not null").groupBy("bike_id").agg(last.alias("station_id"))
            .where("station_id is not null").groupBy("station_id").agg(F.count("*").alias("bikes")))


def near_pairs(givers: DataFrame, takers: DataFrame, km: int) -> DataFrame:
    """Pairs at most ``km`` apart, found by cubes of that size in space, which have no seam at poles or date line."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cube = [F.floor(p * (EARTH_RADIUS_KM / (km + 0.001))) for p in place]  # distances are compared at three places
    around = F.array(*[F.lit(n) for n in (-1, 0, 1)])
    a = givers.select(F.col("station_id").alias("from_station_id"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"),
                      *[c.alias(n) for c, n in zip(cube, "xyz")])
    b = takers.select(F.col("station_id").alias("to_station_id"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"),
                      *[c.alias(n) for c, n in zip(cube, "xyz")])
    for axis in "xyz":
        b = b.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    distance = haversine_km(*[F.col(c).cast("double") for c in ("lat1", "lon1", "lat2", "lon2")])
    return a.join(b, ["x", "y", "z"]).select("from_station_id", "to_station_id", distance.alias("distance_km")).where(F.col("distance_km") <= km)


def settled(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Moves that no other pair can affect.

    ``pairs`` has the bikes each station can still give (from_left) and take
    (to_left).  A station `one` is served by, or serves, its closest partners in
    order, up to the first that has a closer partner itself.
    """
    mine = Window.partitionBy(f"{one}_station_id").orderBy("distance_km", f"{other}_station_id")
    theirs = Window.partitionBy(f"{other}_station_id").orderBy("distance_km", f"{one}_station_id")
    upto = mine.rowsBetween(Window.unboundedPreceding, 0)
    ranked = pairs.withColumn("rank", F.row_number().over(theirs)).select(
        "*", F.max("rank").over(upto).alias("worst"), (F.sum(f"{other}_left").over(upto) - F.col(f"{other}_left")).alias("before"))
    moved = F.least(F.col(f"{other}_left"), F.col(f"{one}_left") - F.col("before"))
    return ranked.where("worst = 1").select("from_station_id", "to_station_id", moved.alias("bikes_moved"), "distance_km").where("bikes_moved > 0")


def plan_moves(stations: DataFrame) -> DataFrame:
    """Moves between stations: from, to, bikes and distance.

    ``stations`` has station_id, latitude, longitude, capacity and bikes.  A
    station keeps one dock free: beyond that it gives, below it takes.  Stations
    without any bike get one each before the others are filled.  Stations without
    coordinates or with fewer than two docks take no part.
    """
    spark = stations.sparkSession
    folder = new_work_dir(spark, "moves")
    aim = F.col("capacity") - 1
    known = stations.where("capacity >= 2 and latitude is not null and longitude is not null").select(
        "station_id", "latitude", "longitude", "bikes", (F.col("bikes") - aim).cast("long").alias("spare")).checkpoint(eager=True)
    spark.createDataFrame([], MOVES).write.parquet(f"{folder}/step=0")
    steps = 0

    def moves() -> DataFrame:
        return spark.read.schema(MOVES).parquet(folder)

    def left(side: str, of: DataFrame, amount: Column) -> DataFrame:
        done = moves().groupBy(F.col(f"{side}_station_id").alias("station_id")).agg(F.sum("bikes_moved").alias("done"))
        return of.join(done, "station_id", "left").withColumn("left", amount - F.coalesce("done", F.lit(0))).where(F.col("left") > 0)

    for takers, room in ((known.where("bikes = 0"), F.lit(1)), (known.where("spare < 0"), -F.col("spare"))):
        for km in REACHES_KM:
            giving, taking = left("from", known.where("spare > 0"), F.col("spare")), left("to", takers, room)
            if giving.isEmpty() or taking.isEmpty():
                break
            pairs = near_pairs(giving, taking, km).checkpoint(eager=True)
            moved = not pairs.isEmpty()
            while moved:
                open_pairs = pairs
                for side, of, amount in (("from", known.where("spare > 0"), F.col("spare")), ("to", takers, room)):
                    rest = left(side, of, amount).select(F.col("station_id").alias(f"{side}_station_id"), F.col("left").alias(f"{side}_left"))
                    open_pairs = open_pairs.join(rest, f"{side}_station_id")
                steps += 1
                one, other = ("from", "to") if steps % 2 else ("to", "from")
                settled(open_pairs, one, other).write.parquet(f"{folder}/step={steps}")
                moved = not spark.read.schema(MOVES).parquet(f"{folder}/step={steps}").isEmpty()
    return moves().groupBy("from_station_id", "to_station_id").agg(
        F.sum("bikes_moved").alias("bikes_moved"), F.first("distance_km").alias("distance_km"))
