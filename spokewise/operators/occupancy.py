"""How long stations had bikes and free docks, from where bikes were left and taken.

Each trip's end puts a bike at a station until the bike's next trip starts.  The
arrivals and departures of a station give the number of bikes there over time.
They are counted within days, and a summary per station and day hands the level
on to the next, so that a busy station isn't one task's work.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from spokewise.functions.exact import percent
from spokewise.functions.parsing import ntz

DAY = 86_400_000_000


def micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-free time."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECONDS"), ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * DAY + (seconds * 1_000_000).cast("bigint")


def bike_stays(trips: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """station_id, since and until (microseconds) of each time a bike stood at a station between ``start`` and ``end``.

    Before its first trip a bike stands where that starts, after its last where
    that ended.  A bike that is taken again before it arrived stood nowhere.
    """
    t = trips.where("bike_id is not null and start_time is not null and end_time is not null")
    of_bike = Window.partitionBy("bike_id").orderBy("start_time", "end_time", "rental_id")
    low, high = micros(ntz(start)), micros(ntz(end))
    t = t.select("start_station_id", "end_station_id", micros(F.col("start_time")).alias("left"), micros(F.col("end_time")).alias("came"),
                 F.row_number().over(of_bike).alias("n"), micros(F.lead("start_time").over(of_bike)).alias("next"))
    after = F.struct(F.col("end_station_id").alias("station_id"), F.col("came").alias("since"), F.coalesce("next", high).alias("until"))
    before = F.struct(F.col("start_station_id").alias("station_id"), low.alias("since"), F.col("left").alias("until"))
    stays = t.select(F.explode(F.when(F.col("n") == 1, F.array(before, after)).otherwise(F.array(after))).alias("s")).select(
        "s.station_id", F.greatest("s.since", low).alias("since"), F.least("s.until", high).alias("until"))
    return stays.where("station_id is not null and since < until")


def time_per_level(stays: DataFrame) -> DataFrame:
    """station_id, level (bikes there, one or more) and length: how many microseconds it lasted in all."""
    moves = stays.select("station_id", F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
                                                          F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("m"))
    # Levels between moves at one time last for no time, so these need no adding up.
    moves = moves.select("station_id", "m.at", F.col("m.change").cast("bigint").alias("change"), F.floor(F.col("m.at") / DAY).alias("day"))
    by_day = Window.partitionBy("station_id").orderBy("day")
    days = moves.groupBy("station_id", "day").agg(F.sum("change").alias("change"))
    days = days.select("station_id", "day", (F.sum("change").over(by_day) - F.col("change")).alias("opening"),
                       F.sum("change").over(by_day).alias("closing"), F.lead("day").over(by_day).alias("next"))
    # From the end of a day until the next with any move, the level stays.
    quiet = days.where("next > day + 1").select("station_id", F.col("closing").alias("level"), ((F.col("next") - F.col("day") - 1) * DAY).alias("length"))
    opening = days.select("station_id", "day", (F.col("day") * DAY).alias("at"), F.col("opening").alias("change"), F.lit(0).alias("rank"))
    within = Window.partitionBy("station_id", "day").orderBy("at", "rank")
    levels = opening.unionByName(moves.withColumn("rank", F.lit(1))).select(
        "station_id", F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("level"),
        (F.coalesce(F.lead("at").over(within), (F.col("day") + 1) * DAY) - F.col("at")).alias("length"))
    return (levels.unionByName(quiet).where("level > 0 and length > 0")
            .groupBy("station_id", "level").agg(F.sum("length").alias("length")))


def station_service_level(fact: DataFrame, dim_stations: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Share of the time with a bike and a free dock, without bikes, and without free docks, per current station."""
    levels = time_per_level(bike_stays(fact, start, end)).withColumnRenamed("station_id", "_id")
    current = dim_stations.where("is_current").select("station_id", "city_zone", "capacity")
    full = F.col("level") >= F.col("capacity")
    sums = current.join(levels, current["station_id"] == levels["_id"], "left").groupBy("station_id", "city_zone", "capacity").agg(
        F.coalesce(F.sum("length"), F.lit(0)).alias("some"), F.coalesce(F.sum(F.when(full, F.col("length"))), F.lit(0)).alias("full"))
    window = micros(ntz(end)) - micros(ntz(start))

    def share(part: Column) -> Column:
        return percent(part, window).cast("decimal(5,2)")

    docks = F.col("capacity") >= 1
    return sums.select("station_id", "city_zone", "capacity", F.when(docks, share(F.col("some") - F.col("full"))).alias("available_pct"),
                       share(window - F.col("some")).alias("empty_pct"), F.when(docks, share(F.col("full"))).alias("full_pct"))
