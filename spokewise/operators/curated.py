"""Validated rentals → the rental fact, and the wide views over the star."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from spokewise.functions.exact import round_ratio
from spokewise.functions.parsing import ntz
from spokewise.operators.anomaly import FLAG_COLUMNS

FACT_COLUMNS = [
    "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id", "sk_user",
    "sk_bike_start", "sk_start_station", "sk_end_station", "start_time", "end_time",
    "duration_sec", "duration_min", "distance_km", "price", "plan_type", "channel",
    "device_info", "start_gps", "end_gps", "is_flagged", "day_of_week", "hour_of_day",
    "week_of_year", "speed_kmh", "revenue_bucket", *FLAG_COLUMNS, "anomaly_score",
    "is_high_risk", "_created_at", "_updated_at", "_source_file"]

# Price thresholds of the revenue buckets: below 50, 150 and 500; the rest
# (and a missing price) is PREMIUM.
REVENUE_BUCKETS = (("LOW", 50), ("MEDIUM", 150), ("HIGH", 500))


def revenue_bucket(price: Column) -> Column:
    out = None
    for name, below in REVENUE_BUCKETS:
        out = (F.when(price < below, F.lit(name)) if out is None
               else out.when(price < below, F.lit(name)))
    return out.otherwise(F.lit("PREMIUM"))


def trip_fields(df: DataFrame) -> DataFrame:
    """duration_min, speed_kmh, day_of_week, hour_of_day and week_of_year."""
    sec, km, start = F.col("duration_sec"), F.col("distance_km"), F.col("start_time")
    return df.select(
        "*",
        round_ratio(sec, F.lit(60), 2).alias("duration_min"),
        F.when(sec > 0, round_ratio(km * 3600, sec, 2, places=3)).alias("speed_kmh"),
        F.date_format(start, "EEE").alias("day_of_week"),
        F.hour(start).alias("hour_of_day"),
        F.weekofyear(start).alias("week_of_year"))


def current_keys(dim: DataFrame, key: str, surrogate: str, alias: str) -> DataFrame:
    return dim.where("is_current").select(
        F.col(key).alias(f"_{alias}_id"), F.col(surrogate).alias(alias),
        F.col("valid_from").alias(f"_{alias}_from"))


def attach_keys(rentals: DataFrame, dim_riders: DataFrame, dim_bikes: DataFrame,
                dim_stations: DataFrame, with_from: bool = False) -> DataFrame:
    """The surrogate key of each current version the rental points at.

    Left joins on natural ids: a missing or NULL id gives NULL and the
    rental is never dropped or repeated (one current version per key).
    Dimension sides are small next to the fact; adaptive execution
    broadcasts them once their measured size allows, else sort-merges.
    """
    links = [("user_id", dim_riders, "user_id", "sk_user"),
             ("bike_id", dim_bikes, "bike_id", "sk_bike"),
             ("start_station_id", dim_stations, "station_id", "sk_station"),
             ("end_station_id", dim_stations, "station_id", "sk_station")]
    names = ["sk_user", "sk_bike_start", "sk_start_station", "sk_end_station"]
    out = rentals
    for (col, dim, key, surrogate), name in zip(links, names):
        side = current_keys(dim, key, surrogate, name)
        out = out.join(side, out[col] == side[f"_{name}_id"], "left").drop(f"_{name}_id")
        if not with_from:
            out = out.drop(f"_{name}_from")
    return out


def build_fact(keyed: DataFrame, now: datetime) -> DataFrame:
    """Valid rentals with trip fields and revenue bucket.

    ``keyed`` are validated rentals that carry their dimension keys, and
    _created_at where an earlier fact may have had them.
    """
    created = F.coalesce("_created_at", ntz(now)) if "_created_at" in keyed.columns else ntz(now)
    stamped = (trip_fields(keyed.where("is_valid_record"))
               .withColumn("revenue_bucket", revenue_bucket(F.col("price")))
               .withColumn("_created_at", created)
               .withColumn("_updated_at", ntz(now)))
    return stamped.select(*FACT_COLUMNS)


def first_created(rentals: DataFrame, fact: DataFrame) -> DataFrame:
    """``rentals`` plus the _created_at that ``fact`` has for them, NULL for new ones."""
    return rentals.join(fact.select("rental_id", "_created_at"), "rental_id", "left")


WIDE_COLUMNS = [
    "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id", "customer_name",
    "email", "phone", "region", "user_city", "kyc_status", "is_student", "corporate_id",
    "bike_type", "battery_level", "is_ebike", "odometer_km", "firmware_version",
    "start_station_name", "start_city_zone", "start_neighborhood", "start_lat", "start_lon",
    "end_station_name", "end_city_zone", "start_time", "end_time", "duration_sec",
    "duration_min", "distance_km", "speed_kmh", "price", "revenue_bucket", "plan_type",
    "channel", "device_info", "start_gps", "end_gps", "day_of_week", "hour_of_day",
    "week_of_year", *FLAG_COLUMNS, "anomaly_score", "is_high_risk", "is_flagged"]


def rentals_full(fact: DataFrame, dim_riders: DataFrame, dim_bikes: DataFrame,
                 dim_stations: DataFrame) -> DataFrame:
    """Every fact row with current rider, bike and station attributes,
    joined on natural ids (not surrogate keys)."""
    riders = dim_riders.where("is_current").select(
        F.col("user_id").alias("_u"), "customer_name", "email", "phone", "region",
        F.col("city").alias("user_city"), "kyc_status", "is_student", "corporate_id")
    bikes = dim_bikes.where("is_current").select(
        F.col("bike_id").alias("_b"), "bike_type", "battery_level", "is_ebike", "odometer_km",
        "firmware_version")
    starts = dim_stations.where("is_current").select(
        F.col("station_id").alias("_s"), F.col("station_name").alias("start_station_name"),
        F.col("city_zone").alias("start_city_zone"),
        F.col("neighborhood").alias("start_neighborhood"),
        F.col("latitude").alias("start_lat"), F.col("longitude").alias("start_lon"))
    ends = dim_stations.where("is_current").select(
        F.col("station_id").alias("_e"), F.col("station_name").alias("end_station_name"),
        F.col("city_zone").alias("end_city_zone"))
    out = (fact.join(riders, fact["user_id"] == riders["_u"], "left")
               .join(bikes, fact["bike_id"] == bikes["_b"], "left")
               .join(starts, fact["start_station_id"] == starts["_s"], "left")
               .join(ends, fact["end_station_id"] == ends["_e"], "left"))
    return out.select(*WIDE_COLUMNS)


def anomaly_rentals(wide: DataFrame) -> DataFrame:
    """High-risk rentals of the wide view, highest score first."""
    return wide.where("is_high_risk").orderBy(F.col("anomaly_score").desc(), "rental_id")
