"""Raw → validated: type, clean and check one latest row per key.

Invalid rows are kept and marked; they are filtered on the way to the
curated layer. Each check is three-valued where the rule says so: a NULL
input gives a NULL flag, and a NULL test never fails a record.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from spokewise.entities import BIKES, RENTALS, RIDERS, STATIONS
from spokewise.functions.parsing import (blank_to_null, ntz, parse_date, parse_timestamp,
                                         plain_decimal, plain_integer, yes_no)
from spokewise.functions.text import title_case
from spokewise.operators.dedupe import latest_rows

VALIDATION_LINEAGE = ["_loaded_at", "_validated_at", "_source_file", "_row_number"]


def _ts(now: datetime | Column) -> Column:
    return ntz(now)


def _three_valued(inputs: list[Column], test: Column) -> Column:
    """``test``, but NULL whenever any input is NULL."""
    missing = inputs[0].isNull()
    for c in inputs[1:]:
        missing = missing | c.isNull()
    return F.when(missing, F.lit(None).cast("boolean")).otherwise(test)


def first_error(rules: list[tuple[str, Column]]) -> Column:
    """Code of the first failing rule, NULL when none fails; a NULL test passes."""
    return F.coalesce(*[F.when(F.coalesce(fails, F.lit(False)), F.lit(code))
                        for code, fails in rules], F.lit(None).cast("string"))


def all_errors(rules: list[tuple[str, Column]]) -> tuple[Column, Column]:
    """(codes joined by '|', or '' when none fails; number of failed codes)."""
    codes = F.array_compact(F.array(*[F.when(F.coalesce(fails, F.lit(False)), F.lit(code))
                                      for code, fails in rules]))
    return F.array_join(codes, "|"), F.size(codes)


# ---------------------------------------------------------------- stations


# Tables that grow by later loads keep each row's raw form under this name.
RAW_ROW = "_raw"


def raw_row(df: DataFrame) -> list[str]:
    """The raw form, where ``df`` carries it."""
    return [c for c in df.columns if c == RAW_ROW]


def type_stations(df: DataFrame, now: datetime | Column) -> DataFrame:
    """Typed station columns and checks of already deduplicated raw rows."""
    lat = plain_decimal("latitude", 10, 6)
    lon = plain_decimal("longitude", 10, 6)
    cap = plain_integer("capacity", "int")
    typed = df.select(
        F.trim("station_id").alias("station_id"),
        F.trim("station_name").alias("station_name"),
        lat.alias("latitude"), lon.alias("longitude"), cap.alias("capacity"),
        F.trim("neighborhood").alias("neighborhood"),
        F.trim("city_zone").alias("city_zone"),
        parse_date("install_date").alias("install_date"),
        F.upper(F.trim("status")).alias("status"),
        "_loaded_at", "_source_file", "_row_number", *raw_row(df))
    lat, lon, cap = F.col("latitude"), F.col("longitude"), F.col("capacity")
    lat_bad = ~lat.between(-90, 90)
    lon_bad = ~lon.between(-180, 180)
    errors = first_error([("INVALID_LATITUDE", lat_bad), ("INVALID_LONGITUDE", lon_bad)])
    return typed.select(
        "station_id", "station_name", "latitude", "longitude", "capacity", "neighborhood",
        "city_zone", "install_date", "status",
        _three_valued([lat, lon], lat.between(-90, 90) & lon.between(-180, 180)).alias("is_valid_gps"),
        _three_valued([cap], cap > 0).alias("is_valid_capacity"),
        errors.isNull().alias("is_valid_record"),
        errors.alias("validation_errors"),
        "_loaded_at", _ts(now).alias("_validated_at"), "_source_file", "_row_number", *raw_row(df))


def validate_stations(raw: DataFrame, now: datetime | Column) -> DataFrame:
    """One validated row per trimmed station_id from its latest raw row."""
    return type_stations(latest_rows(raw, STATIONS.key), now)


# ------------------------------------------------------------------- bikes

def type_bikes(df: DataFrame, now: datetime | Column) -> DataFrame:
    odometer = plain_decimal("odometer_km", 10, 2)
    battery = plain_decimal("battery_level", 5, 2)
    bike_type = F.upper(F.trim("bike_type"))
    typed = df.select(
        F.trim("bike_id").alias("bike_id"),
        bike_type.alias("bike_type"),
        F.upper(F.trim("status")).alias("status"),
        parse_date("purchase_date").alias("purchase_date"),
        parse_date("last_service_date").alias("last_service_date"),
        F.abs(odometer).alias("odometer_km"),
        battery.alias("battery_level"),
        F.trim("firmware_version").alias("firmware_version"),
        odometer.alias("_odometer_signed"),
        "_loaded_at", "_source_file", "_row_number", *raw_row(df))
    battery, odo = F.col("battery_level"), F.col("_odometer_signed")
    errors = first_error([("INVALID_BATTERY", ~battery.between(0, 100))])
    return typed.select(
        "bike_id", "bike_type", "status", "purchase_date", "last_service_date",
        "odometer_km", "battery_level", "firmware_version",
        battery.between(0, 100).alias("is_valid_battery"),
        (odo >= 0).alias("is_valid_odometer"),
        (F.col("bike_type") == "EBIKE").alias("is_ebike"),
        errors.isNull().alias("is_valid_record"),
        errors.alias("validation_errors"),
        "_loaded_at", _ts(now).alias("_validated_at"), "_source_file", "_row_number", *raw_row(df))


def validate_bikes(raw: DataFrame, now: datetime | Column) -> DataFrame:
    """One validated row per trimmed bike_id from its latest raw row."""
    return type_bikes(latest_rows(raw, BIKES.key), now)


# ------------------------------------------------------------------ riders

def standardize_riders(df: DataFrame) -> DataFrame:
    """Rider text rules on every row: trim, title/upper/lower case, blanks, yes/no."""
    return df.select(
        F.trim("user_id").alias("user_id"),
        title_case(F.trim("customer_name")).alias("customer_name"),
        parse_date("dob").alias("dob"),
        title_case(F.trim("gender")).alias("gender"),
        F.lower(F.trim("email")).alias("email"),
        F.trim("phone").alias("phone"),
        F.trim("address").alias("address"),
        title_case(F.trim("city")).alias("city"),
        title_case(F.trim("state")).alias("state"),
        F.trim("region").alias("region"),
        F.upper(F.trim("kyc_status")).alias("kyc_status"),
        parse_date("registration_date").alias("registration_date"),
        yes_no("is_student").alias("is_student"),
        blank_to_null("corporate_id").alias("corporate_id"),
        *[c for c in ("_loaded_at", "_source_file", "_row_number", RAW_ROW) if c in df.columns])


def email_fails(email: Column) -> Column:
    """Email present but without an '@' followed later by a '.'; NULL passes."""
    return ~email.rlike(r"(?s)@.*\.")


def rider_rules(email: Column, user_id: Column) -> list[tuple[str, Column]]:
    key = F.trim(user_id)
    return [("NULL_USER_ID", key.isNull() | (key == "")),
            ("INVALID_EMAIL", email_fails(email))]


def type_riders(df: DataFrame, now: datetime | Column) -> DataFrame:
    std = standardize_riders(df)
    email, phone, dob = F.col("email"), F.col("phone"), F.col("dob")
    errors = first_error([("INVALID_EMAIL", email_fails(email))])
    return std.select(
        "user_id", "customer_name", "dob", "gender", "email", "phone", "address", "city",
        "state", "region", "kyc_status", "registration_date", "is_student", "corporate_id",
        F.coalesce(email.rlike(r"(?s)@.*\."), F.lit(False)).alias("is_valid_email"),
        F.coalesce(phone != "", F.lit(False)).alias("is_valid_phone"),
        F.coalesce(dob <= F.to_date(_ts(now)), F.lit(False)).alias("is_valid_dob"),
        errors.isNull().alias("is_valid_record"),
        errors.alias("validation_errors"),
        "_loaded_at", _ts(now).alias("_validated_at"), "_source_file", "_row_number", *raw_row(df))


def validate_riders(raw: DataFrame, now: datetime | Column) -> DataFrame:
    """One validated row per trimmed user_id from its latest raw row."""
    return type_riders(latest_rows(raw, RIDERS.key), now)


def rider_error_list(raw: DataFrame) -> DataFrame:
    """Every failed rider rule joined by '|' (the incremental path's error text)."""
    latest = latest_rows(raw, RIDERS.key)
    text, count = all_errors(rider_rules(F.lower(F.trim("email")), F.col("user_id")))
    return latest.select("user_id", text.alias("error_list"), count.alias("error_count"))


# ----------------------------------------------------------------- rentals

def type_rentals(df: DataFrame) -> DataFrame:
    """Typed rental columns of deduplicated raw rows, with the signed numbers
    the anomaly rules read (``_distance_signed``, ``_price_signed``).

    ``latest_rows`` has trimmed rental_id; it stays the column that the rows are
    partitioned by, so that joins on it needn't shuffle them again."""
    distance = plain_decimal("distance_km", 10, 3)
    price = plain_decimal("price", 10, 2)
    return df.select(
        "rental_id",
        F.trim("user_id").alias("user_id"),
        F.trim("bike_id").alias("bike_id"),
        F.trim("start_station_id").alias("start_station_id"),
        F.trim("end_station_id").alias("end_station_id"),
        parse_timestamp("start_time").alias("start_time"),
        parse_timestamp("end_time").alias("end_time"),
        plain_integer("duration_sec").alias("duration_sec"),
        F.abs(distance).alias("distance_km"),
        F.abs(price).alias("price"),
        F.lower(F.trim("plan_type")).alias("plan_type"),
        F.lower(F.trim("channel")).alias("channel"),
        F.trim("device_info").alias("device_info"),
        F.trim("start_gps").alias("start_gps"),
        F.trim("end_gps").alias("end_gps"),
        yes_no("is_flagged").alias("is_flagged"),
        distance.alias("_distance_signed"),
        price.alias("_price_signed"),
        "_loaded_at", "_source_file", "_row_number", *raw_row(df))


def rental_validity(df: DataFrame, now: datetime | Column) -> DataFrame:
    """Validity columns of typed rentals; only an end before the start fails."""
    start, end = F.col("start_time"), F.col("end_time")
    errors = first_error([("END_BEFORE_START", end < start)])
    return df.select(
        "*",
        (end >= start).alias("is_valid_times"),
        (F.col("_distance_signed") >= 0).alias("is_valid_distance"),
        (F.col("_price_signed") >= 0).alias("is_valid_price"),
        errors.isNull().alias("is_valid_record"),
        errors.alias("validation_errors"),
        _ts(now).alias("_validated_at"))


VALIDATED_RENTAL_COLUMNS = [
    "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id", "start_time",
    "end_time", "duration_sec", "distance_km", "price", "plan_type", "channel", "device_info",
    "start_gps", "end_gps", "is_flagged", "flag_ultra_short_trip", "flag_gps_mismatch",
    "flag_zero_battery_ebike", "flag_unrealistic_speed", "flag_device_reuse",
    "flag_outside_geofence", "anomaly_score", "is_high_risk", "is_valid_times",
    "is_valid_distance", "is_valid_price", "has_matching_bike", "has_matching_station",
    "is_valid_record", "validation_errors", "_loaded_at", "_validated_at", "_source_file",
    "_row_number"]


def validate_rentals(raw: DataFrame, bikes_raw: DataFrame, stations_raw: DataFrame, now: datetime | Column,
                     also: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One validated row per trimmed rental_id with match flags, the six
    anomaly flags and the risk score; invalid rentals are scored too.

    Whole rentals are shuffled once, by rental_id, to keep the latest row of
    each.  The lookups run on a few of their columns, and what they find comes
    back by rental_id to where the whole rows are.  ``also`` takes the rentals'
    ids and returns them with further columns, which follow the usual ones.
    """
    from spokewise.operators.anomaly import lookup_rules, own_rules, scored

    latest = rental_validity(type_rentals(latest_rows(raw, RENTALS.key)), now)
    found = lookup_rules(latest, bikes_raw, stations_raw, also)
    added = [c for c in found.columns if c not in VALIDATED_RENTAL_COLUMNS]
    return scored(own_rules(latest).join(found, "rental_id")).select(*VALIDATED_RENTAL_COLUMNS, *added)
