"""Separate data-quality reports, stricter than the validation rules.

They read the raw text of each key's latest row and never change validity.
Every check is false, never NULL, for missing input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from spokewise.entities import BIKES, RIDERS
from spokewise.functions.geo import gps_pair_loose
from spokewise.functions.parsing import leading_number
from spokewise.operators.dedupe import latest_rows

# local@domain.tld: local part of letters, digits and ._%+-; domain of
# letters, digits, '.' and '-'; a top-level part of two or more letters.
# Anchored with \z so a trailing newline cannot slip past '$'.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def email_ok(email: Column) -> Column:
    e = F.regexp_replace(email, r"^\s+|\s+\z", "")
    return F.coalesce(e.rlike(EMAIL_PATTERN), F.lit(False))


def phone_ok(phone: Column) -> Column:
    digits = F.regexp_replace(phone, "[^0-9]", "")
    n = F.length(digits)
    return F.coalesce((n == 10) | ((n == 11) & digits.startswith("1")), F.lit(False))


def gps_ok(gps: Column) -> Column:
    ok, lat, lon = gps_pair_loose(gps)
    return ok & F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def battery_ok(battery: Column) -> Column:
    return F.coalesce(leading_number(battery).between(0, 100), F.lit(False))


def short_trip_ok(duration: Column, seconds: int = 60) -> Column:
    return F.coalesce(duration < seconds, F.lit(False))


def check_emails(riders_raw: DataFrame) -> DataFrame:
    return latest_rows(riders_raw, RIDERS.key).select(
        "user_id", email_ok(F.col("email")).alias("email_ok"))


def check_phones(riders_raw: DataFrame) -> DataFrame:
    return latest_rows(riders_raw, RIDERS.key).select(
        "user_id", phone_ok(F.col("phone")).alias("phone_ok"))


def check_battery(bikes_raw: DataFrame) -> DataFrame:
    return latest_rows(bikes_raw, BIKES.key).select(
        "bike_id", battery_ok(F.col("battery_level")).alias("battery_ok"))


def check_gps(latest_rentals: DataFrame) -> DataFrame:
    return latest_rentals.select("rental_id", gps_ok(F.col("start_gps")).alias("start_gps_ok"),
                                 gps_ok(F.col("end_gps")).alias("end_gps_ok"))


def check_short_trips(validated_rentals: DataFrame) -> DataFrame:
    return validated_rentals.select(
        "rental_id", short_trip_ok(F.col("duration_sec")).alias("short_trip"))
