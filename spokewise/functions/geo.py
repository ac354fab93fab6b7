"""GPS text and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from spokewise.functions.parsing import col_of, leading_number, plain_decimal

EARTH_RADIUS_KM = 6371.0


def gps_pair_loose(c: Column | str) -> tuple[Column, Column, Column]:
    """(ok, lat, lon) of a ``"lat,lon"`` text read leniently.

    The trimmed text must split at commas into exactly two parts; each part
    is trimmed and read by its longest leading number ('85x' reads 85).
    ``ok`` is false (never NULL) when the text is NULL, empty, has another
    number of parts, or a part has no leading number.
    """
    s = F.trim(col_of(c))
    parts = F.split(s, ",")
    lat = leading_number(F.trim(F.get(parts, 0)))
    lon = leading_number(F.trim(F.get(parts, 1)))
    ok = F.coalesce((s != "") & (F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull(),
                    F.lit(False))
    return ok, lat, lon


def gps_pair_strict(c: Column | str, scale: int = 6) -> tuple[Column, Column]:
    """(lat, lon) as plain decimals: text before the first comma and between
    the first and second comma, trimmed; NULL when either does not parse."""
    s = col_of(c)
    lat = plain_decimal(F.split_part(s, F.lit(","), F.lit(1)), 38, scale)
    lon = plain_decimal(F.split_part(s, F.lit(","), F.lit(2)), 38, scale)
    return lat, lon


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km, rounded to 3 places."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))  # guard float error only
    return F.round(F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a)), 3)


def with_gps_distance(df, start: str, end: str, out: str = "gps_distance_km"):
    """``df`` plus the distance between two GPS text columns; NULL unless both read as two numbers.

    The texts are split once, each part's leading number is extracted once,
    and only then converted and fed to the formula, each step in its own
    projection, so nothing is parsed twice per row.
    """
    from spokewise.functions.parsing import LEADING_NUMBER

    split = df.select("*", *[F.split(F.trim(F.col(c)), ",").alias(f"_{n}p")
                             for n, c in (("s", start), ("e", end))])
    texts = split.select("*", *[
        F.regexp_extract(F.trim(F.get(F.col(f"_{n}p"), i)), LEADING_NUMBER, 1).alias(f"_{n}{i}")
        for n in "se" for i in (0, 1)])
    nums = texts.select("*", *[F.when(F.col(f"_{n}{i}") != "", F.col(f"_{n}{i}").try_cast("double"))
                               .alias(f"_{n}{i}d") for n in "se" for i in (0, 1)])
    ok = None
    for n, c in (("s", start), ("e", end)):
        term = ((F.trim(F.col(c)) != "") & (F.size(F.col(f"_{n}p")) == 2)
                & F.col(f"_{n}0d").isNotNull() & F.col(f"_{n}1d").isNotNull())
        ok = term if ok is None else ok & term
    dist = F.when(F.coalesce(ok, F.lit(False)),
                  haversine_km(F.col("_s0d"), F.col("_s1d"), F.col("_e0d"), F.col("_e1d")))
    helpers = [f"_{n}{x}" for n in "se" for x in ("p", "0", "1", "0d", "1d")]
    return nums.withColumn(out, dist).drop(*helpers)
