"""The six rental anomaly rules, the risk score and the raw-table lookups.

Every rule reads the typed rental columns of ``type_rentals`` (signed
distance before the absolute value) and yields a never-NULL boolean.
Lookups against bikes and stations are left joins to sides that hold one
row per join key, so no rental is ever repeated; adaptive execution
broadcasts those sides whenever it measures them small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from spokewise.entities import BIKES
from spokewise.functions.geo import gps_pair_strict, with_gps_distance
from spokewise.functions.parsing import hour_index, plain_decimal
from spokewise.operators.dedupe import latest_rows

FLAG_COLUMNS = ["flag_ultra_short_trip", "flag_gps_mismatch", "flag_zero_battery_ebike",
                "flag_unrealistic_speed", "flag_device_reuse", "flag_outside_geofence"]

SHORT_TRIP_SECONDS = 60
GPS_TOLERANCE = "0.20"
SPEED_LIMIT_KMH = 50
DEVICE_WINDOW_HOURS = 24
GEOFENCE_DEGREES = "0.005"
HIGH_RISK_AT = 2


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# ------------------------------------------------------------- lookups

def latest_bikes(bikes_raw: DataFrame) -> DataFrame:
    """Latest raw row per trimmed bike_id, valid or not (any non-NULL key)."""
    return latest_rows(bikes_raw, BIKES.key, drop_blank=False)


def bike_lookup(rentals: DataFrame, bikes_raw: DataFrame, prefix: str = "") -> DataFrame:
    """Left join of each rental to its bike's latest raw row: trimmed, unconverted
    bike_type, battery_level and status (NULL when no bikes row has the key)."""
    bikes = latest_bikes(bikes_raw).select(
        F.col("bike_id").alias("_bk"),
        F.trim("bike_type").alias(f"{prefix}bike_type"),
        F.trim("battery_level").alias(f"{prefix}battery_level"),
        F.trim("status").alias(f"{prefix}status"))
    return rentals.join(bikes, rentals["bike_id"] == bikes["_bk"], "left").drop("_bk")


def with_match_flags(df: DataFrame, bikes_raw: DataFrame, stations_raw: DataFrame) -> DataFrame:
    """has_matching_bike / has_matching_station: the trimmed id occurs in the
    raw table (any version); the end station is not checked.

    Each side is reduced to its distinct ids first, so the left joins never
    repeat a rental; adaptive execution broadcasts them when small.
    """
    bikes = bikes_raw.select(F.trim("bike_id").alias("_mb")).where(F.col("_mb").isNotNull()).distinct()
    stations = stations_raw.select(F.trim("station_id").alias("_ms")) \
        .where(F.col("_ms").isNotNull()).distinct()
    out = (df.join(bikes, df["bike_id"] == bikes["_mb"], "left")
             .join(stations, df["start_station_id"] == stations["_ms"], "left"))
    return (out.withColumn("has_matching_bike", F.col("_mb").isNotNull())
               .withColumn("has_matching_station", F.col("_ms").isNotNull())
               .drop("_mb", "_ms"))


# --------------------------------------------------------------- rules

def short_trip(duration: Column, seconds: int = SHORT_TRIP_SECONDS) -> Column:
    return _false_if_null(duration < seconds)


def gps_mismatch(gps_km: Column, signed_km: Column, tolerance: str = GPS_TOLERANCE) -> Column:
    """|gps − reported| > tolerance × reported, exactly; NULL or zero reported is never flagged."""
    g = gps_km.cast("decimal(20,3)")
    d = signed_km
    test = (d != 0) & (F.abs(g - d) > F.lit(tolerance).cast("decimal(4,2)") * d)
    return _false_if_null(test)


def unrealistic_speed(signed_km: Column, duration: Column, kmh: int = SPEED_LIMIT_KMH) -> Column:
    """Reported km over seconds above ``kmh``, compared without division."""
    return _false_if_null((duration > 0) & (signed_km * 3600 > F.lit(kmh) * duration.cast("decimal(20,0)")))


def zero_battery_ebike(bike_type_text: Column, battery_text: Column) -> Column:
    battery = plain_decimal(battery_text, 38, 2)
    return _false_if_null((F.upper(F.trim(bike_type_text)) == "EBIKE") & (battery == 0))


def with_device_reuse(df: DataFrame, hours: int = DEVICE_WINDOW_HOURS,
                      device: str = "device_info", user: str = "user_id",
                      start: str = "start_time", among: DataFrame | None = None) -> DataFrame:
    """flag_device_reuse: another rider used the same device within ``hours``
    clock-hour boundaries, earlier or later.

    Rentals are first reduced to one row per (device, hour) holding the
    smallest and largest rider seen; a ±hours range window over those rows
    then tells whether two different riders share the span. Each device's
    window holds at most one row per hour of history, however many rentals
    a shared kiosk has, and the partial aggregation collapses a hot device
    before the shuffle.  ``device`` may hold texts or digests of them.
    ``among`` has the same rentals where ``df`` is costly to compute twice.
    """
    dev, usr, ts = F.col(device), F.col(user), F.col(start)
    eligible = (F.length(dev) > 0) & usr.isNotNull() & ts.isNotNull()
    hour = F.when(eligible, hour_index(ts))
    marked = df.withColumn("_hour", hour)
    per_hour = ((df if among is None else among).withColumn("_hour", hour).where(F.col("_hour").isNotNull())
                .groupBy(F.col(device).alias("_dev"), "_hour")
                .agg(F.min(user).alias("_lo"), F.max(user).alias("_hi")))
    w = Window.partitionBy("_dev").orderBy("_hour").rangeBetween(-hours, hours)
    shared = (per_hour
              .select("_dev", "_hour", F.min("_lo").over(w).alias("_lo"),
                      F.max("_hi").over(w).alias("_hi"))
              .where(F.col("_lo") < F.col("_hi"))
              .select("_dev", F.col("_hour").alias("_shared_hour")))
    # (device, hour) is unique in ``shared``, so the left join never repeats a rental.
    joined = marked.join(shared, (marked[device] == shared["_dev"])
                         & (marked["_hour"] == shared["_shared_hour"]), "left")
    return (joined.withColumn("flag_device_reuse", F.col("_shared_hour").isNotNull())
            .drop("_hour", "_dev", "_shared_hour"))


def station_sites(stations_raw: DataFrame) -> DataFrame:
    """Distinct coordinates of every raw stations row that reads at 6 places."""
    lat = plain_decimal("latitude", 38, 6)
    lon = plain_decimal("longitude", 38, 6)
    return (stations_raw.select(lat.alias("lat"), lon.alias("lon"))
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct())


def _cell(c: Column, degrees: str) -> Column:
    """Grid index of a coordinate; NULL for one too large to lie near anything."""
    return F.when(F.abs(c) < 1_000_000_000, F.floor(c.cast("decimal(16,6)") / F.lit(degrees).cast("decimal(10,3)")))


def site_cells(stations_raw: DataFrame, degrees: str = GEOFENCE_DEGREES) -> DataFrame:
    """Grid cells of side ``degrees`` with the sites that decide whether one is near a point in them.

    Each site is copied into its own and the eight neighbouring cells. Any site
    of the cell itself is near every point in it, so one of them is enough. Of
    those in one neighbouring cell, a site counts only if no other is closer to
    this cell on one axis and at least as close on the other. So a cell's array
    stays a handful of sites, however many stations stand around it.
    """
    step = F.array(F.lit(-1), F.lit(0), F.lit(1))
    copies = (station_sites(stations_raw)
              .withColumn("_di", F.explode(step)).withColumn("_dj", F.explode(step))
              .select((_cell(F.col("lat"), degrees) + F.col("_di")).alias("_cy"),
                      (_cell(F.col("lon"), degrees) + F.col("_dj")).alias("_cx"), "_di", "_dj",
                      _beyond("lat", "_di").alias("_y"), _beyond("lon", "_dj").alias("_x"),
                      F.struct("lat", "lon").alias("site"))
              .where(F.col("_cy").isNotNull() & F.col("_cx").isNotNull()))
    closer = Window.partitionBy("_cy", "_cx", "_di", "_dj").orderBy("_y", "_x").rowsBetween(Window.unboundedPreceding, -1)
    deciding = copies.withColumn("_least", F.min("_x").over(closer)).where(F.col("_least").isNull() | (F.col("_x") < F.col("_least")))
    own = F.when((F.col("_di") == 0) & (F.col("_dj") == 0), F.array("site"))
    return deciding.groupBy("_cy", "_cx").agg(F.coalesce(F.max(own), F.collect_list("site")).alias("_sites"))


def _beyond(coordinate: str, shift: str) -> Column:
    """Orders sites by their distance to the cell ``shift`` cells on; all are alike within its own row or column."""
    c = F.col(coordinate)
    return F.when(F.col(shift) == 1, -c).when(F.col(shift) == -1, c).otherwise(F.lit(0))


def with_outside_geofence(df: DataFrame, stations_raw: DataFrame,
                          degrees: str = GEOFENCE_DEGREES, gps: str = "start_gps") -> DataFrame:
    """flag_outside_geofence: no station strictly within ``degrees`` on both axes.

    A two-dimensional range test becomes an equi-join: the point is joined to
    its grid cell (one row per cell, so no rental is repeated) and the exact
    strict test runs only over that cell's candidate sites. Unparseable GPS
    text is flagged; NULL or empty is not.
    """
    cells = site_cells(stations_raw, degrees)
    lat, lon = gps_pair_strict(F.col(gps))
    g = F.col(gps)
    # Numbers too large for the grid are near nothing; the others fit a narrow decimal.
    p = (df.withColumn("_plat", lat.try_cast("decimal(16,6)")).withColumn("_plon", lon.try_cast("decimal(16,6)"))
         .withColumn("_given", g.isNotNull() & (g != ""))
         .withColumn("_pcy", _cell(F.col("_plat"), degrees))
         .withColumn("_pcx", _cell(F.col("_plon"), degrees)))
    joined = p.join(cells, (p["_pcy"] == cells["_cy"]) & (p["_pcx"] == cells["_cx"]), "left")
    box = F.lit(degrees).cast("decimal(10,3)")
    near = F.exists(F.coalesce(F.col("_sites"), F.array()),
                    lambda s: (F.abs(s["lat"] - F.col("_plat")) < box)
                    & (F.abs(s["lon"] - F.col("_plon")) < box))
    flag = F.col("_given") & ~F.coalesce(near, F.lit(False))
    return (joined.withColumn("flag_outside_geofence", _false_if_null(flag))
            .drop("_plat", "_plon", "_given", "_pcy", "_pcx", "_cy", "_cx", "_sites"))


# --------------------------------------------------------------- score

def anomaly_score(flags: list[str] | None = None) -> Column:
    total = None
    for name in flags or FLAG_COLUMNS:
        term = F.col(name).cast("int")
        total = term if total is None else total + term
    return total


def own_rules(typed: DataFrame) -> DataFrame:
    """The three flags that need nothing but the rental itself."""
    return with_gps_distance(typed, "start_gps", "end_gps", "_gps_km").select(
        *typed.columns,
        short_trip(F.col("duration_sec")).alias("flag_ultra_short_trip"),
        gps_mismatch(F.col("_gps_km"), F.col("_distance_signed")).alias("flag_gps_mismatch"),
        unrealistic_speed(F.col("_distance_signed"), F.col("duration_sec")).alias("flag_unrealistic_speed"))


def lookup_rules(rentals: DataFrame, bikes_raw: DataFrame, stations_raw: DataFrame,
                 also: Callable[[DataFrame], DataFrame] | None = None, devices: bool = True) -> DataFrame:
    """rental_id, the match flags and the flags that need bikes, stations or other rentals.

    Only ids and the start place are moved from lookup to lookup, not whole
    rentals.  Devices are compared beside them by digests of their long texts,
    and only rentals with a reused one come back.  ``also`` adds further columns
    by the ids; without ``devices``, flag_device_reuse is left out.
    """
    ids = ["rental_id", "user_id", "bike_id", "start_station_id", "end_station_id"]
    keys = rentals.select(*ids, "start_gps")
    stations = stations_raw.select(F.trim("station_id").alias("_ms")).where(F.col("_ms").isNotNull()).distinct()
    found = (with_outside_geofence(keys, stations_raw).drop("start_gps")
             .join(stations, F.col("start_station_id") == F.col("_ms"), "left")
             .withColumn("has_matching_station", F.col("_ms").isNotNull()).drop("_ms"))
    found = also(found) if also else found
    bikes = latest_bikes(bikes_raw).select(
        F.col("bike_id").alias("_mb"), zero_battery_ebike(F.col("bike_type"), F.trim("battery_level")).alias("_empty"))
    found = found.join(bikes, F.col("bike_id") == F.col("_mb"), "left").select(
        "*", F.col("_mb").isNotNull().alias("has_matching_bike"), _false_if_null(F.col("_empty")).alias("flag_zero_battery_ebike"))
    found = found.drop(*ids[1:], "_mb", "_empty")
    if not devices:
        return found
    digest = F.when(F.col("device_info") != "", F.unhex(F.md5("device_info"))).alias("_device")
    used = rentals.select("rental_id", "user_id", digest, "start_time")
    reused = with_device_reuse(used, device="_device").where("flag_device_reuse")
    return (found.join(reused.select("rental_id", F.col("flag_device_reuse").alias("_reused")), "rental_id", "left")
            .withColumn("flag_device_reuse", _false_if_null(F.col("_reused"))).drop("_reused"))


def row_rules(typed: DataFrame, bikes_raw: DataFrame, stations_raw: DataFrame) -> DataFrame:
    """The five flags that depend on the rental, its bike and the stations, not on other rentals."""
    with_bike = bike_lookup(own_rules(typed), bikes_raw, prefix="_bike_")
    flagged = with_bike.withColumn("flag_zero_battery_ebike", zero_battery_ebike(F.col("_bike_bike_type"), F.col("_bike_battery_level")))
    return with_outside_geofence(flagged.drop("_bike_bike_type", "_bike_battery_level", "_bike_status"), stations_raw)


def with_score(flagged: DataFrame) -> DataFrame:
    """``flagged`` plus flag_device_reuse, anomaly_score (0–6) and is_high_risk (score ≥ 2)."""
    return scored(with_device_reuse(flagged))


def scored(flagged: DataFrame) -> DataFrame:
    """``flagged``, which has all six flags, plus anomaly_score and is_high_risk."""
    score = anomaly_score()
    return flagged.select("*", score.alias("anomaly_score"), (score >= HIGH_RISK_AT).alias("is_high_risk"))


def score_rentals(typed: DataFrame, bikes_raw: DataFrame, stations_raw: DataFrame) -> DataFrame:
    """All six flags, the score and the risk mark."""
    return with_score(row_rules(typed, bikes_raw, stations_raw))


def starting_near(rentals: DataFrame, stations_raw: DataFrame, degrees: str = GEOFENCE_DEGREES) -> DataFrame:
    """Rentals whose start lies in a grid cell around one of the stations."""
    cells = site_cells(stations_raw, degrees)
    lat, lon = gps_pair_strict(F.col("start_gps"))
    return rentals.join(cells, (_cell(lat, degrees) == cells["_cy"]) & (_cell(lon, degrees) == cells["_cx"]), "left_semi")
