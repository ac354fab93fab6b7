"""KPI views over the star schema, plus the row-count and integrity reports.

Ratios are rounded exactly (``round_ratio``). Figures shared by every row
come from a one-row aggregate joined back to the detail rows, or from a window
over rows already aggregated to a few groups, so no step pulls a whole table
into one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, functions as F

from spokewise.functions.exact import percent, round_ratio
from spokewise.functions.parsing import ntz


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False))).cast("bigint")


def _ts(now: datetime) -> Column:
    return ntz(now)


# ------------------------------------------------------- anomaly by zone

ZONE_COLUMNS = ["total_rentals", "high_risk_rentals", "anomalous_rental_probability_score",
                "cnt_ultra_short", "cnt_gps_mismatch", "cnt_zero_battery", "cnt_unreal_speed",
                "cnt_device_reuse", "cnt_outside_geofence", "city_zone", "zone_rentals",
                "zone_high_risk", "zone_anomaly_pct"]

FLAG_COUNTS = [("cnt_ultra_short", "flag_ultra_short_trip"),
               ("cnt_gps_mismatch", "flag_gps_mismatch"),
               ("cnt_zero_battery", "flag_zero_battery_ebike"),
               ("cnt_unreal_speed", "flag_unrealistic_speed"),
               ("cnt_device_reuse", "flag_device_reuse"),
               ("cnt_outside_geofence", "flag_outside_geofence")]


def kpi_anomaly_by_zone(fact: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """High-risk share per start-station zone beside the global figures."""
    zones = dim_stations.where("is_current").select(
        F.col("station_id").alias("_sid"), "city_zone")
    f = fact.join(zones, fact["start_station_id"] == zones["_sid"], "left")
    per_zone = f.groupBy("city_zone").agg(
        F.count(F.lit(1)).alias("zone_rentals"),
        _count_if(F.col("is_high_risk")).alias("zone_high_risk"),
        *[_count_if(F.col(flag)).alias(name) for name, flag in FLAG_COUNTS])
    every = Window.partitionBy()   # one row per zone
    out = per_zone.select(
        "city_zone", "zone_rentals", "zone_high_risk",
        F.sum("zone_rentals").over(every).cast("bigint").alias("total_rentals"),
        F.sum("zone_high_risk").over(every).cast("bigint").alias("high_risk_rentals"),
        *[F.sum(name).over(every).cast("bigint").alias(name) for name, _ in FLAG_COUNTS])
    out = out.select(
        "total_rentals", "high_risk_rentals",
        percent(F.col("high_risk_rentals"), F.col("total_rentals")).alias(
            "anomalous_rental_probability_score"),
        *[name for name, _ in FLAG_COUNTS],
        "city_zone", "zone_rentals", "zone_high_risk",
        percent(F.col("zone_high_risk"), F.col("zone_rentals")).alias("zone_anomaly_pct"))
    return out.orderBy(F.col("zone_anomaly_pct").desc_nulls_first(), F.col("city_zone").asc_nulls_first())


# ------------------------------------------------- station availability

AVAILABILITY_COLUMNS = ["station_id", "station_name", "city_zone", "neighborhood", "capacity",
                        "total_rentals", "avg_rental_duration_min", "estimated_utilization_pct",
                        "station_availability_score", "availability_status"]
MINUTES_PER_DAY = 1440


def kpi_station_availability(fact: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Utilization and availability score per current station.

    The fact is aggregated per start station before the join, so only one
    row per station crosses to the dimension side.
    """
    per_station = fact.groupBy(F.col("start_station_id").alias("_sid")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("duration_min").alias("_min_sum"),
        F.count("duration_min").alias("_min_n"))
    cur = dim_stations.where("is_current").select(
        "station_id", "station_name", "city_zone", "neighborhood", "capacity")
    j = cur.join(per_station, cur["station_id"] == per_station["_sid"], "left")
    total = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    avg = F.when(F.col("_min_n") > 0, F.col("_min_sum").cast("double") / F.col("_min_n"))
    out = j.select("station_id", "station_name", "city_zone", "neighborhood", "capacity",
                   total.alias("total_rentals"), avg.alias("avg_rental_duration_min"),
                   utilization(total).alias("_util"))
    out = out.select(*AVAILABILITY_COLUMNS[:7], *availability("decimal(10,2)"))
    return out.orderBy(F.col("station_availability_score").asc_nulls_last(), "station_id")


def utilization(total: Column) -> Column:
    """Average minutes × rentals as a percentage of one day of all docks, from ``_min_sum`` and ``_min_n``."""
    cap = F.col("capacity")
    # avg × total / (capacity × 1440) × 100 = sum × total × 100 / (count × capacity × 1440)
    return F.when((F.col("_min_n") > 0) & cap.isNotNull() & (cap != 0),
                  round_ratio(F.col("_min_sum") * total * 100,
                              F.col("_min_n") * cap * MINUTES_PER_DAY, 2, places=2,
                              out="decimal(38,2)"))


def availability(kind: str) -> list[Column]:
    """Utilization, score and status columns from ``_util``."""
    u = F.col("_util")
    score = F.when(u.isNotNull(), F.greatest(F.lit(0), F.lit(100) - u))
    status = (F.when(u > 80, "REBALANCE_NEEDED").when(u > 60, "MONITOR").otherwise("HEALTHY"))
    return [u.try_cast(kind).alias("estimated_utilization_pct"),
            score.try_cast(kind).alias("station_availability_score"),
            status.alias("availability_status")]


def station_availability_by_day(fact: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """The same per current station and day with rentals; a trip past midnight counts on its first day."""
    per_day = fact.where("start_time is not null").groupBy(
        F.col("start_station_id").alias("_sid"), F.to_date("start_time").alias("start_date")).agg(
        F.count(F.lit(1)).alias("total_rentals"), F.sum("duration_min").alias("_min_sum"), F.count("duration_min").alias("_min_n"))
    cur = dim_stations.where("is_current").select("station_id", "city_zone", "capacity")
    j = cur.join(per_day, cur["station_id"] == per_day["_sid"]).withColumn("_util", utilization(F.col("total_rentals")))
    avg = F.when(F.col("_min_n") > 0, F.col("_min_sum").cast("double") / F.col("_min_n"))
    return j.select("station_id", "start_date", "city_zone", "capacity", "total_rentals",
                    avg.alias("avg_rental_duration_min"), *availability("decimal(20,2)"))


# ---------------------------------------------------- rider engagement

ENGAGEMENT_COLUMNS = ["total_registered_riders", "active_riders_last_30d",
                      "active_rider_engagement_ratio", "region", "region_total",
                      "region_active", "region_engagement_pct", "plan_type",
                      "plan_active_riders", "avg_price", "rentals_in_30d"]


def recent_window(fact: DataFrame, now: datetime, days: int = 30) -> DataFrame:
    """Fact rows starting at or after now − days (later ones included)."""
    return fact.where(F.col("start_time") >= _ts(now - timedelta(days=days)))


def kpi_rider_engagement(fact: DataFrame, dim_riders: DataFrame, now: datetime,
                         days: int = 30) -> DataFrame:
    """Share of current riders active in the window, overall and by region,
    crossed with per-plan window figures."""
    window = recent_window(fact, now, days)
    registered = dim_riders.where("is_current").select("user_id", "region")
    renters = window.select(F.col("user_id").alias("_uid")).where(F.col("_uid").isNotNull()).distinct()
    flagged = (registered.join(renters, registered["user_id"] == renters["_uid"], "left")
               .select("user_id", "region", F.col("_uid").isNotNull().alias("_active")))
    per_region = flagged.groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("region_total"),
        F.count_if("_active").cast("bigint").alias("region_active"))
    overall = per_region.agg(
        F.sum("region_total").cast("bigint").alias("total_registered_riders"),
        F.sum("region_active").cast("bigint").alias("active_riders_last_30d"))
    plans = window.groupBy("plan_type").agg(
        F.count_distinct("user_id").cast("bigint").alias("plan_active_riders"),
        round_ratio(F.sum("price"), F.count("price"), 2, places=2).alias("avg_price"),
        F.count(F.lit(1)).cast("bigint").alias("rentals_in_30d"))
    out = per_region.crossJoin(overall).crossJoin(plans)
    out = out.select(
        "total_registered_riders", "active_riders_last_30d",
        percent(F.col("active_riders_last_30d"), F.col("total_registered_riders")).alias(
            "active_rider_engagement_ratio"),
        "region", "region_total", "region_active",
        percent(F.col("region_active"), F.col("region_total")).alias("region_engagement_pct"),
        "plan_type", "plan_active_riders", "avg_price", "rentals_in_30d")
    return out.orderBy(F.col("region_engagement_pct").desc_nulls_first(),
                       F.col("region").asc_nulls_first(), F.col("plan_type").asc_nulls_first())


# --------------------------------------------------------- fleet health

FLEET_COLUMNS = ["total_bikes", "healthy_bikes", "fleet_maintenance_health_index",
                 "total_ebikes", "low_battery_ebikes", "overdue_service_bikes",
                 "high_odometer_bikes", "inactive_bikes", "bike_id", "bike_type", "status",
                 "battery_level", "odometer_km", "last_service_date", "is_healthy",
                 "is_battery_ok", "is_service_age_ok", "is_odometer_ok", "maintenance_flag"]
SERVICEABLE_STATUS = ("ACTIVE", "AVAILABLE", "IN_SERVICE")
MIN_EBIKE_BATTERY = 25
MAX_SERVICE_AGE_DAYS = 90
MAX_ODOMETER_KM = 10000


def _is_false(c: Column) -> Column:
    return F.coalesce(~c, F.lit(False))


def kpi_fleet_health(dim_bikes: DataFrame, today: datetime) -> DataFrame:
    """Checks and a maintenance label per current bike, with fleet totals."""
    day = F.to_date(ntz(today))
    bikes = dim_bikes.where("is_current").select(
        "bike_id", "bike_type", "status", "battery_level", "odometer_km", "last_service_date",
        "is_ebike",
        F.upper("status").isin(*SERVICEABLE_STATUS).alias("_status_ok"),
        F.when(F.col("is_ebike"), F.col("battery_level") >= MIN_EBIKE_BATTERY)
         .otherwise(F.lit(True)).alias("is_battery_ok"),
        (F.datediff(day, F.col("last_service_date")) <= MAX_SERVICE_AGE_DAYS).alias("is_service_age_ok"),
        (F.col("odometer_km") < MAX_ODOMETER_KM).alias("is_odometer_ok"))
    healthy = (F.col("_status_ok") & F.col("is_battery_ok") & F.col("is_service_age_ok")
               & F.col("is_odometer_ok"))
    label = (F.when(_is_false(F.col("is_service_age_ok")), "SERVICE_OVERDUE")
             .when(_is_false(F.col("is_battery_ok")), "LOW_BATTERY")
             .when(_is_false(F.col("is_odometer_ok")), "HIGH_ODOMETER")
             .when(_is_false(F.col("_status_ok")), "INACTIVE")
             .otherwise("HEALTHY"))
    bikes = bikes.select("*", healthy.alias("is_healthy"), label.alias("maintenance_flag"))
    totals = bikes.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_bikes"),
        _count_if(F.col("is_healthy")).alias("healthy_bikes"),
        _count_if(F.col("is_ebike")).alias("total_ebikes"),
        F.count_if(F.coalesce(F.col("is_ebike"), F.lit(False))
                   & _is_false(F.col("is_battery_ok"))).cast("bigint").alias("low_battery_ebikes"),
        F.count_if(_is_false(F.col("is_service_age_ok"))).cast("bigint").alias("overdue_service_bikes"),
        F.count_if(_is_false(F.col("is_odometer_ok"))).cast("bigint").alias("high_odometer_bikes"),
        F.count_if(_is_false(F.col("_status_ok"))).cast("bigint").alias("inactive_bikes"))
    totals = totals.withColumn("fleet_maintenance_health_index",
                               percent(F.col("healthy_bikes"), F.col("total_bikes")))
    out = bikes.crossJoin(F.broadcast(totals)).select(*FLEET_COLUMNS)
    order = F.when(F.col("is_healthy") == F.lit(False), 0).when(F.col("is_healthy"), 1).otherwise(2)
    return out.orderBy(order, F.col("odometer_km").desc_nulls_first(), "bike_id")


# ---------------------------------------------------- revenue by channel

REVENUE_COLUMNS = ["channel", "total_rentals", "total_revenue", "arr_by_channel", "min_price",
                   "max_price", "avg_duration_min", "avg_distance_km", "unique_riders",
                   "high_risk_count", "revenue_share_pct", "plan_type", "plan_rentals",
                   "plan_avg_revenue", "plan_total_revenue"]


def kpi_revenue_by_channel(fact: DataFrame) -> DataFrame:
    """Revenue per upper-cased channel joined to its per-plan revenue.

    The share divides by the revenue summed over the output rows, so a
    channel counts once per plan row, as the view has always reported.
    """
    priced = (fact.where(F.col("price").isNotNull())
              .withColumn("_ch", F.upper("channel")).withColumn("_pl", F.upper("plan_type")))
    ch = priced.groupBy(F.col("_ch").alias("channel")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rentals"),
        F.sum("price").cast("decimal(20,2)").alias("total_revenue"),
        round_ratio(F.sum("price"), F.count("price"), 2, places=2).alias("arr_by_channel"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        round_ratio(F.sum("duration_min"), F.count("duration_min"), 2, places=2).alias(
            "avg_duration_min"),
        round_ratio(F.sum("distance_km"), F.count("distance_km"), 3, places=3,
                    out="decimal(10,3)").alias("avg_distance_km"),
        F.count_distinct("user_id").cast("bigint").alias("unique_riders"),
        _count_if(F.col("is_high_risk")).alias("high_risk_count"))
    pl = priced.groupBy(F.col("_ch").alias("_pch"), F.col("_pl").alias("plan_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("plan_rentals"),
        round_ratio(F.sum("price"), F.count("price"), 2, places=2).alias("plan_avg_revenue"),
        F.sum("price").cast("decimal(20,2)").alias("plan_total_revenue"))
    rows = ch.join(pl, ch["channel"] == pl["_pch"], "left").drop("_pch")
    every = Window.partitionBy()   # one row per channel and plan
    out = rows.withColumn("_all", F.sum("total_revenue").over(every)).withColumn(
        "revenue_share_pct",
        round_ratio(F.col("total_revenue") * 100, F.col("_all"), 2, places=2))
    return (out.select(*REVENUE_COLUMNS)
            .orderBy(F.col("arr_by_channel").desc_nulls_first(), F.col("channel").asc_nulls_first(),
                     F.col("plan_type").asc_nulls_first()))


# ------------------------------------------------------- rule catalog

# The six anomaly rules in scoring order: id, name, flag column, definition, use case.
RULES = [
    ("RULE_01", "Ultra-Short Trip", "flag_ultra_short_trip",
     "Reported duration under 60 seconds", "Accidental unlocks and abandoned rentals"),
    ("RULE_02", "GPS Mismatch", "flag_gps_mismatch",
     "Reported distance differs from the GPS distance by more than 20%", "Odometer or GPS tampering"),
    ("RULE_03", "E-bike Zero Battery", "flag_zero_battery_ebike",
     "E-bike rented while its latest battery level is 0", "Telemetry faults and unbillable trips"),
    ("RULE_04", "Unrealistic Speed", "flag_unrealistic_speed",
     "Average speed above 50 km/h", "Vehicle transport or data errors"),
    ("RULE_05", "Device Reuse Across Accounts", "flag_device_reuse",
     "Same device used by another rider within 24 hours", "Account sharing and promotion abuse"),
    ("RULE_06", "Outside Station Geofence", "flag_outside_geofence",
     "Start GPS farther than 0.005 degrees from every station", "Off-network starts and spoofed GPS"),
]


def anomaly_rule_catalog(fact: DataFrame) -> DataFrame:
    """Hit count and rate of each rule over the fact, in one scan."""
    spark = fact.sparkSession
    counts = fact.agg(F.count(F.lit(1)).cast("bigint").alias("total_rentals"),
                      *[_count_if(F.col(flag)).alias(rid) for rid, _, flag, _, _ in RULES])
    stacked = counts.select("total_rentals", F.explode(F.array(*[
        F.struct(F.lit(rid).alias("rule_id"), F.col(rid).alias("hit_count"))
        for rid, *_ in RULES])).alias("r")).select("r.*", "total_rentals")
    meta = spark.createDataFrame([(rid, name, d, u) for rid, name, _, d, u in RULES],
                                 "rule_id string, rule_name string, rule_definition string, use_case string")
    out = stacked.join(F.broadcast(meta), "rule_id")
    return out.select("rule_id", "rule_name", "rule_definition", "use_case", "hit_count",
                      "total_rentals",
                      percent(F.col("hit_count"), F.col("total_rentals")).alias("hit_rate_pct")
                      ).orderBy("rule_id")


# ------------------------------------------------------ approximations

def approx_unique_riders_by_channel(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct riders per upper-cased channel by HyperLogLog++ sketches:
    fixed memory per group however large the fact grows."""
    priced = fact.where(F.col("price").isNotNull())
    return priced.groupBy(F.upper("channel").alias("channel")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rentals"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_unique_riders"))


def approx_active_riders(fact: DataFrame, dim_riders: DataFrame, now: datetime,
                         days: int = 30, rsd: float = 0.01) -> DataFrame:
    """Per region: exact registered riders, sketched count of those active."""
    registered = dim_riders.where("is_current").select("user_id", "region")
    totals = registered.groupBy("region").agg(F.count(F.lit(1)).cast("bigint").alias("region_total"))
    window = recent_window(fact, now, days).select(F.col("user_id").alias("_uid"))
    seen = window.join(registered, window["_uid"] == registered["user_id"], "inner")
    active = seen.groupBy("region").agg(
        F.approx_count_distinct("_uid", rsd).cast("double").alias("approx_active_riders"))
    out = totals.join(active, totals["region"].eqNullSafe(active["region"]), "left").select(
        totals["region"], "region_total",
        F.coalesce(active["approx_active_riders"], F.lit(0.0)).alias("approx_active_riders"))
    return out


# ------------------------------------------------------------- previews

def preview(df: DataFrame, order: list[Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows of a report in a fixed order, for a quick look.

    Spark plans ``orderBy().limit()`` as a top-k: each task keeps its best
    ``n`` rows and only those are merged, never a full sort.
    """
    return df.orderBy(*order).limit(n)


# ----------------------------------------------------- counts and checks

def row_counts(tables: dict[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """One row per table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
               .select(F.lit(name).alias(name_column), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def curated_row_counts(dims: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    parts = [d.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                   _count_if(F.col("is_current")).alias("current_rows"))
              .select(F.lit(name).alias("table_name"), "total_rows", "current_rows")
             for name, d in dims.items()]
    parts.append(fact.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"))
                 .select(F.lit("fact_rentals").alias("table_name"), "total_rows",
                         F.col("total_rows").alias("current_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fk_orphan_checks(fact: DataFrame, dim_riders: DataFrame, dim_bikes: DataFrame,
                     dim_stations: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL id has no current dimension version."""
    checks = [("orphan_rentals_no_user", "user_id", dim_riders, "user_id"),
              ("orphan_rentals_no_bike", "bike_id", dim_bikes, "bike_id"),
              ("orphan_rentals_no_start_station", "start_station_id", dim_stations, "station_id")]
    parts = []
    for name, col, dim, key in checks:
        cur = dim.where("is_current").select(F.col(key).alias("_k"))
        orphans = fact.where(F.col(col).isNotNull()).join(cur, F.col(col) == cur["_k"], "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                     .select(F.lit(name).alias("check_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scd2_integrity(dim: DataFrame, key: str, table_name: str) -> DataFrame:
    """Offending natural keys per check: multiple_current, no_current,
    overlap (adjacent versions by valid_from) and bad_close."""
    w = Window.partitionBy(key).orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    v = dim.select(key, "valid_from", "valid_to", "is_current",
                   F.lead("valid_from").over(w).alias("_next_from"))
    overlap = F.col("_next_from").isNotNull() & (
        F.col("valid_to").isNull() | (F.col("_next_from") < F.col("valid_to")))
    bad_close = ((~F.col("is_current") & F.col("valid_to").isNull())
                 | (F.col("is_current") & F.col("valid_to").isNotNull()))
    per_key = v.groupBy(key).agg(
        F.count_if("is_current").alias("_cur"),
        F.max(overlap.cast("int")).alias("_ov"),
        F.max(F.coalesce(bad_close, F.lit(True)).cast("int")).alias("_bad"))
    totals = per_key.agg(
        F.count_if(F.col("_cur") > 1).cast("bigint").alias("multiple_current"),
        F.count_if(F.col("_cur") == 0).cast("bigint").alias("no_current"),
        F.count_if(F.col("_ov") == 1).cast("bigint").alias("overlap"),
        F.count_if(F.col("_bad") == 1).cast("bigint").alias("bad_close"))
    return totals.select(F.lit(table_name).alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).alias("violations"))
        for c in ("multiple_current", "no_current", "overlap", "bad_close")])).alias("c")
    ).select("table_name", "c.check_name", "c.violations")
