"""Named reports over a folder of raw tables: each takes (spark, folder).

The folder holds the raw ``stations``, ``bikes``, ``riders``, ``rentals``
tables (plus ``role_map`` and ``landed_lines``) as ``<name>.parquet``.
Reports are computed as of ``AS_OF``, the day after the last landing in
the shipped data; the operators underneath take the clock as an argument.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spokewise.entities import RENTALS, STATIONS
from spokewise.operators import governance as gov
from spokewise.operators import history, kpis, occupancy, quality
from spokewise.operators.anomaly import (bike_lookup, score_rentals, with_device_reuse,
                                         with_match_flags, with_outside_geofence, gps_mismatch,
                                         short_trip, unrealistic_speed, zero_battery_ebike)
from spokewise.operators.curated import (anomaly_rentals as high_risk_view, attach_keys,
                                         rentals_full as wide_view)
from spokewise.operators.dedupe import drop_blank_keys as keep_present_keys, latest_rows
from spokewise.operators.double_booking import double_booked
from spokewise.operators.profile import profile
from spokewise.operators.rebalancing import plan_moves, standing_bikes
from spokewise.operators.restatement import monthly_restatement
from spokewise.operators.rings import device_rings
from spokewise.operators.scd2 import change_detect, load_events, scd2_apply
from spokewise.operators.validate import (rental_validity, rider_error_list as rider_errors, standardize_riders
                                          as standardize, type_rentals, type_stations,
                                          validate_stations as validated_stations)
from spokewise.functions.geo import with_gps_distance
from spokewise.functions.parsing import ntz
from spokewise.plans.star import (Star, read_raw, read_table, rerun_star, star_for,
                                  write_table)
from spokewise.session import new_work_dir

AS_OF = datetime(2024, 7, 3)
# Logins whose views the per-role reports show, one per kind of rule.
MANAGER_LOGIN, ANALYST_LOGIN, OPS_LOGIN, OTHER_LOGIN = (
    "MGR_FLEET_A", "ANL_INSIGHT_1", "OPS_HARBOR", "AUD_EXTERNAL")
# Load boundary for the change reports: state before the June loads.
JUNE = datetime(2024, 6, 1)


def _star(spark: SparkSession, folder: str) -> Star:
    return star_for(spark, folder, AS_OF)


def _rentals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rentals")


def _workset(spark: SparkSession, folder: str) -> DataFrame:
    """Latest typed row per rental key, invalid rentals included."""
    return type_rentals(latest_rows(_rentals(spark, folder), RENTALS.key))


# ------------------------------------------------------------ anomaly rules

def flag_ultra_short_trip(spark: SparkSession, folder: str) -> DataFrame:
    w = _workset(spark, folder)
    return w.select("rental_id", short_trip(F.col("duration_sec")).alias("flag_ultra_short_trip"))


def flag_gps_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    w = with_gps_distance(_workset(spark, folder), "start_gps", "end_gps", "_gps_km")
    return w.select("rental_id", gps_mismatch(F.col("_gps_km"), F.col("_distance_signed"))
                    .alias("flag_gps_mismatch"))


def flag_zero_battery_ebike(spark: SparkSession, folder: str) -> DataFrame:
    w = bike_lookup(_workset(spark, folder), read_table(spark, folder, "bikes"), prefix="_b_")
    return w.select("rental_id", zero_battery_ebike(F.col("_b_bike_type"), F.col("_b_battery_level"))
                    .alias("flag_zero_battery_ebike"))


def flag_unrealistic_speed(spark: SparkSession, folder: str) -> DataFrame:
    w = _workset(spark, folder)
    return w.select("rental_id", unrealistic_speed(F.col("_distance_signed"), F.col("duration_sec"))
                    .alias("flag_unrealistic_speed"))


def flag_device_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return with_device_reuse(_workset(spark, folder)).select("rental_id", "flag_device_reuse")


def flag_outside_geofence(spark: SparkSession, folder: str) -> DataFrame:
    w = with_outside_geofence(_workset(spark, folder), read_table(spark, folder, "stations"))
    return w.select("rental_id", "flag_outside_geofence")


def anomaly_score(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw(spark, folder)
    work = _workset(spark, folder).checkpoint(eager=True)   # read by the device rule twice
    scored = score_rentals(work, raw.bikes, raw.stations)
    return scored.select("rental_id", "anomaly_score", "is_high_risk")


def _with_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return _rentals(spark, folder).unionByName(read_table(spark, folder, "rental_corrections"))


def find_device_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Riders linked through shared devices, grouped, with what each group rented."""
    raw = read_raw(spark, folder)
    work = type_rentals(latest_rows(_with_corrections(spark, folder), RENTALS.key)).checkpoint(eager=True)
    scored = score_rentals(work, raw.bikes, raw.stations).select("user_id", "device_info", "start_time", "is_high_risk")
    return device_rings(scored.checkpoint(eager=True))


def find_double_booked_bikes(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of valid rentals that had one bike out at the same time."""
    valid = rental_validity(_workset(spark, folder), AS_OF).where("is_valid_record")
    return double_booked(valid.select("rental_id", "bike_id", "user_id", "start_time", "end_time").checkpoint(eager=True))


def plan_bike_moves(spark: SparkSession, folder: str) -> DataFrame:
    """How many bikes to take from which station to which other, after the last trips."""
    star = _star(spark, folder)
    current = star.dim_stations.where("is_current").select("station_id", "latitude", "longitude", "capacity")
    bikes = standing_bikes(star.val_rentals.where("is_valid_record"))
    return plan_moves(current.join(bikes, "station_id", "left").withColumn("bikes", F.coalesce("bikes", F.lit(0))))


def restate_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per channel as first reported and now, late and corrected rentals apart."""
    return monthly_restatement(_with_corrections(spark, folder))


def trip_gps_distance(spark: SparkSession, folder: str) -> DataFrame:
    w = with_gps_distance(_workset(spark, folder).select("rental_id", "start_gps", "end_gps"),
                          "start_gps", "end_gps")
    return w.select("rental_id", "gps_distance_km")


def latest_bike_lookup(spark: SparkSession, folder: str) -> DataFrame:
    w = _workset(spark, folder).select("rental_id", "bike_id")
    return bike_lookup(w, read_table(spark, folder, "bikes")).select(
        "rental_id", "bike_id", "bike_type", "battery_level", "status")


def fk_match_flags(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw(spark, folder)
    w = _workset(spark, folder).select("rental_id", "bike_id", "start_station_id")
    return with_match_flags(w, raw.bikes, raw.stations).select(
        "rental_id", "has_matching_bike", "has_matching_station")


# ---------------------------------------------------------- quality checks

def check_emails(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_emails(read_table(spark, folder, "riders"))


def check_phones(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_phones(read_table(spark, folder, "riders"))


def check_gps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_gps(latest_rows(_rentals(spark, folder), RENTALS.key))


def check_battery(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_battery(read_table(spark, folder, "bikes"))


def check_short_trips(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_short_trips(_star(spark, folder).val_rentals)


# ------------------------------------------------------ raw-layer helpers

def drop_blank_keys(spark: SparkSession, folder: str) -> DataFrame:
    return keep_present_keys(_rentals(spark, folder), RENTALS.key)


def dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_rows(_rentals(spark, folder), RENTALS.key)


def safe_cast_rentals(spark: SparkSession, folder: str) -> DataFrame:
    from spokewise.functions.parsing import parse_timestamp, plain_decimal, plain_integer
    return _rentals(spark, folder).select(
        F.trim("rental_id").alias("rental_id"),
        parse_timestamp("start_time").alias("start_time"),
        parse_timestamp("end_time").alias("end_time"),
        plain_integer("duration_sec").alias("duration_sec"),
        plain_decimal("distance_km", 10, 3).alias("distance_km"),
        plain_decimal("price", 10, 2).alias("price"),
        "_source_file", "_row_number", "_loaded_at")


def standardize_riders(spark: SparkSession, folder: str) -> DataFrame:
    return standardize(read_table(spark, folder, "riders")).select(
        "user_id", "customer_name", "gender", "email", "city", "state", "kyc_status",
        "corporate_id", "is_student", "_source_file", "_row_number")


def rider_error_list(spark: SparkSession, folder: str) -> DataFrame:
    return rider_errors(read_table(spark, folder, "riders"))


# ------------------------------------------------------------- validated

def validate_stations(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).val_stations


def validate_bikes(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).val_bikes


def validate_riders(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).val_riders


def validate_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).val_rentals


# --------------------------------------------------------------- curated

def build_dim_stations(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_stations


def build_dim_bikes(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_bikes


def build_dim_riders(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_riders


def build_fact_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_rentals


def trip_derived_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_rentals.select(
        "rental_id", "duration_min", "speed_kmh", "day_of_week", "hour_of_day", "week_of_year")


def revenue_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_rentals.select("rental_id", "price", "revenue_bucket")


def surrogate_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    valid = s.val_rentals.where("is_valid_record").select(
        "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id")
    keyed = attach_keys(valid, s.dim_riders, s.dim_bikes, s.dim_stations, with_from=True)
    return keyed.select(
        "rental_id", "sk_user", F.col("_sk_user_from").alias("user_valid_from"),
        "sk_bike_start", F.col("_sk_bike_start_from").alias("bike_valid_from"),
        "sk_start_station", F.col("_sk_start_station_from").alias("start_station_valid_from"),
        "sk_end_station", F.col("_sk_end_station_from").alias("end_station_valid_from"))


def scd2_change_detect(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "stations")
    earlier = raw.where(F.col("_loaded_at") < ntz(JUNE))
    state = scd2_apply(load_events(earlier, STATIONS, type_stations), STATIONS)
    return change_detect(state, validated_stations(raw, AS_OF), STATIONS)


def rentals_full(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return wide_view(s.fact_rentals, s.dim_riders, s.dim_bikes, s.dim_stations)


def rentals_at_trip_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every rental with what was known of its rider, bike and station when it began."""
    star = _star(spark, folder)
    return history.rentals_at_trip_time(star.fact_rentals, star.dim_riders, star.dim_bikes, star.dim_stations)


def anomaly_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return high_risk_view(rentals_full(spark, folder))


# ------------------------------------------------------------------ KPIs

def kpi_anomaly_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.kpi_anomaly_by_zone(s.fact_rentals, s.dim_stations)


def kpi_station_availability(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.kpi_station_availability(s.fact_rentals, s.dim_stations)


def kpi_station_availability_by_day(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return kpis.station_availability_by_day(star.fact_rentals, star.dim_stations)


def station_service_level(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the first half of 2024 in which each station had a bike and a free dock."""
    star = _star(spark, folder)
    return occupancy.station_service_level(star.fact_rentals, star.dim_stations, datetime(2024, 1, 1), datetime(2024, 7, 1))


def kpi_rider_engagement(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.kpi_rider_engagement(s.fact_rentals, s.dim_riders, AS_OF)


def kpi_fleet_health(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_fleet_health(_star(spark, folder).dim_bikes, AS_OF)


def kpi_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_revenue_by_channel(_star(spark, folder).fact_rentals)


def anomaly_rule_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.anomaly_rule_catalog(_star(spark, folder).fact_rentals)


def approx_unique_riders_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.approx_unique_riders_by_channel(_star(spark, folder).fact_rentals)


def approx_active_riders_30d(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.approx_active_riders(s.fact_rentals, s.dim_riders, AS_OF)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, unreadable, invalid and distinct values of every raw column."""
    return profile(read_raw(spark, folder).as_dict(), AS_OF)


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.row_counts(read_raw(spark, folder).as_dict())


def curated_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.curated_row_counts({"dim_stations": s.dim_stations, "dim_bikes": s.dim_bikes,
                                    "dim_riders": s.dim_riders}, s.fact_rentals)


def preview_curated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The first three rows of each dimension and of the fact in key order."""
    s = _star(spark, folder)
    parts = []
    for name, df, key in (("dim_stations", s.dim_stations, "station_id"), ("dim_bikes", s.dim_bikes, "bike_id"),
                          ("dim_riders", s.dim_riders, "user_id"), ("fact_rentals", s.fact_rentals, "rental_id")):
        since = F.col("valid_from") if "valid_from" in df.columns else F.lit(None)
        first = kpis.preview(df.select(F.col(key).alias("natural_key"), since.cast("timestamp_ntz").alias("valid_from"),
                                       F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_text")),
                             [F.col("natural_key"), F.col("valid_from")], 3)
        position = F.row_number().over(Window.orderBy("natural_key", "valid_from"))   # three rows
        parts.append(first.select(F.lit(name).alias("table_name"), position.alias("position"), "natural_key", "valid_from", "row_text"))
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def fk_orphan_checks(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.fk_orphan_checks(s.fact_rentals, s.dim_riders, s.dim_bikes, s.dim_stations)


def scd2_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    parts = [kpis.scd2_integrity(s.dim_stations, "station_id", "dim_stations"),
             kpis.scd2_integrity(s.dim_bikes, "bike_id", "dim_bikes"),
             kpis.scd2_integrity(s.dim_riders, "user_id", "dim_riders")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Natural keys of each table the flow writes.
TABLE_KEYS = {"val_stations": ["station_id"], "val_bikes": ["bike_id"], "val_riders": ["user_id"],
              "val_rentals": ["rental_id"], "dim_stations": ["station_id", "valid_from"],
              "dim_bikes": ["bike_id", "valid_from"], "dim_riders": ["user_id", "valid_from"],
              "fact_rentals": ["rental_id"]}


# ------------------------------------------------------------ governance

def _role_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "role_map")


def _role_of(spark: SparkSession, folder: str, login: str) -> str | None:
    return gov.resolve_viewer(_role_map(spark, folder), login).role


def mask_email(spark: SparkSession, folder: str) -> DataFrame:
    d = _star(spark, folder).dim_riders
    roles = {login: _role_of(spark, folder, login)
             for login in (MANAGER_LOGIN, ANALYST_LOGIN, OPS_LOGIN, OTHER_LOGIN)}
    e = F.col("email")
    return d.select("user_id", "valid_from",
                    gov.mask_email(e, roles[MANAGER_LOGIN]).alias("email_manager"),
                    gov.mask_email(e, roles[ANALYST_LOGIN]).alias("email_analyst"),
                    gov.mask_email(e, roles[OPS_LOGIN]).alias("email_ops"),
                    gov.mask_email(e, roles[OTHER_LOGIN]).alias("email_other"))


def mask_phone(spark: SparkSession, folder: str) -> DataFrame:
    d = _star(spark, folder).dim_riders
    roles = {login: _role_of(spark, folder, login)
             for login in (MANAGER_LOGIN, ANALYST_LOGIN, OPS_LOGIN, OTHER_LOGIN)}
    p = F.col("phone")
    return d.select("user_id", "valid_from",
                    gov.mask_phone(p, roles[MANAGER_LOGIN]).alias("phone_manager"),
                    gov.mask_phone(p, roles[ANALYST_LOGIN]).alias("phone_analyst"),
                    gov.mask_phone(p, roles[OPS_LOGIN]).alias("phone_ops"),
                    gov.mask_phone(p, roles[OTHER_LOGIN]).alias("phone_other"))


def mask_gps(spark: SparkSession, folder: str) -> DataFrame:
    f = _star(spark, folder).fact_rentals
    roles = {login: _role_of(spark, folder, login)
             for login in (MANAGER_LOGIN, ANALYST_LOGIN, OPS_LOGIN)}
    cols = []
    for c in ("start_gps", "end_gps"):
        cols += [gov.mask_gps(F.col(c), roles[MANAGER_LOGIN]).alias(f"{c}_manager"),
                 gov.mask_gps(F.col(c), roles[ANALYST_LOGIN]).alias(f"{c}_analyst"),
                 gov.mask_gps(F.col(c), roles[OPS_LOGIN]).alias(f"{c}_ops")]
    return f.select("rental_id", *cols)


def mask_station_coords(spark: SparkSession, folder: str) -> DataFrame:
    d = _star(spark, folder).dim_stations
    analyst = _role_of(spark, folder, ANALYST_LOGIN)
    ops = _role_of(spark, folder, OPS_LOGIN)
    return d.select("station_id", "valid_from",
                    gov.mask_coordinate(F.col("latitude"), analyst).alias("latitude_analyst"),
                    gov.mask_coordinate(F.col("longitude"), analyst).alias("longitude_analyst"),
                    gov.mask_coordinate(F.col("latitude"), ops).alias("latitude_ops"),
                    gov.mask_coordinate(F.col("longitude"), ops).alias("longitude_ops"))


def row_policy_rentals(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return gov.row_policy_rentals(s.fact_rentals, s.dim_stations, _role_map(spark, folder))


def row_policy_stations(spark: SparkSession, folder: str) -> DataFrame:
    return gov.row_policy_stations(_star(spark, folder).dim_stations, _role_map(spark, folder))


def row_policy_riders(spark: SparkSession, folder: str) -> DataFrame:
    return gov.row_policy_riders(_star(spark, folder).dim_riders, _role_map(spark, folder))


def _governed(spark: SparkSession, folder: str, login: str) -> gov.GovernedStar:
    s = _star(spark, folder)
    viewer = gov.resolve_viewer(_role_map(spark, folder), login)
    return gov.governed(s.fact_rentals, s.dim_riders, s.dim_bikes, s.dim_stations, viewer)


GOVERNED_WIDE_COLUMNS = ["rental_id", "user_id", "customer_name", "email", "phone", "region",
                         "end_station_name", "end_city_zone", "start_city_zone", "start_lat",
                         "start_lon", "start_gps", "end_gps", "bike_type", "price",
                         "anomaly_score", "is_high_risk"]


def governed_rentals_full(spark: SparkSession, folder: str) -> DataFrame:
    g = _governed(spark, folder, OPS_LOGIN)
    return wide_view(g.fact, g.dim_riders, g.dim_bikes, g.dim_stations).select(
        *GOVERNED_WIDE_COLUMNS)


def governed_kpi_anomaly_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    g = _governed(spark, folder, OPS_LOGIN)
    return kpis.kpi_anomaly_by_zone(g.fact, g.dim_stations)


def governed_kpi_station_availability(spark: SparkSession, folder: str) -> DataFrame:
    g = _governed(spark, folder, OPS_LOGIN)
    return kpis.kpi_station_availability(g.fact, g.dim_stations)


def governed_kpi_rider_engagement(spark: SparkSession, folder: str) -> DataFrame:
    g = _governed(spark, folder, OPS_LOGIN)
    return kpis.kpi_rider_engagement(g.fact, g.dim_riders, AS_OF)


def _all_kpis(g: gov.GovernedStar) -> dict[str, DataFrame]:
    return {
        "kpi_anomaly_by_zone": kpis.kpi_anomaly_by_zone(g.fact, g.dim_stations),
        "kpi_station_availability": kpis.kpi_station_availability(g.fact, g.dim_stations),
        "kpi_rider_engagement": kpis.kpi_rider_engagement(g.fact, g.dim_riders, AS_OF),
        "kpi_fleet_health": kpis.kpi_fleet_health(g.dim_bikes, AS_OF),
        "kpi_revenue_by_channel": kpis.kpi_revenue_by_channel(g.fact),
        "anomaly_rule_catalog": kpis.anomaly_rule_catalog(g.fact),
    }


def role_kpi_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Each KPI computed as a manager and as an analyst, compared as multisets."""
    manager = _all_kpis(_governed(spark, folder, MANAGER_LOGIN))
    analyst = _all_kpis(_governed(spark, folder, ANALYST_LOGIN))
    parts = []
    for name in manager:
        m, a = manager[name], analyst[name]
        diff = m.exceptAll(a).unionAll(a.exceptAll(m))
        counts = (m.agg(F.count(F.lit(1)).cast("bigint").alias("manager_rows"))
                  .crossJoin(a.agg(F.count(F.lit(1)).cast("bigint").alias("analyst_rows")))
                  .crossJoin(diff.agg(F.count(F.lit(1)).alias("_diff"))))
        parts.append(counts.select(
            F.lit(name).alias("kpi_name"), "manager_rows", "analyst_rows",
            ((F.col("_diff") == 0) & (F.col("manager_rows") == F.col("analyst_rows")))
            .alias("same_result")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
