"""Publishing all layers as catalog tables and views that later sessions can read."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokewise.operators import kpis
from spokewise.operators.curated import WIDE_COLUMNS
from spokewise.plans.star import RawTables, Star

VALIDATED = ("val_stations", "val_bikes", "val_riders", "val_rentals")
CURATED = ("dim_stations", "dim_bikes", "dim_riders", "fact_rentals")

# Columns of the wide view that the dimensions supply, by what they are called there.
RENAMED = {
    "customer_name": "u.customer_name", "email": "u.email", "phone": "u.phone", "region": "u.region", "user_city": "u.city",
    "kyc_status": "u.kyc_status", "is_student": "u.is_student", "corporate_id": "u.corporate_id",
    "bike_type": "b.bike_type", "battery_level": "b.battery_level", "is_ebike": "b.is_ebike", "odometer_km": "b.odometer_km",
    "firmware_version": "b.firmware_version", "start_station_name": "s.station_name", "start_city_zone": "s.city_zone",
    "start_neighborhood": "s.neighborhood", "start_lat": "s.latitude", "start_lon": "s.longitude",
    "end_station_name": "e.station_name", "end_city_zone": "e.city_zone"}


def view_definitions(database: str) -> dict[str, str]:
    """SQL of the rental views; they follow the tables they read."""
    columns = ", ".join(f"{RENAMED.get(c, f'f.{c}')} AS {c}" for c in WIDE_COLUMNS)
    joins = " ".join(f"LEFT JOIN {database}.{dim} {a} ON {a}.is_current AND {a}.{key} = f.{own}" for dim, a, key, own in (
        ("dim_riders", "u", "user_id", "user_id"), ("dim_bikes", "b", "bike_id", "bike_id"),
        ("dim_stations", "s", "station_id", "start_station_id"), ("dim_stations", "e", "station_id", "end_station_id")))
    return {"rentals_full": f"SELECT {columns} FROM {database}.fact_rentals f {joins}",
            "anomaly_rentals": f"SELECT * FROM {database}.rentals_full WHERE is_high_risk"}


def report_results(spark: SparkSession, database: str, now: datetime) -> dict[str, DataFrame]:
    """The KPI reports over the published tables."""
    stations, bikes, riders, fact = (spark.table(f"{database}.{n}") for n in CURATED)
    return {
        "kpi_anomaly_by_zone": kpis.kpi_anomaly_by_zone(fact, stations),
        "kpi_station_availability": kpis.kpi_station_availability(fact, stations),
        "kpi_rider_engagement": kpis.kpi_rider_engagement(fact, riders, now),
        "kpi_fleet_health": kpis.kpi_fleet_health(bikes, now),
        "kpi_revenue_by_channel": kpis.kpi_revenue_by_channel(fact),
        "anomaly_rule_catalog": kpis.anomaly_rule_catalog(fact)}


def publish(raw: RawTables, star: Star, database: str, path: str, now: datetime) -> None:
    """Create or replace the tables and views of ``database``, with their files below ``path``.

    ``path`` has to be new for each call, so that readers of the tables published
    before aren't disturbed.  The KPI views read results stored beside them, which
    are those of the last publication.
    """
    spark = star.fact_rentals.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{path}'")

    def save(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").option("compression", "zstd").option("path", f"{path}/{name}").saveAsTable(f"{database}.{name}")

    for name, df in [*raw.as_dict().items(), *star.as_dict().items()]:
        save(name, df)
    views = view_definitions(database)
    for name, df in report_results(spark, database, now).items():
        save(f"{name}_result", df)
        views[name] = f"SELECT * FROM {database}.{name}_result"
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def published_objects(spark: SparkSession, database: str) -> DataFrame:
    """Layer, kind and row count of every published object, as this session reads it."""
    layers = {**dict.fromkeys(("stations", "bikes", "riders", "rentals"), "raw"), **dict.fromkeys(VALIDATED, "validated"),
              **dict.fromkeys((*CURATED, *view_definitions(database)), "curated")}
    found = [(t.name, "VIEW" if t.tableType == "VIEW" else "TABLE") for t in spark.catalog.listTables(database) if not t.isTemporary]
    parts = [spark.table(f"{database}.{name}").agg(F.count("*").alias("row_count")).select(
        F.lit(layers.get(name, "analytics")).alias("layer"), F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), "row_count")
        for name, kind in found if not name.endswith("_result")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
