"""Reports and jobs over the landing area: each takes (spark, folder)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from spokewise.functions.parsing import ntz
from spokewise.operators import kpis
from spokewise.operators.curated import anomaly_rentals, rentals_full
from spokewise.operators.reconcile import reconcile
from spokewise.plans.published import publish, published_objects
from spokewise.plans.queries import AS_OF, ANALYST_LOGIN, MANAGER_LOGIN
from spokewise.plans.star import read_raw, read_table, star_for
from spokewise.plans.stored_star import StoredStar
from spokewise.session import new_work_dir
from spokewise.sources import landing
from spokewise.sources.loader import RawStore, audit_loads, load_files, role_of


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    rows = landing.csv_rows(_landed(spark, folder))
    return rows.where(F.col("_source_file").startswith("rentals/"))


def ndjson_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return landing.ndjson_rows(_landed(spark, folder))


def ingest_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return landing.lineage(_landed(spark, folder), AS_OF)


def ingest_skip_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    return landing.rejected_lines(_landed(spark, folder))


def ingest_load_once(spark: SparkSession, folder: str) -> DataFrame:
    return landing.files_to_load(_landed(spark, folder), read_raw(spark, folder).as_dict())


def stage_listing(spark: SparkSession, folder: str) -> DataFrame:
    return landing.stage_listing(_landed(spark, folder))


def load_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the new landed files into the raw tables (appended under a fresh
    folder next to the given tables) and report per file."""
    root = new_work_dir(spark, "raw")
    store = RawStore(spark, folder, root)
    role = role_of(read_table(spark, folder, "role_map"), MANAGER_LOGIN)
    return load_files(store, _landed(spark, folder), AS_OF, MANAGER_LOGIN, role, f"{root}/_stage")


def load_raw_files_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """What two loads of the same landing area took and logged; the second finds nothing new."""
    root = new_work_dir(spark, "raw")
    store = RawStore(spark, folder, root)
    role = role_of(read_table(spark, folder, "role_map"), MANAGER_LOGIN)
    runs = []
    for run, now in enumerate((AS_OF, AS_OF + timedelta(hours=1)), start=1):
        report = load_files(store, _landed(spark, folder), now, MANAGER_LOGIN, role, f"{root}/_stage")
        totals = report.groupBy(F.col("entity").alias("target_table")).agg(
            F.count("*").alias("files_loaded"), F.sum("rows_loaded").alias("rows_loaded"),
            F.sum("rows_rejected").alias("rows_rejected"))
        logged = store.audit_log().where(F.col("executed_at") == ntz(now))
        runs.append(logged.join(totals, "target_table", "left").select(
            F.lit(run).alias("run_no"), "target_table",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files_loaded", "rows_loaded", "rows_rejected")],
            "operation", "rows_affected", "status", "executed_at"))
    return runs[0].unionByName(runs[1])


def reconcile_loads(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every row and rejected line of each file, after loading what has landed."""
    root = new_work_dir(spark, "raw")
    store = RawStore(spark, folder, root)
    role = role_of(read_table(spark, folder, "role_map"), MANAGER_LOGIN)
    report = load_files(store, _landed(spark, folder), AS_OF, MANAGER_LOGIN, role, f"{root}/_stage")
    return reconcile(store.tables(), report, AS_OF)


def refresh_star_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The rental fact after new landed files went all the way into a star built the day before."""
    root = new_work_dir(spark, "star")
    store = RawStore(spark, folder, f"{root}/raw")
    star = StoredStar(spark, store, f"{root}/star")
    star.refresh(AS_OF - timedelta(days=1))
    role = role_of(read_table(spark, folder, "role_map"), MANAGER_LOGIN)
    load_files(store, _landed(spark, folder), AS_OF, MANAGER_LOGIN, role, f"{root}/_stage")
    star.refresh(AS_OF)
    return star.fact()


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    store = RawStore(spark, folder, new_work_dir(spark, "raw"))
    role = role_of(read_table(spark, folder, "role_map"), ANALYST_LOGIN)
    return audit_loads(store, ANALYST_LOGIN, role, AS_OF)


def publish_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw, validated and curated tables and register them and the
    report views for SQL users; returns what was published with row counts."""
    raw = read_raw(spark, folder)
    star = star_for(spark, folder, AS_OF)
    published: list[tuple[str, str, DataFrame]] = []
    for name, df in raw.as_dict().items():
        published.append(("raw", f"raw_{name}", df))
    for name, df in star.as_dict().items():
        layer = "validated" if name.startswith("val_") else "curated"
        published.append((layer, name, df))
    wide = rentals_full(star.fact_rentals, star.dim_riders, star.dim_bikes, star.dim_stations)
    views = {
        "rentals_full": wide,
        "anomaly_rentals": anomaly_rentals(wide),
        "kpi_anomaly_by_zone": kpis.kpi_anomaly_by_zone(star.fact_rentals, star.dim_stations),
        "kpi_station_availability": kpis.kpi_station_availability(star.fact_rentals,
                                                                  star.dim_stations),
        "kpi_rider_engagement": kpis.kpi_rider_engagement(star.fact_rentals, star.dim_riders, AS_OF),
        "kpi_fleet_health": kpis.kpi_fleet_health(star.dim_bikes, AS_OF),
        "kpi_revenue_by_channel": kpis.kpi_revenue_by_channel(star.fact_rentals),
        "anomaly_rule_catalog": kpis.anomaly_rule_catalog(star.fact_rentals),
    }
    for name, df in views.items():
        published.append(("view", name, df))
    parts = []
    for layer, name, df in published:
        df.createOrReplaceTempView(name)
        parts.append(spark.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit(layer).alias("layer"), F.lit(name).alias("object_name"),
                             "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reopen_published_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish everything for later sessions, and count it in a new one."""
    path = new_work_dir(spark, "published")
    publish(read_raw(spark, folder), star_for(spark, folder, AS_OF), "bikeshare", path, AS_OF)
    later = spark.newSession()
    rows = published_objects(later, "bikeshare").collect()  # a row per table and view
    return spark.createDataFrame(rows, "layer string, object_name string, object_type string, row_count long")
