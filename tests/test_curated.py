"""Dimension history, the fact and the KPI figures on rows the tests build."""

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from spokewise.entities import STATIONS
from spokewise.operators import kpis
from spokewise.operators.curated import revenue_bucket
from spokewise.operators.scd2 import load_events, scd2_apply
from spokewise.operators.validate import type_stations
from spokewise.plans.star import STAR_TABLES, RawTables, build_star
from tests import rows as R

JAN, FEB, MAR = datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)


def station_loads(spark):
    first = [{"station_id": "S1", "capacity": "10", "station_name": "a", "neighborhood": "n1"},
             {"station_id": "S2", "capacity": "10", "station_name": "b"},
             {"station_id": "S3", "capacity": "10", "station_name": "c"},
             {"station_id": "S4", "capacity": "10", "latitude": "95"}]
    second = [{"station_id": "S1", "capacity": "12", "station_name": "a", "neighborhood": "n1"},
              {"station_id": "S2", "capacity": None, "station_name": "b"},
              {"station_id": "S3", "capacity": "10", "station_name": "c", "neighborhood": "moved"},
              {"station_id": "S5", "capacity": "7"}]
    third = [{"station_id": "S1", "capacity": "12", "station_name": "a", "neighborhood": "n1"}]
    src = "stations/incremental/s.csv"
    return (R.stations(spark, first, loaded_at=JAN)
            .unionByName(R.stations(spark, second, loaded_at=FEB, source=src))
            .unionByName(R.stations(spark, third, loaded_at=MAR, source=src)))


def test_scd2_replay_opens_only_real_changes(spark):
    dim = scd2_apply(load_events(station_loads(spark), STATIONS, type_stations), STATIONS)
    rows = {(r["station_id"], r["valid_from"]): r for r in dim.collect()}
    assert sorted(rows) == [("S1", JAN), ("S1", FEB), ("S2", JAN), ("S3", JAN), ("S5", FEB)]
    assert rows[("S1", JAN)]["valid_to"] == FEB and not rows[("S1", JAN)]["is_current"]
    assert rows[("S1", FEB)]["is_current"] and rows[("S1", FEB)]["capacity"] == 12
    assert rows[("S3", JAN)]["neighborhood"] is None        # untracked change ignored
    assert len({r["sk_station"] for r in rows.values()}) == 5
    again = scd2_apply(type_stations(station_loads(spark).where(F.col("_loaded_at") == MAR), MAR)
                       .withColumn("_event_at", F.lit(MAR).cast("timestamp_ntz")), STATIONS, state=dim)
    assert again.count() == 5 and again.exceptAll(dim).count() == 0
    integrity = {r["check_name"]: r["violations"] for r in
                 kpis.scd2_integrity(dim, "station_id", "dim_stations").collect()}
    assert set(integrity.values()) == {0}


def test_star_writes_only_what_is_read(spark, scratch):
    raw = RawTables(R.stations(spark, [{"station_id": "S1"}]), R.bikes(spark, [{"bike_id": "B1"}]),
                    R.riders(spark, [{"user_id": "U1"}]), R.rentals(spark, [{"rental_id": "R1", "user_id": "U1"}]))
    star = build_star(raw, MAR, f"{scratch}/star")
    assert star.dim_riders.count() == 1 and os.listdir(f"{scratch}/star") == ["dim_riders"]
    assert {name: df.count() for name, df in star.as_dict().items()} == dict.fromkeys(STAR_TABLES, 1)


def test_scd2_of_a_key_with_many_loads(spark):
    """Every other load changes the capacity; one in ten leaves it out, which is no change."""
    n = 1200
    loads = [{"station_id": "S1", "station_name": "a", "capacity": None if k % 10 == 9 else str(5 + k // 2),
              "_loaded_at": JAN + timedelta(minutes=5 * k)} for k in range(n)]
    dim = scd2_apply(load_events(R.stations(spark, loads), STATIONS, type_stations), STATIONS)
    rows = sorted(dim.collect(), key=lambda r: r["valid_from"])
    expected, current = [], None
    for r in loads:
        if r["capacity"] is not None and r["capacity"] != current:
            current = r["capacity"]
            expected.append((r["_loaded_at"], int(current)))
    assert [(r["valid_from"], r["capacity"]) for r in rows] == expected
    assert [r["valid_to"] for r in rows] == [t for t, _ in expected[1:]] + [None]
    assert [r["is_current"] for r in rows] == [False] * (len(rows) - 1) + [True]


def test_kpis_scan_the_fact_once_per_grouping(spark, scratch):
    fact = spark.createDataFrame(
        [("S1", "a", "p", Decimal("5"), "U1", True), ("S2", "b", None, Decimal("7"), None, False)],
        "start_station_id string, channel string, plan_type string, price decimal(10,2), user_id string, is_high_risk boolean"
    ).withColumns({"duration_min": F.lit(1).cast("decimal(10,2)"), "distance_km": F.lit(1).cast("decimal(10,3)"),
                   **{flag: F.lit(True) for _, flag in kpis.FLAG_COUNTS}})
    fact.write.parquet(f"{scratch}/fact")
    fact = spark.read.parquet(f"{scratch}/fact")
    stations = dim(spark, [("S1", "Z")], "station_id string, city_zone string")
    for report, scans in ((kpis.kpi_anomaly_by_zone(fact, stations), 1), (kpis.kpi_revenue_by_channel(fact), 2)):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parquet") == scans
    zones = {r["city_zone"]: r for r in kpis.kpi_anomaly_by_zone(fact, stations).collect()}
    assert (zones["Z"]["total_rentals"], zones["Z"]["high_risk_rentals"], zones[None]["zone_high_risk"]) == (2, 1, 0)


def test_revenue_buckets(spark):
    df = spark.createDataFrame([(Decimal("49.99"),), (Decimal("50"),), (Decimal("150"),),
                                (Decimal("500"),), (None,)], "price decimal(10,2)")
    assert [r[0] for r in df.select(revenue_bucket(F.col("price"))).collect()] == \
        ["LOW", "MEDIUM", "HIGH", "PREMIUM", "PREMIUM"]


def dim(spark, rows, schema):
    base = "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    return spark.createDataFrame([(*r, JAN, None, True) for r in rows], f"{schema}, {base}")


def test_station_availability_example(spark):
    stations = dim(spark, [("S1", "one", "Z", "N", 1), ("S2", "two", "Z", "N", 5)],
                   "station_id string, station_name string, city_zone string, "
                   "neighborhood string, capacity int")
    fact = spark.createDataFrame([("S1", Decimal("600.00")), ("S1", Decimal("600.00"))],
                                 "start_station_id string, duration_min decimal(10,2)")
    got = {r["station_id"]: r for r in kpis.kpi_station_availability(fact, stations).collect()}
    s1, s2 = got["S1"], got["S2"]
    assert s1["estimated_utilization_pct"] == Decimal("83.33")
    assert s1["station_availability_score"] == Decimal("16.67")
    assert s1["availability_status"] == "REBALANCE_NEEDED"
    assert (s2["total_rentals"], s2["estimated_utilization_pct"], s2["availability_status"]) == \
        (0, None, "HEALTHY")


def test_revenue_share_counts_a_channel_once_per_plan(spark):
    fact = spark.createDataFrame(
        [("a", "p1", Decimal("50"), "U1"), ("a", "p2", Decimal("50"), "U2"),
         ("b", "p1", Decimal("100"), "U1")],
        "channel string, plan_type string, price decimal(10,2), user_id string"
    ).withColumns({"duration_min": F.lit(None).cast("decimal(10,2)"),
                   "distance_km": F.lit(None).cast("decimal(10,3)"),
                   "is_high_risk": F.lit(False)})
    out = kpis.kpi_revenue_by_channel(fact).collect()
    assert len(out) == 3 and {r["revenue_share_pct"] for r in out} == {Decimal("33.33")}


def test_fleet_health_service_age(spark):
    bikes = dim(spark, [("B1", "CLASSIC", "ACTIVE", None, Decimal("10"), datetime(2024, 4, 4).date(), False),
                        ("B2", "CLASSIC", "ACTIVE", None, Decimal("10"), datetime(2024, 4, 3).date(), False),
                        ("B3", "CLASSIC", "ACTIVE", None, Decimal("10"), None, False)],
                "bike_id string, bike_type string, status string, battery_level decimal(5,2), "
                "odometer_km decimal(10,2), last_service_date date, is_ebike boolean")
    got = {r["bike_id"]: r for r in kpis.kpi_fleet_health(bikes, datetime(2024, 7, 3)).collect()}
    assert (got["B1"]["is_healthy"], got["B1"]["maintenance_flag"]) == (True, "HEALTHY")
    assert (got["B2"]["is_healthy"], got["B2"]["maintenance_flag"]) == (False, "SERVICE_OVERDUE")
    assert (got["B3"]["is_healthy"], got["B3"]["maintenance_flag"]) == (None, "HEALTHY")
    assert got["B1"]["healthy_bikes"] == 1 and got["B1"]["overdue_service_bikes"] == 1


def test_history_equals_replaying_loads_one_by_one(spark):
    """Random loads with and without missing values, applied in one go and in two."""
    rng = random.Random(8)
    loads = [{"station_id": f"S{s}", "station_name": "n", "status": "x", "city_zone": "z", "latitude": "1", "longitude": "1",
              "capacity": rng.choice(["5", "6", "7", None] if s % 2 else ["5", "6"]), "_loaded_at": datetime(2024, 1, 1) + timedelta(days=d)}
             for s in range(8) for d in range(25) if rng.random() < 0.8]
    expected, current = set(), {}
    for r in sorted(loads, key=lambda r: r["_loaded_at"]):
        if r["station_id"] not in current or (current[r["station_id"]] and r["capacity"] and current[r["station_id"]] != r["capacity"]):
            current[r["station_id"]] = r["capacity"]
            expected.add((r["station_id"], r["_loaded_at"], r["capacity"] and int(r["capacity"])))
    events = load_events(R.stations(spark, loads), STATIONS, type_stations)
    half = datetime(2024, 1, 13)
    first = scd2_apply(events.where(events["_event_at"] < half), STATIONS)
    for dim in (scd2_apply(events, STATIONS), scd2_apply(events.where(events["_event_at"] >= half), STATIONS, state=first)):
        rows = sorted(dim.collect(), key=lambda r: (r["station_id"], r["valid_from"]))
        assert {(r["station_id"], r["valid_from"], r["capacity"]) for r in rows} == expected and len(rows) == len(expected)
        for a, b in zip(rows, [*rows[1:], None], strict=True):
            follows = b is not None and b["station_id"] == a["station_id"]
            assert (a["valid_to"], a["is_current"]) == ((b["valid_from"], False) if follows else (None, True))
