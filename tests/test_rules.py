"""Anomaly rules: edge cases, and the two join rewrites against brute force."""

import random
import re
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings, strategies as st

from spokewise.entities import RENTALS
from spokewise.operators.anomaly import site_cells, with_device_reuse, with_outside_geofence
from spokewise.operators.dedupe import latest_rows
from spokewise.operators.validate import type_rentals, validate_rentals
from tests import rows as R

NOW = datetime(2024, 7, 3)


def flags(spark, rentals, bikes=None, stations=None):
    bikes = bikes or R.bikes(spark, [{"bike_id": "B1", "bike_type": "EBIKE", "battery_level": "0"}])
    stations = stations or R.stations(spark, [{"station_id": "S1", "latitude": "10.000000",
                                               "longitude": "20.000000"}])
    out = validate_rentals(R.rentals(spark, rentals), bikes, stations, NOW)
    return {r["rental_id"]: r for r in out.collect()}


def test_short_trip_duration_edges(spark):
    got = flags(spark, [{"rental_id": f"R{i}", "duration_sec": d}
                        for i, d in enumerate(["59", "60", "59.5", None, "0", "-5", "abc"])])
    assert [got[f"R{i}"]["flag_ultra_short_trip"] for i in range(7)] == \
        [True, False, False, False, True, True, False]


def test_speed_and_gps_edges(spark):
    base = {"start_gps": "0,0", "end_gps": "0,1"}
    got = flags(spark, [
        {"rental_id": "A", "distance_km": "50", "duration_sec": "3600"},
        {"rental_id": "B", "distance_km": "50.001", "duration_sec": "3600"},
        {"rental_id": "C", "distance_km": "50", "duration_sec": "0"},
        {"rental_id": "D", "distance_km": "0", **base},
        {"rental_id": "E", "distance_km": "-1", **base},
        {"rental_id": "F", "distance_km": "111.195", **base},
    ])
    assert [got[k]["flag_unrealistic_speed"] for k in "ABC"] == [False, True, False]
    assert [got[k]["flag_gps_mismatch"] for k in "DEF"] == [False, True, False]
    assert got["E"]["distance_km"] == 1 and got["E"]["is_valid_distance"] is False


def test_zero_battery_uses_latest_bike_row(spark):
    bikes = R.bikes(spark, [
        {"bike_id": "B1", "bike_type": "ebike", "battery_level": "50", "_row_number": 1},
        {"bike_id": "B1", "bike_type": "ebike", "battery_level": "0", "_row_number": 2},
        {"bike_id": "B2", "bike_type": "E-BIKE", "battery_level": "0"},
        {"bike_id": "B3", "bike_type": "EBIKE", "battery_level": "85%"}])
    got = flags(spark, [{"rental_id": "R1", "bike_id": "B1"}, {"rental_id": "R2", "bike_id": "B2"},
                        {"rental_id": "R3", "bike_id": "B3"}, {"rental_id": "R4", "bike_id": "B9"}],
                bikes=bikes)
    assert [got[f"R{i}"]["flag_zero_battery_ebike"] for i in range(1, 5)] == [True, False, False, False]
    assert got["R4"]["has_matching_bike"] is False and got["R1"]["has_matching_bike"] is True


def test_geofence_edges(spark):
    got = flags(spark, [
        {"rental_id": "in", "start_gps": "10.004999,20.000000"},
        {"rental_id": "edge", "start_gps": "10.005000,20.000000"},
        {"rental_id": "junk", "start_gps": "junk"},
        {"rental_id": "null", "start_gps": None},
        {"rental_id": "nan", "start_gps": "NaN,NaN"}])
    assert {k: v["flag_outside_geofence"] for k, v in got.items()} == \
        {"in": False, "edge": True, "junk": True, "null": False, "nan": True}


def test_device_reuse_clock_hours(spark):
    t0 = datetime(2024, 3, 1)
    fmt = "%Y-%m-%d %H:%M:%S"
    got = flags(spark, [
        {"rental_id": "a1", "device_info": "K", "user_id": "U1", "start_time": t0.strftime(fmt)},
        {"rental_id": "a2", "device_info": "K", "user_id": "U2",
         "start_time": (t0 + timedelta(days=1, minutes=59)).strftime(fmt)},
        {"rental_id": "b1", "device_info": "L", "user_id": "U1",
         "start_time": (t0 + timedelta(minutes=59)).strftime(fmt)},
        {"rental_id": "b2", "device_info": "L", "user_id": "U2",
         "start_time": (t0 + timedelta(days=1, hours=1, minutes=1)).strftime(fmt)},
        {"rental_id": "c1", "device_info": "M", "user_id": None, "start_time": t0.strftime(fmt)},
        {"rental_id": "c2", "device_info": "M", "user_id": "U3", "start_time": t0.strftime(fmt)}])
    assert {k: v["flag_device_reuse"] for k, v in got.items()} == \
        {"a1": True, "a2": True, "b1": False, "b2": False, "c1": False, "c2": False}


def brute_device(rows):
    def hour(ts):
        return None if ts is None else int((ts - datetime(1970, 1, 1)).total_seconds() // 3600)
    out = {}
    for rid, dev, usr, ts in rows:
        hit = False
        if dev and usr is not None and ts is not None:
            for _, d2, u2, t2 in rows:
                if d2 == dev and u2 is not None and u2 != usr and t2 is not None \
                        and abs(hour(ts) - hour(t2)) <= 24:
                    hit = True
        out[rid] = hit
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["K", "L", "", None]), st.sampled_from(["U1", "U2", "U3", None]),
                          st.integers(0, 24 * 6)), min_size=1, max_size=40))
def test_device_reuse_matches_brute_force(spark, events):
    base = datetime(2024, 3, 1)
    rows = [(f"R{i}", d, u, base + timedelta(minutes=20 * m)) for i, (d, u, m) in enumerate(events)]
    df = spark.createDataFrame(rows, "rental_id string, device_info string, user_id string, "
                                     "start_time timestamp_ntz")
    got = {r[0]: r[1] for r in with_device_reuse(df).select("rental_id", "flag_device_reuse").collect()}
    assert got == brute_device(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10_000))
def test_geofence_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    sites = [(round(rnd.uniform(0, 0.05), 6), round(rnd.uniform(0, 0.05), 6)) for _ in range(6)]
    points = [(f"P{i}", f"{rnd.uniform(-0.01, 0.06):.6f},{rnd.uniform(-0.01, 0.06):.6f}")
              for i in range(60)] + [("Q", f"{sites[0][0] + 0.005:.6f},{sites[0][1]:.6f}")]
    stations = R.stations(spark, [{"station_id": f"S{i}", "latitude": f"{a:.6f}", "longitude": f"{b:.6f}"}
                                  for i, (a, b) in enumerate(sites)])
    df = spark.createDataFrame(points, "rental_id string, start_gps string")
    got = {r[0]: r[1] for r in with_outside_geofence(df, stations)
           .select("rental_id", "flag_outside_geofence").collect()}
    from decimal import Decimal
    want = {}
    for rid, g in points:
        lat, lon = (Decimal(x) for x in g.split(","))
        want[rid] = not any(abs(lat - Decimal(f"{a:.6f}")) < Decimal("0.005")
                            and abs(lon - Decimal(f"{b:.6f}")) < Decimal("0.005") for a, b in sites)
    assert got == want


def test_geofence_among_many_stations(spark):
    """A cell needs few sites to decide, however many stations stand around it."""
    rnd = random.Random(5)
    sites = {(rnd.randrange(-12_000, 12_000), rnd.randrange(-12_000, 12_000)) for _ in range(3000)}
    sites = [(a, b) for a, b in sites if max(abs(a), abs(b)) > 5_500]  # an empty square in the middle
    points = [(rnd.randrange(-19_000, 19_000), rnd.randrange(-19_000, 19_000)) for _ in range(600)]
    stations = R.stations(spark, [{"station_id": f"S{i}", "latitude": f"{a / 1e6:.6f}", "longitude": f"{b / 1e6:.6f}"}
                                  for i, (a, b) in enumerate(sites)])
    df = spark.createDataFrame([(i, f"{a / 1e6:.6f},{b / 1e6:.6f}") for i, (a, b) in enumerate(points)], "i int, start_gps string")
    got = {r[0]: r[1] for r in with_outside_geofence(df, stations).select("i", "flag_outside_geofence").collect()}
    want = {i: not any(abs(a - y) < 5000 and abs(b - x) < 5000 for y, x in sites) for i, (a, b) in enumerate(points)}
    assert got == want and set(want.values()) == {True, False}
    assert site_cells(stations).selectExpr("max(size(_sites))").first()[0] <= 60


def test_latest_row_tie_order(spark):
    raw = R.rentals(spark, [
        {"rental_id": " R1 ", "price": "1", "_source_file": "rentals/master/a.csv", "_row_number": 9},
        {"rental_id": "R1", "price": "2", "_source_file": "rentals/incremental/a.csv", "_row_number": 1},
        {"rental_id": "R2", "price": "3", "_row_number": 1},
        {"rental_id": "R2", "price": "4", "_row_number": 2},
        {"rental_id": "  ", "price": "5"}, {"rental_id": None, "price": "6"}])
    got = {r["rental_id"]: r["price"] for r in latest_rows(raw, RENTALS.key).collect()}
    assert got == {"R1": "2", "R2": "4"}
    typed = type_rentals(latest_rows(raw, RENTALS.key))
    assert typed.count() == 2


def test_whole_rentals_are_shuffled_once(spark, capsys):
    """Lookups move ids and digests of devices; other texts stay where the latest rows are."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    for k, v in zip(kept, ("false", "-1"), strict=True):
        spark.conf.set(k, v)
    try:
        validate_rentals(R.rentals(spark, [{"rental_id": "R1"}]), R.bikes(spark, []), R.stations(spark, []), NOW).explain("formatted")
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    steps = re.split(r"\n\n+(?=\(\d+\) )", capsys.readouterr().out)
    assert len([s for s in steps if re.match(r"\(\d+\) Exchange", s) and "end_gps" in s]) == 1
    assert len([s for s in steps if re.match(r"\(\d+\) Exchange", s) and "device_info" in s]) == 1
