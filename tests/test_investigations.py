"""Rings, double bookings, restated revenue and load accounts against plain loops over made-up rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from spokewise.functions.geo import haversine_km
from spokewise.operators.anomaly import with_device_reuse
from spokewise.operators.double_booking import double_booked
from spokewise.operators.rebalancing import plan_moves
from spokewise.operators.restatement import monthly_restatement
from spokewise.operators.rings import device_rings
from tests import rows as R

NOON = datetime(2024, 3, 1, 12)


def test_double_bookings_of_short_and_endless_rentals(spark):
    rnd = random.Random(3)
    lengths = [0, 1, 59, 3600, 3601, 8 * 3600, 5 * 86400, 700 * 86400]
    trips = []
    for n in range(150):
        start = NOON + timedelta(minutes=rnd.choice([0, 60, rnd.randrange(40_000)]))
        trips.append((f"R{n:03}", rnd.choice(["B1", "B2", "B3", "", None]), rnd.choice(["U1", "U2", None]),
                      start, start + timedelta(seconds=rnd.choice(lengths))))
    trips.append(("R900", "B1", "U1", datetime(1, 1, 1), datetime(9999, 12, 31)))
    trips += [("R901", "B1", "U1", None, NOON), ("R902", "B1", "U1", NOON, None), ("R903", "B1", "U1", NOON, NOON - timedelta(hours=1))]
    ntz = "rental_id string, bike_id string, user_id string, start_time timestamp_ntz, end_time timestamp_ntz"
    df = spark.createDataFrame(trips, ntz)
    whole = sorted((t for t in trips if t[1] and t[3] and t[4] and t[4] > t[3]), key=lambda t: (t[3], t[0]))
    expected = [(a[1], a[0], b[0], b[3], min(a[4], b[4]), None if None in (a[2], b[2]) else a[2] == b[2])
                for i, a in enumerate(whole) for b in whole[i + 1:] if a[1] == b[1] and b[3] < a[4]]
    assert len(expected) > 300
    assert sorted(map(repr, map(tuple, double_booked(df).collect()))) == sorted(map(repr, expected))
    assert double_booked(df.where("false")).count() == 0


def test_rings_join_all_riders_that_devices_link(spark):
    rnd = random.Random(5)
    rentals = [(f"U{rnd.randrange(70):02}", f"D{rnd.randrange(25)}", NOON + timedelta(minutes=rnd.randrange(60 * 24 * 30)), rnd.random() < 0.3)
               for _ in range(110)]
    rentals += [("U00", None, NOON, True), ("U01", "", NOON, True), (None, "D1", NOON, True), ("U02", "D1", None, False)]
    # A chain in which each rider shares a device only with the next, and a day's rest that is just short enough.
    rentals += [(f"V{n + k}", f"E{n}", NOON + timedelta(hours=24 * k), False) for n in range(9) for k in (0, 1)]
    rentals += [("W1", "rested", NOON, False), ("W2", "rested", NOON + timedelta(hours=25), False)]
    df = spark.createDataFrame(rentals, "user_id string, device_info string, start_time timestamp_ntz, is_high_risk boolean")

    def hour(t):
        return (t - datetime(1970, 1, 1)) // timedelta(hours=1)

    ring = {}
    used = [r for r in rentals if r[0] and r[1] and r[2]]
    linked = [(a[0], b[0]) for a in used for b in used if a[0] != b[0] and a[1] == b[1] and abs(hour(a[2]) - hour(b[2])) <= 24]
    for a, b in linked:
        ring.setdefault(a, {a})
        ring.setdefault(b, {b})
        if ring[a] is not ring[b]:
            ring[a] |= ring[b]
            for rider in ring[b]:
                ring[rider] = ring[a]
    expected = {(u, min(g), len(g), sum(r[0] in g for r in rentals), sum(r[0] in g and r[3] for r in rentals)) for u, g in ring.items()}
    got = [tuple(r) for r in device_rings(df).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert max(len(g) for g in ring.values()) >= 10 and "W1" not in ring
    flagged = with_device_reuse(df).where("flag_device_reuse").select("user_id").distinct().collect()
    assert {r[0] for r in flagged} == set(ring)
    assert device_rings(df.where("false")).count() == 0


def test_restated_revenue_equals_reports_made_at_the_time(spark):
    rnd = random.Random(7)
    loads = [datetime(2024, m, d, 2) for m, d in ((1, 20), (2, 3), (2, 25), (3, 1), (4, 9))]
    raw = []
    for _ in range(260):
        start = datetime(2024, rnd.randrange(1, 6), rnd.randrange(1, 28), 8)
        end = start + timedelta(minutes=rnd.choice([30, 30, 30, -30]))
        raw.append({"rental_id": f" R{rnd.randrange(220)} ", "start_time": rnd.choice([str(start)] * 9 + [None]), "end_time": str(end),
                    "price": rnd.choice(["2.50", "4", "-1", "free", None]), "channel": rnd.choice(["app", "Web", "", None]),
                    "_loaded_at": rnd.choice(loads)})
    for n, r in enumerate(raw, start=1):
        r["_row_number"] = n

    def state(upto):
        latest = {}
        for r in sorted(raw, key=lambda r: (r["_loaded_at"], r["_row_number"])):
            if r["_loaded_at"] <= upto:
                latest[r["rental_id"]] = r
        return {k: r for k, r in latest.items() if r["start_time"] and r["price"] not in ("free", None) and r["end_time"] >= r["start_time"]}

    expected = defaultdict(lambda: [Decimal(0)] * 3)
    reports = {}
    for month in range(1, 6):
        after = [t for t in loads if t >= datetime(2024, month + 1, 1)]
        if not after:
            continue
        reports[month] = min(after)
        seen = {r["rental_id"] for r in raw if r["_loaded_at"] <= reports[month]}
        for place, rentals in ((0, state(reports[month])), (2, state(max(loads)))):
            for key, r in rentals.items():
                if int(r["start_time"][5:7]) == month:
                    sums = expected[month, r["channel"] and r["channel"].upper()]
                    sums[place] += abs(Decimal(r["price"]))
                    if place == 2 and key not in seen:
                        sums[1] += abs(Decimal(r["price"]))
    got = monthly_restatement(R.rentals(spark, raw)).collect()
    assert {(r["month"].month, r["channel"]): [r["first_revenue"], r["late_revenue"], r["current_revenue"]] for r in got} == dict(expected)
    assert len(got) == len(expected) and all(r["first_reported_at"] == reports[r["month"].month] for r in got)
    assert all(r["corrected_revenue"] == r["current_revenue"] - r["first_revenue"] - r["late_revenue"] for r in got)
    assert any(r["late_revenue"] for r in got) and any(r["corrected_revenue"] for r in got)
    assert monthly_restatement(R.rentals(spark, [])).count() == 0


def test_bike_moves_take_the_closest_pair_each_time(spark):
    rnd = random.Random(11)
    stations = [(f"S{n:02}", *rnd.choice([(round(10 + rnd.random() / 8, 3), 179.99), (round(10 + rnd.random() / 8, 3), -179.99), (48.1, 11.5)]),
                 rnd.choice([2, 5, 9]), rnd.choice([0, 0, 1, 3, 9, 14])) for n in range(40)]
    stations += [("T1", None, 1.0, 5, 9), ("T2", 10.0, 180.0, 1, 9), ("T3", 10.0, 180.0, None, 0), ("T4", 89.9, 0.0, 5, 30), ("T5", 89.9, 180.0, 9, 0)]
    df = spark.createDataFrame(stations, "station_id string, latitude double, longitude double, capacity int, bikes long")
    known = {s[0]: s for s in stations if s[1] is not None and s[3] and s[3] >= 2}
    places = df.where("latitude is not null").select("station_id", "latitude", "longitude")
    km = {(r[0], r[1]): r[2] for r in places.alias("a").crossJoin(places.alias("b")).select(
        "a.station_id", "b.station_id", haversine_km(*map(F.col, ("a.latitude", "a.longitude", "b.latitude", "b.longitude")))).collect()}
    spare = {k: s[4] - s[3] + 1 for k, s in known.items()}
    expected = defaultdict(int)
    for need in ({k: 1 for k, s in known.items() if s[4] == 0}, None):
        need = need or {k: -n for k, n in spare.items() if n < 0}
        while pairs := [(km[a, b], a, b) for a in spare for b in need if spare[a] > 0 and need[b] > 0]:
            _, a, b = min(pairs)
            n = min(spare[a], need[b])
            expected[a, b] += n
            spare[a], spare[b], need[b] = spare[a] - n, spare[b] + n, need[b] - n
    got = plan_moves(df).collect()
    assert len(expected) > 15
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == {p: (n, km[p]) for p, n in expected.items()} and len(got) == len(expected)
    assert plan_moves(df.where("bikes > 20")).count() == 0
