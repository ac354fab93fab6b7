"""Attributes at trip time and station service levels against plain simulations of made-up trips."""

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from spokewise.operators.history import rentals_at_trip_time, with_version
from spokewise.operators.occupancy import station_service_level, time_per_level

START = datetime(2024, 1, 1)
TRIP = "rental_id string, bike_id string, start_station_id string, end_station_id string, start_time timestamp_ntz, end_time timestamp_ntz"


def test_version_that_held(spark):
    rng = random.Random(4)
    versions = []
    for k in range(30):
        times = sorted({START + timedelta(hours=rng.randrange(3000)) for _ in range(rng.randint(1, 9))})
        ends = [*times[1:], None if rng.random() < 0.8 else times[-1] + timedelta(days=3)]
        versions += [(f"K{k}", a, b, None if rng.random() < 0.2 else f"{k}@{a}") for a, b in zip(times, ends, strict=True)]
    times = [v[1] for v in versions] + [v[2] for v in versions if v[2]] + [START + timedelta(minutes=rng.randrange(200_000)) for _ in range(900)]
    events = [(k, rng.choice([f"K{rng.randrange(33)}", "K0"]), t) for k, t in enumerate(times)]
    events += [(9000, None, START), (9001, "K0", None), (9001, "K0", None)]
    history = spark.createDataFrame(versions, "id string, valid_from timestamp_ntz, valid_to timestamp_ntz, at string")
    trips = spark.createDataFrame(events, "version int, key string, at timestamp_ntz")
    for days in (1, 30):
        got = with_version(trips, "key", "at", history, "id", {"at": "value"}, days=days)
        plan = got._jdf.queryExecution().toString()
        assert "Join" not in plan and "Cartesian" not in plan
        expected = [(n, k, t, next((v for i, a, b, v in versions if i == k and t is not None and a <= t and (b is None or b > t)), None)) for n, k, t in events]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_each_lookup_at_trip_time_runs_once(spark):
    fact = spark.createDataFrame([], "rental_id string, start_time timestamp_ntz, price decimal(10,2), user_id string, bike_id string, start_station_id string")
    held = "valid_from timestamp_ntz, valid_to timestamp_ntz"
    riders = spark.createDataFrame([("U1", "r", "k", START, None)], f"user_id string, region string, kyc_status string, {held}")
    bikes = spark.createDataFrame([("B1", "s", 1, 2, "f", START, None)], f"bike_id string, status string, battery_level int, odometer_km int, firmware_version string, {held}")
    stations = spark.createDataFrame([("S1", "n", "z", 3, "s", START, None)], f"station_id string, station_name string, city_zone string, capacity int, status string, {held}")
    plan = rentals_at_trip_time(fact, riders, bikes, stations)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Window [") == 6  # two for each of the three lookups


def test_moves_are_dealt_out_by_day_only(spark):
    stays = spark.createDataFrame([("S1", 5, 9), ("S1", 9, 12), ("S1", 9, 12)], "station_id string, since long, until long")
    levels = time_per_level(stays)
    assert sorted(map(tuple, levels.collect())) == [("S1", 1, 4), ("S1", 2, 3)]
    assert ", at#" not in "".join(x for x in levels._jdf.queryExecution().toString().splitlines() if "hashpartitioning" in x)


def test_service_level_equals_a_simulation_by_minute(spark):
    rng = random.Random(9)
    minutes = 3 * 1440
    trips = []
    for bike in range(12):
        at = rng.randrange(-300, 400)
        for _ in range(rng.randint(1, 25)):
            end = at + rng.randrange(0, 200)
            trips.append((f"R{len(trips)}", f"B{bike}", rng.choice(["S0", "S1", "S2", None]), rng.choice(["S0", "S0", "S1", "S2", None]), at, end))
            at += rng.randrange(1, 500)  # at times before the trip ended
    levels = {f"S{k}": [0] * minutes for k in range(5)}
    for bike in {t[1] for t in trips}:
        own = sorted((t for t in trips if t[1] == bike), key=lambda t: (t[4], t[5], t[0]))
        stays = [(own[0][2], 0, own[0][4])] + [(t[3], t[5], n[4] if n else minutes) for t, n in zip(own, [*own[1:], None], strict=True)]
        for station, since, until in stays:
            for m in range(max(0, since), min(minutes, until)):
                if station:
                    levels[station][m] += 1
    capacity = {"S0": 3, "S1": 1, "S2": None, "S3": 5, "S4": 0}
    frame = spark.createDataFrame([(*t[:4], *[START + timedelta(minutes=m) for m in t[4:]]) for t in trips]
                                  + [("X", None, "S0", "S0", START, START), ("Y", "B0", "S0", "S0", None, START)], TRIP)
    dim = spark.createDataFrame([(s, "z", c, True) for s, c in capacity.items()] + [("S0", "old", 1, False)], "station_id string, city_zone string, capacity int, is_current boolean")

    def share(test, station):
        return (Decimal(100 * sum(map(test, levels[station]))) / minutes).quantize(Decimal("0.01"), ROUND_HALF_UP)

    got = {r["station_id"]: tuple(r)[1:] for r in station_service_level(frame, dim, START, START + timedelta(days=3)).collect()}
    assert got == {s: ("z", c, share(lambda n: 0 < n < c, s) if c else None, share(lambda n: n == 0, s), share(lambda n: n >= c, s) if c else None) for s, c in capacity.items()}
