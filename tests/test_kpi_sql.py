"""KPI figures re-derived with DuckDB from the star tables the flow wrote.

The SQL rounds with integer arithmetic, half away from zero, so it checks
the exact-rounding path independently.
"""

import duckdb

from spokewise.plans import queries
from spokewise.plans.star import star_for
from tests.conftest import data_dir
from tests.test_reference_sql import rows_of

FOLDER = "sf0.01"


def duck(spark):
    star = star_for(spark, data_dir(FOLDER), queries.AS_OF)
    con = duckdb.connect()
    for name in ("fact_rentals", "dim_stations", "dim_riders", "dim_bikes"):
        path = getattr(star, name).inputFiles()
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet({path!r}, hive_partitioning=false)")
    return con


def pct(n, d, scale=2):
    # round(n / d, scale) half away from zero, for non-negative n and positive d
    k = 10 ** scale
    return (f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(((2 * CAST({n} AS HUGEINT) * {k} + {d}) // (2 * {d})) "
            f"AS DECIMAL(38, 0)) / {k} END")


def test_anomaly_by_zone(spark):
    sql = f"""
    WITH f AS (SELECT f.*, s.city_zone FROM fact_rentals f
               LEFT JOIN dim_stations s ON s.station_id = f.start_station_id AND s.is_current),
    z AS (SELECT city_zone, count(*) AS zone_rentals, count(*) FILTER (is_high_risk) AS zone_high_risk
          FROM f GROUP BY city_zone),
    g AS (SELECT count(*) AS t, count(*) FILTER (is_high_risk) AS h,
                 count(*) FILTER (flag_ultra_short_trip) AS c1, count(*) FILTER (flag_gps_mismatch) AS c2,
                 count(*) FILTER (flag_zero_battery_ebike) AS c3, count(*) FILTER (flag_unrealistic_speed) AS c4,
                 count(*) FILTER (flag_device_reuse) AS c5, count(*) FILTER (flag_outside_geofence) AS c6
          FROM fact_rentals)
    SELECT t, h, {pct('100 * h', 't')}, c1, c2, c3, c4, c5, c6, city_zone, zone_rentals, zone_high_risk,
           {pct('100 * zone_high_risk', 'zone_rentals')}
    FROM z, g"""
    want = rows_of(duck(spark).execute(sql).fetchall())
    got = rows_of(queries.kpi_anomaly_by_zone(spark, data_dir(FOLDER)).collect())
    assert got == want


def test_revenue_by_channel(spark):
    sql = """
    WITH p AS (SELECT upper(channel) AS ch, upper(plan_type) AS pl, price, duration_min, distance_km,
                      user_id, is_high_risk FROM fact_rentals WHERE price IS NOT NULL),
    c AS (SELECT ch, count(*) AS n, sum(price) AS rev, CAST(sum(price * 100) AS HUGEINT) AS cents,
                 count(price) AS np, min(price) AS lo, max(price) AS hi,
                 CAST(sum(duration_min * 100) AS HUGEINT) AS dm, count(duration_min) AS ndm,
                 CAST(sum(distance_km * 1000) AS HUGEINT) AS dk, count(distance_km) AS ndk,
                 count(DISTINCT user_id) AS riders, count(*) FILTER (is_high_risk) AS risky
          FROM p GROUP BY ch),
    l AS (SELECT ch, pl, count(*) AS n, CAST(sum(price * 100) AS HUGEINT) AS cents, count(price) AS np,
                 sum(price) AS rev FROM p GROUP BY ch, pl),
    r AS (SELECT c.*, l.pl, l.n AS pn, l.cents AS pcents, l.np AS pnp, l.rev AS prev
          FROM c LEFT JOIN l ON l.ch = c.ch),
    t AS (SELECT CAST(sum(rev * 100) AS HUGEINT) AS allc FROM r)
    SELECT ch, n, rev,
           CAST((2 * cents + np) // (2 * np) AS DECIMAL(38, 0)) / 100,
           lo, hi,
           CASE WHEN ndm > 0 THEN CAST((2 * abs(dm) + ndm) // (2 * ndm) * sign(dm) AS DECIMAL(38, 0)) / 100 END,
           CASE WHEN ndk > 0 THEN CAST((2 * dk + ndk) // (2 * ndk) AS DECIMAL(38, 0)) / 1000 END,
           riders, risky,
           CAST((2 * cents * 10000 + allc) // (2 * allc) AS DECIMAL(38, 0)) / 100,
           pl, pn,
           CASE WHEN pnp > 0 THEN CAST((2 * pcents + pnp) // (2 * pnp) AS DECIMAL(38, 0)) / 100 END,
           prev
    FROM r, t"""
    want = rows_of(duck(spark).execute(sql).fetchall())
    got = rows_of(queries.kpi_revenue_by_channel(spark, data_dir(FOLDER)).collect())
    assert got == want


def test_station_availability(spark):
    sql = """
    WITH a AS (SELECT start_station_id AS sid, count(*) AS n,
                      CAST(sum(duration_min * 100) AS HUGEINT) AS m, count(duration_min) AS nm,
                      sum(duration_min) AS s
               FROM fact_rentals GROUP BY start_station_id),
    j AS (SELECT d.station_id, d.station_name, d.city_zone, d.neighborhood, d.capacity,
                 coalesce(a.n, 0) AS n, a.m, a.nm, a.s
          FROM dim_stations d LEFT JOIN a ON a.sid = d.station_id WHERE d.is_current),
    u AS (SELECT *, CASE WHEN nm > 0 AND capacity IS NOT NULL AND capacity <> 0 THEN
                   sign(m * capacity) * ((2 * abs(m) * n * 100 + abs(nm * capacity * 1440))
                                         // (2 * abs(nm * capacity * 1440))) END AS u100
          FROM j)
    SELECT station_id, station_name, city_zone, neighborhood, capacity, n,
           CASE WHEN nm > 0 THEN CAST(s AS DOUBLE) / nm END,
           CAST(u100 AS DECIMAL(38, 0)) / 100,
           CASE WHEN u100 IS NOT NULL THEN greatest(0, 10000 - u100) / 100.0 END,
           CASE WHEN u100 > 8000 THEN 'REBALANCE_NEEDED' WHEN u100 > 6000 THEN 'MONITOR' ELSE 'HEALTHY' END
    FROM u"""
    want = rows_of(duck(spark).execute(sql).fetchall())
    got = rows_of(queries.kpi_station_availability(spark, data_dir(FOLDER)).collect())
    assert [r[:6] + r[7:] for r in got] == [r[:6] + r[7:] for r in want]
    assert all((a[6] is None and b[6] is None) or abs(a[6] - b[6]) < 1e-9 for a, b in zip(got, want))
