"""Column profiles against counts written out by hand, and layers read back by another session."""

from datetime import datetime

from spokewise.operators.curated import rentals_full
from spokewise.operators.profile import profile
from spokewise.plans.published import publish, published_objects
from spokewise.plans.star import build_star, read_raw
from tests import rows as R
from tests.conftest import data_dir

NOW = datetime(2024, 7, 3)


def test_profile(spark):
    rentals = [{"rental_id": "R1", "price": "-1", "start_time": "2024-01-02 00:00:00", "end_time": "2024-01-01 00:00:00", "start_gps": "1,2", "channel": "N/A"},
               {"rental_id": " R1", "price": "5", "start_time": "soon", "end_time": "2024-01-01 00:00:00", "start_gps": "NaN,1", "channel": "app"},
               {"rental_id": " ", "price": "1,5", "end_time": "?", "start_gps": " ", "channel": "App"}]
    riders = [{"user_id": "U1", "dob": "2030-01-01", "email": "a@b"}, {"user_id": "U1", "dob": "31/31/2000", "email": "a@b.c"}]
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in
           profile({"rentals": R.rentals(spark, rentals), "riders": R.riders(spark, riders), "bikes": R.bikes(spark, [])}, NOW).collect()}
    assert len(got) == 16 + 14 + 8
    # total, missing, unreadable, invalid, distinct
    expected = {("rentals", "rental_id"): (3, 1, 0, 0, 1), ("rentals", "price"): (3, 0, 1, 1, 3), ("rentals", "start_time"): (3, 1, 1, 0, 2),
                ("rentals", "end_time"): (3, 0, 1, 1, 2), ("rentals", "start_gps"): (3, 1, 0, 1, 2), ("rentals", "channel"): (3, 0, 0, 0, 3),
                ("riders", "dob"): (2, 0, 1, 1, 2), ("riders", "email"): (2, 0, 0, 1, 2), ("bikes", "status"): (0, 0, 0, 0, 0)}
    assert {k: got[k] for k in expected} == expected


def test_layers_outlast_the_session(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"))
    star = build_star(raw, NOW, f"{scratch}/star")
    counts = []
    for k in range(2):
        publish(raw, star, "published_test", f"{scratch}/published-{k}", NOW)
        counts.append({r["object_name"]: tuple(r) for r in published_objects(spark.newSession(), "published_test").collect()})
    assert counts[0] == counts[1] and len(counts[0]) == 20
    assert all(f.endswith(".zstd.parquet") for f in spark.table("published_test.rentals").inputFiles())
    assert counts[0]["rentals"] == ("raw", "rentals", "TABLE", raw.rentals.count())
    assert counts[0]["kpi_fleet_health"] == ("analytics", "kpi_fleet_health", "VIEW", star.dim_bikes.where("is_current").count())
    view, wide = spark.newSession().table("published_test.rentals_full"), rentals_full(star.fact_rentals, star.dim_riders, star.dim_bikes, star.dim_stations)
    assert sorted(map(str, view.collect())) == sorted(map(str, wide.collect()))
