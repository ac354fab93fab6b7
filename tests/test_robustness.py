"""Odd values, stopped loads and changing inputs. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from spokewise.functions.parsing import parse_timestamp, plain_integer
from spokewise.operators.anomaly import unrealistic_speed, with_outside_geofence
from spokewise.operators.quality import email_ok
from spokewise.operators.validate import email_fails
from spokewise.plans.star import input_state


def test_huge_durations_and_coordinates_give_one_row_each(spark):
    rows = spark.createDataFrame([("a", 9_000_000_000_000_000_000, "1.5", "1" * 32 + ".5,3.0"), ("b", 60, "2.0", "12.5,77.1")],
                                 "id string, duration long, km string, start_gps string")
    stations = spark.createDataFrame([("12.5", "77.1"), ("1" * 32, "3.0")], "latitude string, longitude string")
    out = with_outside_geofence(rows, stations).select(
        "id", "flag_outside_geofence", unrealistic_speed(F.col("km").cast("decimal(20,3)"), F.col("duration")).alias("fast")).collect()
    assert sorted(map(tuple, out)) == [("a", True, False), ("b", False, True)]


def test_line_breaks_and_tabs_in_text(spark):
    one = spark.range(1).select(
        plain_integer(F.lit("30\n")).alias("number"), parse_timestamp(F.lit("2024-01-01 10:00:00\n")).alias("time"),
        email_ok(F.lit("\ta@b.co\t")).alias("email"), email_fails(F.lit("a@b\n.c")).alias("fails")).first()
    assert tuple(one) == (None, None, True, False)


def test_added_files_change_the_input_state(spark, scratch):
    for name in ("stations", "bikes", "riders", "rentals"):
        spark.range(1).write.parquet(f"{scratch}/{name}.parquet")
    before = input_state(spark, scratch)
    assert input_state(spark, scratch) == before
    spark.range(1).write.mode("append").parquet(f"{scratch}/stations.parquet")
    assert input_state(spark, scratch) != before
