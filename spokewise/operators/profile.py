"""Column profiles of the raw tables.

Each column is reduced to its different texts with their counts, so that a text is
parsed once however often it occurs and distinct values come with the same shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from spokewise.entities import ENTITIES
from spokewise.functions.parsing import ntz, parse_date, parse_timestamp, plain_decimal, plain_integer
from spokewise.operators.quality import gps_ok
from spokewise.operators.validate import email_fails

COUNTS = ["total_rows", "missing_rows", "unreadable_rows", "invalid_rows", "distinct_values"]


def readings(text: Column) -> dict[str, Column]:
    """What each column that isn't plain text reads as."""
    return {
        **{c: plain_decimal(text, 10, 6) for c in ("latitude", "longitude")},
        "capacity": plain_integer(text, "int"),
        "battery_level": plain_decimal(text, 5, 2),
        "distance_km": plain_decimal(text, 10, 3),
        **{c: plain_decimal(text, 10, 2) for c in ("odometer_km", "price")},
        "duration_sec": plain_integer(text),
        **{c: parse_date(text) for c in ("install_date", "purchase_date", "last_service_date", "dob", "registration_date")},
        **{c: parse_timestamp(text) for c in ("start_time", "end_time")},
    }


def faults(text: Column, now: datetime) -> dict[str, Column]:
    """Tests that a readable value fails, by column."""
    value = readings(text)
    return {
        "latitude": ~value["latitude"].between(-90, 90),
        "longitude": ~value["longitude"].between(-180, 180),
        "capacity": value["capacity"] < 1,
        "battery_level": ~value["battery_level"].between(0, 100),
        **{c: value[c] < 0 for c in ("odometer_km", "distance_km", "price")},
        "dob": value["dob"] > F.to_date(ntz(now)),
        "email": email_fails(text),
        **{c: ~F.coalesce(gps_ok(text), F.lit(False)) for c in ("start_gps", "end_gps")},
    }


def _of_column(tests: Mapping[str, Column]) -> Column:
    """The test of the row's own column; false for the others."""
    out = F.when(F.lit(False), F.lit(False))
    for name, test in tests.items():
        out = out.when(F.col("column_name") == name, test)
    return F.coalesce(out, F.lit(False))


def profile(tables: Mapping[str, DataFrame], now: datetime) -> DataFrame:
    """Rows, missing, unreadable and invalid values, and distinct texts per table and business column."""
    spark = next(iter(tables.values())).sparkSession
    names = [(t, c) for t in tables for c in ENTITIES[t].names]
    parts = [spark.createDataFrame([(*n, *[0] * len(COUNTS)) for n in names],
                                   "table_name string, column_name string, " + ", ".join(f"{c} long" for c in COUNTS))]
    text, n = F.col("text"), F.col("n")
    for table, df in tables.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.trim(c).alias("text")) for c in ENTITIES[table].names])
        texts = df.select(F.explode(cells).alias("c")).select("c.*").groupBy("column_name", "text").agg(F.count("*").alias("n"))
        missing = text.isNull() | (text == "")
        unreadable = ~missing & _of_column({c: v.isNull() for c, v in readings(text).items()})
        invalid = ~missing & ~unreadable & _of_column(faults(text, now))
        parts.append(texts.select(
            F.lit(table).alias("table_name"), "column_name", n.alias("total_rows"),
            *[F.when(test, n).otherwise(0).alias(c) for c, test in (("missing_rows", missing), ("unreadable_rows", unreadable), ("invalid_rows", invalid))],
            F.when(missing, 0).otherwise(1).alias("distinct_values")))
        if table == "rentals":  # the only test that needs two columns
            early = df.agg(F.count_if(parse_timestamp("end_time") < parse_timestamp("start_time")).alias("invalid_rows"))
            parts.append(early.select(F.lit(table).alias("table_name"), F.lit("end_time").alias("column_name"),
                                      *[F.col(c) if c == "invalid_rows" else F.lit(0).alias(c) for c in COUNTS]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("table_name", "column_name").agg(*[F.sum(c).alias(c) for c in COUNTS])
