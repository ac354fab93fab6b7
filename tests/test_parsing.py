from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from spokewise.functions.exact import round_ratio
from spokewise.functions.geo import with_gps_distance
from spokewise.functions.parsing import (leading_number, parse_date, parse_timestamp,
                                         plain_decimal, plain_integer, yes_no)
from spokewise.functions.text import title_case


def one_column(spark, values, fn, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_plain_decimal_rounds_half_away_and_rejects_other_text(spark):
    got = one_column(spark, ["59.5", "-59.5", " 12 ", "1e3", "1,200", "abc", "", None, "+7"],
                     lambda c: plain_integer(c))
    assert got == [60, -60, 12, None, None, None, None, None, 7]
    got = one_column(spark, ["1000", "85%", "40.5", "0"], lambda c: plain_decimal(c, 5, 2))
    assert got == [None, None, Decimal("40.50"), Decimal("0.00")]


def test_leading_number_reads_like_parse_float(spark):
    got = one_column(spark, ["85%", " 40.5x", "-1e2", ".5", "abc", "", None], leading_number)
    assert got == [85.0, 40.5, -100.0, 0.5, None, None, None]


def test_dates_accept_three_layouts_and_real_days_only(spark):
    got = one_column(spark, ["2024-03-09", "3/9/2017", "06-Mar-2017", "2024", "31/31/2020",
                             "2023-02-30", None], parse_date)
    assert got == [date(2024, 3, 9), date(2017, 3, 9), date(2017, 3, 6), None, None, None, None]


def test_timestamps_keep_wall_clock_and_drop_offsets(spark):
    got = one_column(spark, ["2024-01-05 10:00:00", "2024-01-05T10:00:00.250000",
                             "2024-01-05 10:00:00+02:00", "2024-13-01 10:00:00", "not-a-time"],
                     parse_timestamp)
    assert got == [datetime(2024, 1, 5, 10), datetime(2024, 1, 5, 10, 0, 0, 250000),
                   datetime(2024, 1, 5, 10), None, None]


def test_title_case_breaks_on_punctuation_but_not_apostrophe(spark):
    got = one_column(spark, ["mary-jane  DÜRR", "uma o'NEIL", "QUARRY BAY", "", None], title_case)
    assert got == ["Mary-Jane  Dürr", "Uma O'neil", "Quarry Bay", "", None]


def test_yes_no(spark):
    assert one_column(spark, ["y", "YES", " true ", "1", "No", "n", None], yes_no) == \
        [True, True, True, True, False, False, None]


def test_haversine_reference_point(spark):
    df = spark.createDataFrame([("0,0", "0,1"), ("0,0", "junk"), ("1,2,3", "0,0"), (None, "0,0"),
                                ("85x, 10", "85, 10")], "a string, b string")
    got = [r[0] for r in with_gps_distance(df, "a", "b").select("gps_distance_km").collect()]
    assert got == [111.195, None, None, None, 0.0]


def test_round_ratio_is_exact_and_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3), (5, 0), (1_000_000_001, 2_000_000_000)],
                               "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), None, Decimal("0.50")]
