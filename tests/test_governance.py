"""Masks and row policies."""

from pyspark.sql import functions as F

from spokewise.operators import governance as gov

MANAGER, ANALYST, OPS = gov.MANAGER, gov.ANALYST, gov.OPS


def masked(spark, value, fn, role):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(fn(F.col("v"), role)).first()[0]


def test_documented_mask_examples(spark):
    assert [masked(spark, "rider@example.com", gov.mask_email, r) for r in (MANAGER, ANALYST, OPS, None)] \
        == ["rider@example.com", "r****@example.com", "****", "****"]
    assert [masked(spark, "+91 98765 43210", gov.mask_phone, r) for r in (MANAGER, ANALYST, OPS)] \
        == ["+91 98765 43210", "****3210", "****"]
    assert [masked(spark, "12.971599,77.594566", gov.mask_gps, r) for r in (MANAGER, ANALYST, OPS)] \
        == ["12.971599,77.594566", "12.97,77.59", "0.000000,0.000000"]


def test_masks_on_missing_and_odd_values(spark):
    assert masked(spark, None, gov.mask_email, ANALYST) is None
    assert masked(spark, None, gov.mask_email, OPS) == "****"
    assert masked(spark, "plain", gov.mask_email, ANALYST) == "p****@"
    assert masked(spark, "12", gov.mask_phone, ANALYST) == "****12"
    assert masked(spark, "-0.001,5", gov.mask_gps, ANALYST) == "0.00,5.00"
    assert masked(spark, "junk", gov.mask_gps, ANALYST) is None
    assert masked(spark, None, gov.mask_gps, OPS) == "0.000000,0.000000"


def role_map(spark):
    rows = [("M", "MANAGER", None, None), ("A", "ANALYST", None, None),
            ("O", "OPS", "Harbor", "Harbor-Zone"), ("O", "OPS", "Harbor", "Harbor-Zone"),
            ("F", "OPS", "Old Town", None), ("X", "AUDITOR", None, None), ("MO", "OPS", "Harbor", "Harbor-Zone"),
            ("MO", "MANAGER", None, None)]
    return spark.createDataFrame(rows, "user_name string, role_type string, mapped_region string, "
                                       "mapped_zone string")


def test_role_resolution_and_row_policies(spark):
    rm = role_map(spark)
    assert gov.resolve_viewer(rm, "MO").role == MANAGER
    assert gov.resolve_viewer(rm, "X").role is None
    assert gov.resolve_viewer(rm, "O").zones == ("Harbor-Zone",)
    stations = spark.createDataFrame(
        [("S1", "Harbor-Zone", True), ("S2", "harbor-zone", True), ("S3", None, True), ("S4", "Harbor-Zone", False)],
        "station_id string, city_zone string, is_current boolean").withColumn(
        "valid_from", F.lit(None).cast("timestamp_ntz"))
    fact = spark.createDataFrame([("R1", "S1"), ("R2", "S2"), ("R3", "S3"), ("R4", "S4"), ("R5", None)],
                                 "rental_id string, start_station_id string")
    seen = gov.row_policy_rentals(fact, stations, rm).groupBy("user_name").agg(
        F.sort_array(F.collect_list("rental_id")).alias("ids"))
    got = {r[0]: r[1] for r in seen.collect()}
    everything = ["R1", "R2", "R3", "R4", "R5"]
    assert got == {"M": everything, "A": everything, "MO": everything, "O": ["R1"]}
    versions = gov.row_policy_stations(stations, rm).where("user_name = 'O'")
    assert sorted(r["station_id"] for r in versions.collect()) == ["S1", "S4"]
