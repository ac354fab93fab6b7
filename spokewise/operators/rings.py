"""Rings: riders who share devices, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from spokewise.functions.parsing import hour_index
from spokewise.operators.anomaly import DEVICE_WINDOW_HOURS
from spokewise.operators.components import connected_components


def device_ties(rentals: DataFrame, hours: int = DEVICE_WINDOW_HOURS) -> DataFrame:
    """Pairs (a, b) that connect the same riders as all links by device reuse do.

    As long as a device never rests for more than ``hours``, each of its riders
    is linked to the riders of the hours before and after.  So everyone in such a
    stretch is connected, and one tie per rider, to the stretch's smallest rider,
    says as much as all pairs.  Stretches are found from one row per device and
    hour, which keeps a shared terminal from becoming one task's work.
    """
    used = (rentals.where("device_info != '' and user_id is not null and start_time is not null")
            .select("device_info", "user_id", hour_index("start_time").alias("hour")).distinct())
    by_hour = Window.partitionBy("device_info").orderBy("hour")
    rested = F.coalesce(F.col("hour") - F.lag("hour").over(by_hour) > hours, F.lit(True))
    stretches = (used.groupBy("device_info", "hour").agg(F.min("user_id").alias("least"))
                 .withColumn("since", F.when(rested, F.col("hour")))
                 .withColumn("since", F.last("since", ignorenulls=True).over(by_hour))
                 .select("device_info", "hour", F.min("least").over(Window.partitionBy("device_info", "since")).alias("least")))
    return (used.join(stretches, ["device_info", "hour"]).where("user_id != least")
            .select(F.col("user_id").alias("a"), F.col("least").alias("b")).distinct())


def device_rings(scored: DataFrame, hours: int = DEVICE_WINDOW_HOURS) -> DataFrame:
    """Each rider linked to another, with their ring and its size, rentals and high-risk rentals.

    ``scored`` holds one row per rental with is_high_risk.  A ring is named after
    its smallest user_id and counts all rentals of its riders, on any device.
    """
    members = connected_components(device_ties(scored, hours)).toDF("user_id", "ring_id")
    per_rider = scored.groupBy("user_id").agg(F.count("*").alias("rentals"), F.count_if("is_high_risk").alias("high_risk"))
    rings = members.join(per_rider, "user_id").groupBy("ring_id").agg(
        F.count("*").alias("ring_riders"), F.sum("rentals").alias("ring_rentals"), F.sum("high_risk").alias("ring_high_risk_rentals"))
    return members.join(rings, "ring_id").select("user_id", "ring_id", "ring_riders", "ring_rentals", "ring_high_risk_rentals")
