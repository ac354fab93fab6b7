"""How late and corrected rentals change revenue that was already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from spokewise.entities import RENTALS
from spokewise.operators.dedupe import latest_rows
from spokewise.operators.validate import rental_validity, type_rentals


def rental_states(raw: DataFrame) -> DataFrame:
    """What was known of each rental after each load that held it.

    A state holds from its _loaded_at until the next one's, `_replaced_at` (NULL:
    it still holds).  `_first_loaded_at` is when the rental was first seen.
    """
    typed = type_rentals(latest_rows(raw, RENTALS.key, per=["_loaded_at"]))
    loads = Window.partitionBy("rental_id").orderBy("_loaded_at")
    return rental_validity(typed, F.col("_loaded_at")).select(
        "rental_id", "start_time", "channel", "price", "is_valid_record", "_loaded_at",
        F.lead("_loaded_at").over(loads).alias("_replaced_at"),
        F.first("_loaded_at").over(loads).alias("_first_loaded_at"))


def monthly_restatement(raw: DataFrame) -> DataFrame:
    """Revenue per month and channel as first reported, and what changed it since.

    A month is first reported by the first load after its end; months that no
    load follows are left out.  Each rental's states are worked out once and
    serve all months, however many reports there were.
    """
    known = rental_states(raw).where("is_valid_record and start_time is not null and price is not null").select(
        F.trunc("start_time", "month").alias("month"), F.upper("channel").alias("channel"),
        "price", "_loaded_at", "_replaced_at", "_first_loaded_at")
    # One row holding the time of every load: a few bytes a load, whatever the loads' size.
    loads = raw.agg(F.sort_array(F.collect_set("_loaded_at")).alias("loads"))
    end = F.add_months("month", 1).cast("timestamp_ntz")
    months = known.select("month").distinct().join(loads).select(
        "month", F.array_min(F.filter("loads", lambda t: t >= end)).alias("first_reported_at")).where("first_reported_at is not null")
    reported = F.col("first_reported_at")
    current = F.col("_replaced_at").isNull()
    at_first = (F.col("_loaded_at") <= reported) & (current | (F.col("_replaced_at") > reported))

    def revenue(counted: Column) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col("price"))), F.lit(0)).cast("decimal(20,2)")

    sums = known.join(months, "month").where(current | at_first).groupBy("month", "channel", "first_reported_at").agg(
        revenue(at_first).alias("first_revenue"),
        revenue(current & (F.col("_first_loaded_at") > reported)).alias("late_revenue"),
        revenue(current).alias("current_revenue"))
    corrected = F.col("current_revenue") - F.col("first_revenue") - F.col("late_revenue")
    return sums.select("month", "channel", "first_reported_at", "first_revenue", "late_revenue",
                       corrected.cast("decimal(20,2)").alias("corrected_revenue"), "current_revenue")
