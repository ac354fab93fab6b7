"""Type-2 dimension history.

A dimension version is opened when a valid validated row has no current
version, or when it differs from the current version in a tracked column
by plain inequality (a change to or from NULL is no change). The previous
version is closed at the same instant.

Replaying loads one after another compares each row with the last version
opened. Where none of a key's tracked columns is ever NULL, that version
holds the same tracked values as the previous valid row, so a comparison of
neighbours in time order suffices. A NULL hides a difference, so keys with
one are folded: Spark's ``aggregate`` higher-order function goes through the
key's events and notes which open a version. Only loads that carry a key can
change it, so the array is bounded by the number of loads, not by the data
volume. Both ways start from the current version to apply a new batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from spokewise.entities import Entity
from spokewise.operators.dedupe import latest_rows

VERSION_COLUMNS = ["valid_from", "valid_to", "is_current", "_created_at", "_updated_at",
                   "_source_file"]

# Business columns each dimension carries, in table order.
DIM_ATTRIBUTES = {
    "stations": ["station_id", "station_name", "latitude", "longitude", "capacity",
                 "neighborhood", "city_zone", "install_date", "status"],
    "bikes": ["bike_id", "bike_type", "status", "purchase_date", "last_service_date",
              "odometer_km", "battery_level", "firmware_version", "is_ebike"],
    "riders": ["user_id", "customer_name", "dob", "gender", "email", "phone", "address",
               "city", "state", "region", "kyc_status", "registration_date", "is_student",
               "corporate_id"],
}


def dim_columns(entity: Entity) -> list[str]:
    return [entity.surrogate, *DIM_ATTRIBUTES[entity.name], *VERSION_COLUMNS]


def load_events(raw: DataFrame, entity: Entity, typer) -> DataFrame:
    """The validated row each load produces per key, stamped with the load time.

    ``typer(df, now)`` types and checks deduplicated raw rows; the run's
    clock is the load's own ``_loaded_at``.
    """
    per_load = latest_rows(raw, entity.key, per=["_loaded_at"])
    return typer(per_load, F.col("_loaded_at")).withColumn("_event_at", F.col("_loaded_at"))


def _differs(current: Column, event: Column, tracked: Sequence[str], null_safe: bool) -> Column:
    test = None
    for c in tracked:
        if null_safe:
            term = ~current[c].eqNullSafe(event[c])
        else:
            term = F.coalesce(current[c] != event[c], F.lit(False))
        test = term if test is None else test | term
    return test


def _with_gaps(valid: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """``valid`` with ``gaps``: whether any tracked value of the key, its current version's included, is NULL."""
    gap = F.lit(False)
    for c in tracked:
        gap = gap | F.col("e")[c].isNull() | (F.col("cur").isNotNull() & F.col("cur")[c].isNull())
    return valid.withColumn("gaps", F.max(gap).over(Window.partitionBy(key)))


def _opened_by_neighbours(valid: DataFrame, key: str, tracked: Sequence[str], null_safe: bool) -> DataFrame:
    """Events that open a version and the time of the ``next`` one, for keys without gaps (all if ``null_safe``)."""
    in_order = Window.partitionBy(key).orderBy("e")
    rows = valid if null_safe else _with_gaps(valid, key, tracked).where(~F.col("gaps"))
    values = F.struct(*[F.col("e")[c].alias(c) for c in tracked])
    rows = rows.withColumn("last", F.coalesce(F.lag(values).over(in_order), F.col("cur")))
    opens = F.col("last").isNull() | _differs(F.col("last"), F.col("e"), tracked, null_safe)
    return rows.where(opens).select(key, "e", F.lead("e.t").over(in_order).alias("next"))


def _opened_by_fold(valid: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """The same for keys with gaps; only the positions of opening events are gathered on the way."""
    grouped = _with_gaps(valid, key, tracked).where("gaps").groupBy(key).agg(
        F.sort_array(F.collect_list("e")).alias("evs"), F.first("cur").alias("cur"))
    steps = F.transform("evs", lambda e, i: F.struct(i.alias("i"), F.struct(*[e[c].alias(c) for c in tracked]).alias("v")))

    def step(acc: Column, e: Column) -> Column:
        opens = acc["cur"].isNull() | _differs(acc["cur"], e["v"], tracked, False)
        return F.when(opens, F.struct(e["v"].alias("cur"), F.concat(acc["at"], F.array(e["i"])).alias("at"))).otherwise(acc)

    start = F.struct(F.col("cur").alias("cur"), F.array().cast("array<int>").alias("at"))
    folded = grouped.select(key, "evs", F.aggregate(steps, start, step)["at"].alias("at"))
    found = F.transform("at", lambda p, k: F.struct(
        F.get("evs", p).alias("e"), F.get("evs", F.get("at", k + 1))["t"].alias("next")))
    return folded.select(key, F.explode(found).alias("o")).select(key, "o.e", "o.next")


def scd2_apply(events: DataFrame, entity: Entity, state: DataFrame | None = None,
               null_safe: bool = False, top: DataFrame | None = None) -> DataFrame:
    """Fold validated events into the dimension; returns every version.

    ``events`` has the validated columns, ``is_valid_record`` and
    ``_event_at`` (the run's clock). ``state`` is the dimension so far
    (None when building from empty). Versions of keys the events do not
    touch pass through unchanged. ``top`` is a one-row frame holding the
    largest surrogate key issued so far, when ``state`` is only part of the
    dimension.
    """
    key, tracked = entity.key, list(entity.tracked)
    attrs = DIM_ATTRIBUTES[entity.name]
    payload = [c for c in attrs if c != key] + ["_source_file"]
    valid = events.where("is_valid_record").select(key, F.struct(
        F.col("_event_at").alias("t"), *[F.col(c) for c in payload]).alias("e"))
    tracked_type = events.select(F.struct(*tracked).alias("x")).schema["x"].dataType
    if state is not None:
        current = state.where("is_current").select(key, F.struct(*tracked).alias("cur"))
        valid = valid.join(current, key, "left")
    else:
        valid = valid.withColumn("cur", F.lit(None).cast(tracked_type))

    opened = _opened_by_neighbours(valid, key, tracked, null_safe)
    if not null_safe:
        opened = opened.unionByName(_opened_by_fold(valid, key, tracked))
    new_versions = opened.select(
        key, *[F.col("e")[c].alias(c) for c in payload],
        F.col("e.t").alias("valid_from"),
        F.col("next").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        F.col("e.t").alias("_created_at"),
        F.coalesce("next", "e.t").alias("_updated_at"))

    if state is None:
        start_at = F.lit(0).cast("bigint")
        keyed = assign_keys(new_versions, entity.surrogate, start_at, ["valid_from", key])
        return keyed.select(*dim_columns(entity))

    first_open = new_versions.groupBy(key).agg(F.min("valid_from").alias("_closed_at"))
    marked = state.join(first_open, key, "left")
    closing = F.col("is_current") & F.col("_closed_at").isNotNull()
    kept = marked.select(
        *[F.col(c) for c in [entity.surrogate, *attrs]],
        F.col("valid_from"),
        F.when(closing, F.col("_closed_at")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        F.col("_created_at"),
        F.when(closing, F.col("_closed_at")).otherwise(F.col("_updated_at")).alias("_updated_at"),
        F.col("_source_file"))
    top = (top if top is not None else state.agg(F.max(entity.surrogate).alias(entity.surrogate)))
    top = top.select(F.coalesce(F.col(entity.surrogate), F.lit(0)).cast("bigint").alias("_top"))
    keyed = assign_keys(new_versions.crossJoin(top), entity.surrogate, F.col("_top"),
                        ["valid_from", key]).drop("_top")
    return kept.unionByName(keyed.select(*dim_columns(entity)))


def assign_keys(df: DataFrame, column: str, start: Column, order: Sequence[str],
                buckets: int | None = None) -> DataFrame:
    """Give each row a distinct integer above ``start``.

    Rows are spread over hash buckets of their order columns; a bucket's
    offset is the running total of the smaller buckets' sizes (a window over
    at most ``buckets`` rows), and a row's number within its bucket comes
    from a window per bucket. No step gathers all rows in one task or on
    the driver, and the result is the same on every recomputation.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(n)))
    sizes = b.groupBy("_bucket").count()
    offsets = sizes.select(
        "_bucket",
        (F.sum("count").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.select("_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_bucket").orderBy(*order)
    numbered = b.withColumn("_n", F.row_number().over(w))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(column, (start + F.col("_offset") + F.col("_n")).cast("bigint"))
            .drop("_bucket", "_offset", "_n"))


def change_detect(state: DataFrame, validated: DataFrame, entity: Entity,
                  null_safe: bool = False) -> DataFrame:
    """Keys a run would touch: 'CHANGED' (a tracked column differs from the
    current version) or 'NEW' (no current version); valid source rows only."""
    key = entity.key
    src = validated.where("is_valid_record").alias("s")
    cur = state.where("is_current").alias("c")
    cond = F.col(f"c.{key}") == F.col(f"s.{key}")
    diff = None
    for c in entity.tracked:
        term = (~F.col(f"c.{c}").eqNullSafe(F.col(f"s.{c}")) if null_safe
                else F.coalesce(F.col(f"c.{c}") != F.col(f"s.{c}"), F.lit(False)))
        diff = term if diff is None else diff | term
    changed = src.join(cur, cond & diff, "left_semi").select(key, F.lit("CHANGED").alias("change_type"))
    new = src.join(cur, cond, "left_anti").select(key, F.lit("NEW").alias("change_type"))
    return changed.unionByName(new)
