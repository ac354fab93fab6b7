"""Role-based masking and row filtering.

A login's role comes from the role mapping: MANAGER wins over ANALYST, then
OPS; any other login has no rule, sees masked values and no filtered rows.
Policies wrap the base tables *before* any join or user filter, so nothing
downstream can probe an unmasked value. These produce role-specific
datasets; they are not access control against someone who can read the
files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from spokewise.functions.parsing import plain_decimal

MANAGER, ANALYST, OPS = "MANAGER", "ANALYST", "OPS"
ROLE_PRIORITY = (MANAGER, ANALYST, OPS)
MASK = "****"
GPS_MASK = "0.000000,0.000000"


@dataclass(frozen=True)
class Viewer:
    login: str
    role: str | None                      # None: a role with no rule
    regions: tuple[str, ...] = field(default=())
    zones: tuple[str, ...] = field(default=())

    @property
    def sees_all(self) -> bool:
        return self.role in (MANAGER, ANALYST)


def login_roles(role_map: DataFrame) -> DataFrame:
    """One row per distinct login with its winning role (NULL when none applies)."""
    rank = F.when(F.col("role_type") == MANAGER, 1).when(F.col("role_type") == ANALYST, 2) \
        .when(F.col("role_type") == OPS, 3)
    best = role_map.groupBy("user_name").agg(F.min(rank).alias("_r"))
    return best.select("user_name", F.when(F.col("_r") == 1, MANAGER).when(F.col("_r") == 2, ANALYST)
                       .when(F.col("_r") == 3, OPS).alias("role"))


def ops_scopes(role_map: DataFrame) -> DataFrame:
    """Distinct (login, mapped_region, mapped_zone) of OPS rows of OPS logins."""
    roles = login_roles(role_map).where(F.col("role") == OPS).select("user_name")
    return (role_map.where(F.col("role_type") == OPS)
            .join(roles, "user_name", "left_semi")
            .select("user_name", "mapped_region", "mapped_zone").distinct())


def resolve_viewer(role_map: DataFrame, login: str) -> Viewer:
    """Resolve one login's role and scope on the driver (a handful of rows)."""
    rows = role_map.where(F.col("user_name") == login).select(
        "role_type", "mapped_region", "mapped_zone").collect()
    roles = {r["role_type"] for r in rows}
    role = next((r for r in ROLE_PRIORITY if r in roles), None)
    ops_rows = [r for r in rows if r["role_type"] == OPS] if role == OPS else []
    regions = tuple(sorted({r["mapped_region"] for r in ops_rows if r["mapped_region"] is not None}))
    zones = tuple(sorted({r["mapped_zone"] for r in ops_rows if r["mapped_zone"] is not None}))
    return Viewer(login, role, regions, zones)


# ------------------------------------------------------------------ masks

def mask_email(email: Column, role: str | None) -> Column:
    if role == MANAGER:
        return email
    if role == ANALYST:
        return F.when(email.isNotNull(), F.concat(F.substring(email, 1, 1), F.lit("****@"),
                                                  F.split_part(email, F.lit("@"), F.lit(2))))
    return F.lit(MASK)


def mask_phone(phone: Column, role: str | None) -> Column:
    if role == MANAGER:
        return phone
    if role == ANALYST:
        digits = F.regexp_replace(phone, "[^0-9]", "")
        return F.when(phone.isNotNull(), F.concat(F.lit(MASK), F.right(digits, F.lit(4))))
    return F.lit(MASK)


def _two_places(part: Column) -> Column:
    return F.round(plain_decimal(part, 38, 18), 2).cast("decimal(38,2)").cast("string")


def mask_gps(gps: Column, role: str | None) -> Column:
    if role == MANAGER:
        return gps
    if role == ANALYST:
        lat = _two_places(F.split_part(gps, F.lit(","), F.lit(1)))
        lon = _two_places(F.split_part(gps, F.lit(","), F.lit(2)))
        return F.when(gps.isNotNull(), F.concat(lat, F.lit(","), lon))
    return F.lit(GPS_MASK)


def mask_coordinate(value: Column, role: str | None) -> Column:
    if role in (MANAGER, ANALYST):
        return value
    return F.lit(0).cast("decimal(10,6)")


# ---------------------------------------------------------- row policies

def _nothing(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def visible_stations(dim_stations: DataFrame, viewer: Viewer) -> DataFrame:
    """Station versions whose own zone is one of the viewer's zones (ops)."""
    if viewer.sees_all:
        return dim_stations
    if viewer.role == OPS and viewer.zones:
        return dim_stations.where(F.col("city_zone").isin(*viewer.zones))
    return _nothing(dim_stations)


def visible_riders(dim_riders: DataFrame, viewer: Viewer) -> DataFrame:
    """Rider versions in one of the viewer's regions (ops)."""
    if viewer.sees_all:
        return dim_riders
    if viewer.role == OPS and viewer.regions:
        return dim_riders.where(F.col("region").isin(*viewer.regions))
    return _nothing(dim_riders)


def visible_rentals(fact: DataFrame, dim_stations: DataFrame, viewer: Viewer) -> DataFrame:
    """Fact rows whose start station is currently in one of the viewer's zones (ops)."""
    if viewer.sees_all:
        return fact
    if viewer.role == OPS and viewer.zones:
        zone_stations = dim_stations.where(
            F.col("is_current") & F.col("city_zone").isin(*viewer.zones)).select(
            F.col("station_id").alias("_sid"))
        return fact.join(zone_stations, fact["start_station_id"] == zone_stations["_sid"], "left_semi")
    return _nothing(fact)


def row_policy_rentals(fact: DataFrame, dim_stations: DataFrame, role_map: DataFrame) -> DataFrame:
    """(login, rental_id) for every fact row each login may see."""
    roles = login_roles(role_map)
    open_logins = roles.where(F.col("role").isin(MANAGER, ANALYST)).select("user_name")
    everyone = open_logins.crossJoin(fact.select("rental_id"))
    scopes = ops_scopes(role_map).where(F.col("mapped_zone").isNotNull()) \
        .select("user_name", "mapped_zone").distinct()
    cur = dim_stations.where("is_current").select(F.col("station_id").alias("_sid"), "city_zone")
    zoned = fact.select("rental_id", "start_station_id").join(
        cur, F.col("start_station_id") == F.col("_sid"))
    ops = zoned.join(scopes, zoned["city_zone"] == scopes["mapped_zone"]) \
        .select("user_name", "rental_id").distinct()
    return everyone.unionByName(ops)


def _row_policy_versions(dim: DataFrame, key: str, column: str, scope_column: str,
                         role_map: DataFrame) -> DataFrame:
    roles = login_roles(role_map)
    open_logins = roles.where(F.col("role").isin(MANAGER, ANALYST)).select("user_name")
    versions = dim.select(key, "valid_from", column)
    everyone = open_logins.crossJoin(versions.select(key, "valid_from"))
    scopes = ops_scopes(role_map).where(F.col(scope_column).isNotNull()) \
        .select("user_name", scope_column).distinct()
    ops = versions.join(scopes, versions[column] == scopes[scope_column]) \
        .select("user_name", key, "valid_from")
    return everyone.unionByName(ops)


def row_policy_stations(dim_stations: DataFrame, role_map: DataFrame) -> DataFrame:
    return _row_policy_versions(dim_stations, "station_id", "city_zone", "mapped_zone", role_map)


def row_policy_riders(dim_riders: DataFrame, role_map: DataFrame) -> DataFrame:
    return _row_policy_versions(dim_riders, "user_id", "region", "mapped_region", role_map)


# --------------------------------------------------------- governed star

@dataclass
class GovernedStar:
    fact: DataFrame
    dim_riders: DataFrame
    dim_bikes: DataFrame
    dim_stations: DataFrame


def governed(fact: DataFrame, dim_riders: DataFrame, dim_bikes: DataFrame,
             dim_stations: DataFrame, viewer: Viewer) -> GovernedStar:
    """Base tables as ``viewer`` sees them: row policies first, then masks.

    The rental policy reads the unmasked station dimension (zone membership
    is the policy's own input); everything returned is filtered and masked.
    """
    role = viewer.role
    fact_rows = visible_rentals(fact, dim_stations, viewer)
    fact_rows = fact_rows.withColumns({
        "start_gps": mask_gps(F.col("start_gps"), role),
        "end_gps": mask_gps(F.col("end_gps"), role)})
    riders = visible_riders(dim_riders, viewer).withColumns({
        "email": mask_email(F.col("email"), role),
        "phone": mask_phone(F.col("phone"), role)})
    stations = visible_stations(dim_stations, viewer).withColumns({
        "latitude": mask_coordinate(F.col("latitude"), role),
        "longitude": mask_coordinate(F.col("longitude"), role)})
    return GovernedStar(fact_rows, riders, dim_bikes, stations)
