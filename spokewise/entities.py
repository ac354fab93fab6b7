"""The four landed entities: columns, length limits, keys and tracked columns.

Raw tables hold every business column as a nullable string plus three
lineage columns. The limits are the raw column lengths a load enforces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LINEAGE = ("_loaded_at", "_source_file", "_row_number")


@dataclass(frozen=True)
class Entity:
    name: str                      # raw table and first landing path segment
    key: str                       # natural key column
    columns: tuple[tuple[str, int], ...]   # (column, max length) in file order
    tracked: tuple[str, ...] = ()  # columns whose change opens a new version
    surrogate: str = ""            # surrogate key column of the dimension

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def limits(self) -> dict[str, int]:
        return dict(self.columns)

    def raw_schema(self, lineage: bool = True) -> T.StructType:
        fields = [T.StructField(c, T.StringType()) for c in self.names]
        if lineage:
            fields += [T.StructField("_loaded_at", T.TimestampNTZType()),
                       T.StructField("_source_file", T.StringType()),
                       T.StructField("_row_number", T.LongType())]
        return T.StructType(fields)


# Column order and raw length limits of each landed file.
STATIONS = Entity(
    "stations", "station_id",
    (("station_id", 50), ("station_name", 200), ("latitude", 30), ("longitude", 30),
     ("capacity", 20), ("neighborhood", 200), ("city_zone", 100), ("install_date", 30),
     ("status", 30)),
    tracked=("station_name", "capacity", "status", "city_zone", "latitude", "longitude"),
    surrogate="sk_station",
)

BIKES = Entity(
    "bikes", "bike_id",
    (("bike_id", 50), ("bike_type", 30), ("status", 30), ("purchase_date", 30),
     ("last_service_date", 30), ("odometer_km", 30), ("battery_level", 20),
     ("firmware_version", 50)),
    tracked=("battery_level", "odometer_km", "last_service_date", "firmware_version", "status"),
    surrogate="sk_bike",
)

RIDERS = Entity(
    "riders", "user_id",
    (("user_id", 50), ("customer_name", 200), ("dob", 30), ("gender", 20), ("email", 255),
     ("phone", 30), ("address", 500), ("city", 100), ("state", 100), ("region", 100),
     ("kyc_status", 30), ("registration_date", 30), ("is_student", 10),
     ("corporate_id", 50)),
    tracked=("email", "phone", "kyc_status", "region", "address"),
    surrogate="sk_user",
)

RENTALS = Entity(
    "rentals", "rental_id",
    (("rental_id", 50), ("user_id", 50), ("bike_id", 50), ("start_station_id", 50),
     ("end_station_id", 50), ("start_time", 50), ("end_time", 50), ("duration_sec", 20),
     ("distance_km", 20), ("price", 20), ("plan_type", 50), ("channel", 30),
     ("device_info", 200), ("start_gps", 100), ("end_gps", 100), ("is_flagged", 10)),
)

ENTITIES = {e.name: e for e in (STATIONS, BIKES, RIDERS, RENTALS)}
DIMENSIONS = (STATIONS, BIKES, RIDERS)
