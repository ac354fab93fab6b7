-- Each latest rental with its bike's latest raw row, trimmed and unconverted.
WITH latest AS (
  SELECT trim(rental_id) AS rental_id, trim(bike_id) AS bike_id
  FROM (SELECT *, row_number() OVER (
          PARTITION BY trim(rental_id)
          ORDER BY _loaded_at DESC, (_source_file LIKE '%/incremental/%') DESC,
                   _source_file DESC, _row_number DESC,
                   user_id DESC NULLS LAST, bike_id DESC NULLS LAST, start_station_id DESC NULLS LAST,
                   end_station_id DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC NULLS LAST,
                   duration_sec DESC NULLS LAST, distance_km DESC NULLS LAST, price DESC NULLS LAST,
                   plan_type DESC NULLS LAST, channel DESC NULLS LAST, device_info DESC NULLS LAST,
                   start_gps DESC NULLS LAST, end_gps DESC NULLS LAST, is_flagged DESC NULLS LAST) AS rn
        FROM rentals WHERE rental_id IS NOT NULL AND trim(rental_id) <> '') WHERE rn = 1
), bike AS (
  SELECT trim(bike_id) AS k, trim(bike_type) AS bike_type, trim(battery_level) AS battery_level,
         trim(status) AS status
  FROM (SELECT *, row_number() OVER (
          PARTITION BY trim(bike_id)
          ORDER BY _loaded_at DESC, (_source_file LIKE '%/incremental/%') DESC,
                   _source_file DESC, _row_number DESC,
                   bike_type DESC NULLS LAST, status DESC NULLS LAST, purchase_date DESC NULLS LAST,
                   last_service_date DESC NULLS LAST, odometer_km DESC NULLS LAST,
                   battery_level DESC NULLS LAST, firmware_version DESC NULLS LAST) AS rn
        FROM bikes WHERE bike_id IS NOT NULL) WHERE rn = 1
)
SELECT l.rental_id, l.bike_id, b.bike_type, b.battery_level, b.status
FROM latest l LEFT JOIN bike b ON b.k = l.bike_id
