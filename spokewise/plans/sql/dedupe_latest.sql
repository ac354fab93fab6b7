-- Latest raw rental row per trimmed key; ties by incremental over master, file, row.
SELECT trim(rental_id) AS rental_id, user_id, bike_id, start_station_id, end_station_id,
       start_time, end_time, duration_sec, distance_km, price, plan_type, channel,
       device_info, start_gps, end_gps, is_flagged, _loaded_at, _source_file, _row_number
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY trim(rental_id)
           ORDER BY _loaded_at DESC, (_source_file LIKE '%/incremental/%') DESC,
                    _source_file DESC, _row_number DESC,
                   user_id DESC NULLS LAST, bike_id DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC NULLS LAST, duration_sec DESC NULLS LAST, distance_km DESC NULLS LAST, price DESC NULLS LAST, plan_type DESC NULLS LAST, channel DESC NULLS LAST, device_info DESC NULLS LAST, start_gps DESC NULLS LAST, end_gps DESC NULLS LAST, is_flagged DESC NULLS LAST) AS rn
  FROM rentals
  WHERE rental_id IS NOT NULL AND trim(rental_id) <> ''
) WHERE rn = 1
