-- Whether each latest rental's trimmed bike and start station ids occur in the raw tables.
WITH latest AS (
  SELECT trim(rental_id) AS rental_id, trim(bike_id) AS bike_id, trim(start_station_id) AS station_id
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
)
SELECT rental_id,
       EXISTS (SELECT 1 FROM bikes b WHERE trim(b.bike_id) = l.bike_id) AS has_matching_bike,
       EXISTS (SELECT 1 FROM stations s WHERE trim(s.station_id) = l.station_id) AS has_matching_station
FROM latest l
