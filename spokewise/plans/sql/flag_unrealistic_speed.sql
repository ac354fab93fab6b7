-- Reported km × 3600 above 50 × seconds, duration rounded to whole seconds, exact decimals.
WITH latest AS (
  SELECT trim(rental_id) AS rental_id, trim(duration_sec) AS d, trim(distance_km) AS km
  FROM (SELECT *, row_number() OVER (
          PARTITION BY trim(rental_id)
          ORDER BY _loaded_at DESC, (_source_file LIKE '%/incremental/%') DESC,
                   _source_file DESC, _row_number DESC,
                   user_id DESC NULLS LAST, bike_id DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC NULLS LAST, duration_sec DESC NULLS LAST, distance_km DESC NULLS LAST, price DESC NULLS LAST, plan_type DESC NULLS LAST, channel DESC NULLS LAST, device_info DESC NULLS LAST, start_gps DESC NULLS LAST, end_gps DESC NULLS LAST, is_flagged DESC NULLS LAST) AS rn
        FROM rentals WHERE rental_id IS NOT NULL AND trim(rental_id) <> '') WHERE rn = 1
), typed AS (
  SELECT rental_id,
         CASE WHEN regexp_full_match(d, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN round(TRY_CAST(d AS DECIMAL(38, 10)), 0) END AS sec,
         CASE WHEN regexp_full_match(km, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(km AS DECIMAL(38, 10)), 3) AS DECIMAL(10, 3)) END AS dist
  FROM latest
)
SELECT rental_id, coalesce(sec > 0 AND dist * 3600 > 50 * sec, false) AS flag_unrealistic_speed
FROM typed
