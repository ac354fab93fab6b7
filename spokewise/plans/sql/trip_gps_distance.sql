-- Haversine km (radius 6371, 3 places) between the two GPS texts of each latest rental.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (
          PARTITION BY trim(rental_id)
          ORDER BY _loaded_at DESC, (_source_file LIKE '%/incremental/%') DESC,
                   _source_file DESC, _row_number DESC,
                   user_id DESC NULLS LAST, bike_id DESC NULLS LAST, start_station_id DESC NULLS LAST,
                   end_station_id DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC NULLS LAST,
                   duration_sec DESC NULLS LAST, distance_km DESC NULLS LAST, price DESC NULLS LAST,
                   plan_type DESC NULLS LAST, channel DESC NULLS LAST, device_info DESC NULLS LAST,
                   start_gps DESC NULLS LAST, end_gps DESC NULLS LAST, is_flagged DESC NULLS LAST) AS rn
        FROM rentals WHERE rental_id IS NOT NULL AND trim(rental_id) <> '') WHERE rn = 1
), parts AS (
  SELECT trim(rental_id) AS rental_id,
         trim(start_gps) AS s, string_split(trim(start_gps), ',') AS sp,
         trim(end_gps) AS e, string_split(trim(end_gps), ',') AS ep
  FROM latest
), nums AS (
  SELECT *,
         TRY_CAST(nullif(regexp_extract(trim(sp[1]), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS la1,
         TRY_CAST(nullif(regexp_extract(trim(sp[2]), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS lo1,
         TRY_CAST(nullif(regexp_extract(trim(ep[1]), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS la2,
         TRY_CAST(nullif(regexp_extract(trim(ep[2]), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS lo2
  FROM parts
), a AS (
  SELECT *, least(greatest(pow(sin(radians(la2 - la1) / 2), 2)
                           + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2),
                           0), 1) AS h
  FROM nums
)
SELECT rental_id,
       CASE WHEN s <> '' AND e <> '' AND len(sp) = 2 AND len(ep) = 2 AND la1 IS NOT NULL
                 AND lo1 IS NOT NULL AND la2 IS NOT NULL AND lo2 IS NOT NULL
            THEN round(2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)), 3) END AS gps_distance_km
FROM a
