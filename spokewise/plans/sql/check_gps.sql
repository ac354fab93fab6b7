-- Each GPS text holds exactly two leading numbers, within latitude and longitude range.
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
         TRY_CAST(nullif(regexp_extract(trim(sp[1]), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS s1,
         TRY_CAST(nullif(regexp_extract(trim(sp[2]), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS s2,
         TRY_CAST(nullif(regexp_extract(trim(ep[1]), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS e1,
         TRY_CAST(nullif(regexp_extract(trim(ep[2]), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS e2
  FROM parts
)
SELECT rental_id,
       coalesce(s <> '' AND len(sp) = 2 AND s1 BETWEEN -90 AND 90 AND s2 BETWEEN -180 AND 180, false)
         AS start_gps_ok,
       coalesce(e <> '' AND len(ep) = 2 AND e1 BETWEEN -90 AND 90 AND e2 BETWEEN -180 AND 180, false)
         AS end_gps_ok
FROM nums
