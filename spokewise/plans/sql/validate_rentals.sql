-- Validated rentals with match flags, the six anomaly flags (device and geofence by brute
-- force) and the risk score, as of 2024-07-03.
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
), bike AS (
  SELECT trim(bike_id) AS k, upper(trim(bike_type)) AS bike_type, trim(battery_level) AS battery
  FROM (SELECT *, row_number() OVER (
          PARTITION BY trim(bike_id)
          ORDER BY _loaded_at DESC, (_source_file LIKE '%/incremental/%') DESC,
                   _source_file DESC, _row_number DESC,
                   bike_type DESC NULLS LAST, status DESC NULLS LAST, purchase_date DESC NULLS LAST,
                   last_service_date DESC NULLS LAST, odometer_km DESC NULLS LAST,
                   battery_level DESC NULLS LAST, firmware_version DESC NULLS LAST) AS rn
        FROM bikes WHERE bike_id IS NOT NULL) WHERE rn = 1
), sites AS (
  SELECT DISTINCT
         TRY_CAST(round(TRY_CAST(trim(latitude) AS DECIMAL(38, 10)), 6) AS DECIMAL(38, 6)) AS lat,
         TRY_CAST(round(TRY_CAST(trim(longitude) AS DECIMAL(38, 10)), 6) AS DECIMAL(38, 6)) AS lon
  FROM stations
  WHERE regexp_full_match(trim(latitude), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(longitude), '[+-]?[0-9]+(\.[0-9]+)?')
), typed AS (
  SELECT trim(rental_id) AS rental_id, trim(user_id) AS user_id, trim(bike_id) AS bike_id,
         trim(start_station_id) AS start_station_id, trim(end_station_id) AS end_station_id,
         CASE WHEN regexp_full_match(trim(start_time),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(substr(trim(start_time), 1, 10) || ' ' ||
                            regexp_extract(trim(start_time), '[ T]([0-9:]{8}(\.[0-9]{1,6})?)', 1) AS TIMESTAMP)
         END AS start_time,
         CASE WHEN regexp_full_match(trim(end_time),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(substr(trim(end_time), 1, 10) || ' ' ||
                            regexp_extract(trim(end_time), '[ T]([0-9:]{8}(\.[0-9]{1,6})?)', 1) AS TIMESTAMP)
         END AS end_time,
         CASE WHEN regexp_full_match(trim(duration_sec), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(duration_sec) AS DECIMAL(38, 10)), 0) AS BIGINT) END AS duration_sec,
         CASE WHEN regexp_full_match(trim(distance_km), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(distance_km) AS DECIMAL(38, 10)), 3) AS DECIMAL(10, 3)) END AS dist,
         CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(price) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) END AS prc,
         lower(trim(plan_type)) AS plan_type, lower(trim(channel)) AS channel,
         trim(device_info) AS device_info, trim(start_gps) AS start_gps, trim(end_gps) AS end_gps,
         CASE WHEN is_flagged IS NULL THEN NULL
              ELSE upper(trim(is_flagged)) IN ('Y', 'YES', 'TRUE', '1') END AS is_flagged,
         _loaded_at, _source_file, _row_number
  FROM latest
), gps AS (
  SELECT *,
         string_split(trim(start_gps), ',') AS sp, string_split(trim(end_gps), ',') AS ep,
         TRY_CAST(nullif(regexp_extract(trim(string_split(trim(start_gps), ',')[1]),
             '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS la1,
         TRY_CAST(nullif(regexp_extract(trim(string_split(trim(start_gps), ',')[2]),
             '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS lo1,
         TRY_CAST(nullif(regexp_extract(trim(string_split(trim(end_gps), ',')[1]),
             '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS la2,
         TRY_CAST(nullif(regexp_extract(trim(string_split(trim(end_gps), ',')[2]),
             '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS lo2,
         CASE WHEN regexp_full_match(trim(split_part(start_gps, ',', 1)), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(split_part(start_gps, ',', 1)) AS DECIMAL(38, 10)), 6) AS DECIMAL(38, 6)) END AS plat,
         CASE WHEN regexp_full_match(trim(split_part(start_gps, ',', 2)), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(split_part(start_gps, ',', 2)) AS DECIMAL(38, 10)), 6) AS DECIMAL(38, 6)) END AS plon,
         CAST(epoch(date_trunc('hour', start_time)) / 3600 AS BIGINT) AS h
  FROM typed
), dist AS (
  SELECT *,
         CASE WHEN start_gps <> '' AND end_gps <> '' AND len(sp) = 2 AND len(ep) = 2
                   AND la1 IS NOT NULL AND lo1 IS NOT NULL AND la2 IS NOT NULL AND lo2 IS NOT NULL
              THEN round(2 * 6371.0 * atan2(sqrt(least(greatest(
                     pow(sin(radians(la2 - la1) / 2), 2)
                     + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2), 0), 1)),
                   sqrt(1 - least(greatest(
                     pow(sin(radians(la2 - la1) / 2), 2)
                     + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2), 0), 1))), 3)
         END AS g
  FROM gps
), flagged AS (
  SELECT d.*,
         coalesce(duration_sec < 60, false) AS f1,
         coalesce(dist <> 0 AND abs(CAST(g AS DECIMAL(20, 3)) - dist) > 0.20 * dist, false) AS f2,
         coalesce((SELECT b.bike_type = 'EBIKE'
                          AND CASE WHEN regexp_full_match(b.battery, '[+-]?[0-9]+(\.[0-9]+)?')
                                   THEN round(TRY_CAST(b.battery AS DECIMAL(38, 10)), 2) END = 0
                   FROM bike b WHERE b.k = d.bike_id), false) AS f3,
         coalesce(duration_sec > 0 AND dist * 3600 > 50 * duration_sec, false) AS f4,
         coalesce(d.device_info IS NOT NULL AND d.device_info <> '' AND EXISTS (
           SELECT 1 FROM gps s WHERE s.device_info = d.device_info AND s.user_id <> d.user_id
             AND s.h IS NOT NULL AND d.h IS NOT NULL AND abs(s.h - d.h) <= 24), false) AS f5,
         coalesce(start_gps IS NOT NULL AND start_gps <> '' AND NOT EXISTS (
           SELECT 1 FROM sites s WHERE abs(s.lat - d.plat) < 0.005 AND abs(s.lon - d.plon) < 0.005), false) AS f6
  FROM dist d
)
SELECT rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time,
       duration_sec, abs(dist) AS distance_km, abs(prc) AS price, plan_type, channel, device_info,
       start_gps, end_gps, is_flagged,
       f1 AS flag_ultra_short_trip, f2 AS flag_gps_mismatch, f3 AS flag_zero_battery_ebike,
       f4 AS flag_unrealistic_speed, f5 AS flag_device_reuse, f6 AS flag_outside_geofence,
       CAST(f1::INT + f2::INT + f3::INT + f4::INT + f5::INT + f6::INT AS INTEGER) AS anomaly_score,
       f1::INT + f2::INT + f3::INT + f4::INT + f5::INT + f6::INT >= 2 AS is_high_risk,
       end_time >= start_time AS is_valid_times, dist >= 0 AS is_valid_distance, prc >= 0 AS is_valid_price,
       EXISTS (SELECT 1 FROM bikes b WHERE trim(b.bike_id) = f.bike_id) AS has_matching_bike,
       EXISTS (SELECT 1 FROM stations s WHERE trim(s.station_id) = f.start_station_id) AS has_matching_station,
       NOT coalesce(end_time < start_time, false) AS is_valid_record,
       CASE WHEN end_time < start_time THEN 'END_BEFORE_START' END AS validation_errors,
       _loaded_at, TIMESTAMP '2024-07-03 00:00:00' AS _validated_at, _source_file, _row_number
FROM flagged f
