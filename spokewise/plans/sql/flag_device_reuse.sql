-- Brute force: another rider on the same device within 24 hour boundaries.
WITH latest AS (
  SELECT trim(rental_id) AS rental_id, trim(device_info) AS dev, trim(user_id) AS usr,
         CASE WHEN regexp_full_match(trim(start_time),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(substr(trim(start_time), 1, 10) || ' ' || substr(trim(start_time), 12, 8) AS TIMESTAMP)
         END AS ts
  FROM (SELECT *, row_number() OVER (
          PARTITION BY trim(rental_id)
          ORDER BY _loaded_at DESC, (_source_file LIKE '%/incremental/%') DESC,
                   _source_file DESC, _row_number DESC,
                   user_id DESC NULLS LAST, bike_id DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC NULLS LAST, duration_sec DESC NULLS LAST, distance_km DESC NULLS LAST, price DESC NULLS LAST, plan_type DESC NULLS LAST, channel DESC NULLS LAST, device_info DESC NULLS LAST, start_gps DESC NULLS LAST, end_gps DESC NULLS LAST, is_flagged DESC NULLS LAST) AS rn
        FROM rentals WHERE rental_id IS NOT NULL AND trim(rental_id) <> '') WHERE rn = 1
), hours AS (
  SELECT *, CAST(epoch(date_trunc('hour', ts)) / 3600 AS BIGINT) AS h FROM latest
)
SELECT r.rental_id,
       coalesce(r.dev IS NOT NULL AND r.dev <> '' AND EXISTS (
         SELECT 1 FROM hours s
         WHERE s.dev = r.dev AND s.usr <> r.usr AND s.h IS NOT NULL AND r.h IS NOT NULL
           AND abs(s.h - r.h) <= 24), false) AS flag_device_reuse
FROM hours r
