-- One typed, checked row per trimmed station_id from its latest raw row, as of 2024-07-03.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (
          PARTITION BY trim(station_id)
          ORDER BY _loaded_at DESC, (_source_file LIKE '%/incremental/%') DESC,
                   _source_file DESC, _row_number DESC,
                   station_name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
                   capacity DESC NULLS LAST, neighborhood DESC NULLS LAST, city_zone DESC NULLS LAST,
                   install_date DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM stations WHERE station_id IS NOT NULL AND trim(station_id) <> '') WHERE rn = 1
), typed AS (
  SELECT trim(station_id) AS station_id, trim(station_name) AS station_name,
         CASE WHEN regexp_full_match(trim(latitude), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(latitude) AS DECIMAL(38, 10)), 6) AS DECIMAL(10, 6)) END AS latitude,
         CASE WHEN regexp_full_match(trim(longitude), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(longitude) AS DECIMAL(38, 10)), 6) AS DECIMAL(10, 6)) END AS longitude,
         CASE WHEN regexp_full_match(trim(capacity), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(capacity) AS DECIMAL(38, 10)), 0) AS INTEGER) END AS capacity,
         trim(neighborhood) AS neighborhood, trim(city_zone) AS city_zone,
         coalesce(CASE WHEN regexp_full_match(trim(install_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(trim(install_date), '%Y-%m-%d') AS DATE) END,
                  CASE WHEN regexp_full_match(trim(install_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       THEN CAST(try_strptime(trim(install_date), '%m/%d/%Y') AS DATE) END,
                  CASE WHEN regexp_full_match(trim(install_date), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
                       THEN CAST(try_strptime(trim(install_date), '%d-%b-%Y') AS DATE) END) AS install_date,
         upper(trim(status)) AS status, _loaded_at, _source_file, _row_number
  FROM latest
)
SELECT station_id, station_name, latitude, longitude, capacity, neighborhood, city_zone,
       install_date, status,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL
            ELSE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 END AS is_valid_gps,
       CASE WHEN capacity IS NULL THEN NULL ELSE capacity > 0 END AS is_valid_capacity,
       NOT coalesce(latitude NOT BETWEEN -90 AND 90, false)
         AND NOT coalesce(longitude NOT BETWEEN -180 AND 180, false) AS is_valid_record,
       CASE WHEN coalesce(latitude NOT BETWEEN -90 AND 90, false) THEN 'INVALID_LATITUDE'
            WHEN coalesce(longitude NOT BETWEEN -180 AND 180, false) THEN 'INVALID_LONGITUDE' END
         AS validation_errors,
       _loaded_at, TIMESTAMP '2024-07-03 00:00:00' AS _validated_at, _source_file, _row_number
FROM typed
