-- One typed, checked row per trimmed bike_id from its latest raw row, as of 2024-07-03.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (
          PARTITION BY trim(bike_id)
          ORDER BY _loaded_at DESC, (_source_file LIKE '%/incremental/%') DESC,
                   _source_file DESC, _row_number DESC,
                   bike_type DESC NULLS LAST, status DESC NULLS LAST, purchase_date DESC NULLS LAST,
                   last_service_date DESC NULLS LAST, odometer_km DESC NULLS LAST,
                   battery_level DESC NULLS LAST, firmware_version DESC NULLS LAST) AS rn
        FROM bikes WHERE bike_id IS NOT NULL AND trim(bike_id) <> '') WHERE rn = 1
), typed AS (
  SELECT trim(bike_id) AS bike_id, upper(trim(bike_type)) AS bike_type, upper(trim(status)) AS status,
         coalesce(CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(trim(purchase_date), '%Y-%m-%d') AS DATE) END,
                  CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       THEN CAST(try_strptime(trim(purchase_date), '%m/%d/%Y') AS DATE) END,
                  CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
                       THEN CAST(try_strptime(trim(purchase_date), '%d-%b-%Y') AS DATE) END) AS purchase_date,
         coalesce(CASE WHEN regexp_full_match(trim(last_service_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(trim(last_service_date), '%Y-%m-%d') AS DATE) END,
                  CASE WHEN regexp_full_match(trim(last_service_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       THEN CAST(try_strptime(trim(last_service_date), '%m/%d/%Y') AS DATE) END,
                  CASE WHEN regexp_full_match(trim(last_service_date), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
                       THEN CAST(try_strptime(trim(last_service_date), '%d-%b-%Y') AS DATE) END) AS last_service_date,
         CASE WHEN regexp_full_match(trim(odometer_km), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(odometer_km) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) END AS odo,
         CASE WHEN regexp_full_match(trim(battery_level), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(trim(battery_level) AS DECIMAL(38, 10)), 2) AS DECIMAL(5, 2)) END AS battery_level,
         trim(firmware_version) AS firmware_version, _loaded_at, _source_file, _row_number
  FROM latest
)
SELECT bike_id, bike_type, status, purchase_date, last_service_date, abs(odo) AS odometer_km,
       battery_level, firmware_version,
       battery_level BETWEEN 0 AND 100 AS is_valid_battery,
       odo >= 0 AS is_valid_odometer,
       bike_type = 'EBIKE' AS is_ebike,
       NOT coalesce(battery_level NOT BETWEEN 0 AND 100, false) AS is_valid_record,
       CASE WHEN coalesce(battery_level NOT BETWEEN 0 AND 100, false) THEN 'INVALID_BATTERY' END
         AS validation_errors,
       _loaded_at, TIMESTAMP '2024-07-03 00:00:00' AS _validated_at, _source_file, _row_number
FROM typed
