-- Battery text read by its longest leading number, in [0, 100]; latest row per bike.
WITH latest AS (
  SELECT trim(bike_id) AS bike_id, battery_level
  FROM (SELECT *, row_number() OVER (
          PARTITION BY trim(bike_id)
          ORDER BY _loaded_at DESC, (_source_file LIKE '%/incremental/%') DESC,
                   _source_file DESC, _row_number DESC,
                   bike_type DESC NULLS LAST, status DESC NULLS LAST, purchase_date DESC NULLS LAST,
                   last_service_date DESC NULLS LAST, odometer_km DESC NULLS LAST,
                   battery_level DESC NULLS LAST, firmware_version DESC NULLS LAST) AS rn
        FROM bikes WHERE bike_id IS NOT NULL AND trim(bike_id) <> '') WHERE rn = 1
)
SELECT bike_id,
       coalesce(TRY_CAST(nullif(regexp_extract(battery_level,
                  '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE)
                BETWEEN 0 AND 100, false) AS battery_ok
FROM latest
