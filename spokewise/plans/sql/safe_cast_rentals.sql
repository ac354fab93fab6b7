-- Every raw rental row with strictly parsed times and numbers; NULL when unparseable.
SELECT trim(rental_id) AS rental_id,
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
            THEN TRY_CAST(round(TRY_CAST(trim(duration_sec) AS DECIMAL(38, 10)), 0) AS BIGINT) END
         AS duration_sec,
       CASE WHEN regexp_full_match(trim(distance_km), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(round(TRY_CAST(trim(distance_km) AS DECIMAL(38, 10)), 3) AS DECIMAL(10, 3)) END
         AS distance_km,
       CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(round(TRY_CAST(trim(price) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) END
         AS price,
       _source_file, _row_number, _loaded_at
FROM rentals
