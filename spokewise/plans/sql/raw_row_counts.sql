-- Row count of each raw table.
SELECT 'stations' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stations
UNION ALL SELECT 'bikes', CAST(count(*) AS BIGINT) FROM bikes
UNION ALL SELECT 'riders', CAST(count(*) AS BIGINT) FROM riders
UNION ALL SELECT 'rentals', CAST(count(*) AS BIGINT) FROM rentals
