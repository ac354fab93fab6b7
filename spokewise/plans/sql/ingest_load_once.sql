-- Landed data files whose path was never loaded into the raw table of its first segment.
WITH files AS (
  SELECT path, split_part(path, '/', 1) AS entity, max(modified_at) AS modified_at,
         CAST(count(*) AS BIGINT) AS line_count
  FROM landed_lines
  WHERE path LIKE '%.csv' OR path LIKE '%.csv.gz' OR path LIKE '%.ndjson' OR path LIKE '%.json'
  GROUP BY path
), loaded AS (
  SELECT 'stations' AS entity, _source_file AS path FROM stations
  UNION SELECT 'bikes', _source_file FROM bikes
  UNION SELECT 'riders', _source_file FROM riders
  UNION SELECT 'rentals', _source_file FROM rentals
)
SELECT f.path, f.entity, f.modified_at, f.line_count
FROM files f
WHERE NOT EXISTS (SELECT 1 FROM loaded d WHERE d.entity = f.entity AND d.path = f.path)
