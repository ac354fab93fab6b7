-- Every landed path with modification time, lines, bytes and entity.
SELECT path, max(modified_at) AS modified_at, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(octet_length(line)) AS BIGINT) AS byte_count,
       split_part(path, '/', 1) AS entity
FROM landed_lines GROUP BY path
