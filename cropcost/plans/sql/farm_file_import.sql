-- Schedule and operation rows per listed farm.
WITH k AS (SELECT DISTINCT authority || '/' || farm AS farm FROM farm_sites),
s AS (SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS farm, count(*) AS n FROM schedule_entries GROUP BY 1),
o AS (SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS farm, count(*) AS n FROM operation_lines GROUP BY 1)
SELECT k.farm, coalesce(s.n, 0) AS schedule_rows, coalesce(o.n, 0) AS operation_rows,
  coalesce(s.n, 0) = 0 OR coalesce(o.n, 0) = 0 AS missing
FROM k LEFT JOIN s ON s.farm = k.farm LEFT JOIN o ON o.farm = k.farm
