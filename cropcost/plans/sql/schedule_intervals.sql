-- Start, months, days and exclusive end of each schedule row.
WITH p AS (
  SELECT source_file, CAST(start AS DATE) AS start, operation,
    regexp_matches(lower(trim(duration)), '^([0-9]+)\s+([a-z]+)$') AS ok,
    TRY_CAST(regexp_extract(lower(trim(duration)), '^([0-9]+)\s+([a-z]+)$', 1) AS INTEGER) AS n,
    regexp_extract(lower(trim(duration)), '^([0-9]+)\s+([a-z]+)$', 2) AS u
  FROM schedule_entries
), m AS (
  SELECT source_file, start, operation,
    CASE WHEN NOT coalesce(ok, false) THEN NULL
         WHEN u IN ('mon', 'mons', 'month', 'months') THEN n
         WHEN u IN ('yr', 'yrs', 'year', 'years') THEN n * 12
         WHEN u IN ('day', 'days') THEN 0 END AS months,
    CASE WHEN NOT coalesce(ok, false) THEN NULL
         WHEN u IN ('mon', 'mons', 'month', 'months', 'yr', 'yrs', 'year', 'years') THEN 0
         WHEN u IN ('day', 'days') THEN n END AS days
  FROM p
)
SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS farm, start, months, days,
  CAST(start + to_months(months) + to_days(days) AS DATE) AS end_date, operation
FROM m
