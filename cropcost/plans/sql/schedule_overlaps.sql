-- Overlapping pairs of schedule rows of the same farm, by brute force.
WITH p AS (
  SELECT source_file, CAST(start AS DATE) AS start, operation,
    regexp_matches(lower(trim(duration)), '^([0-9]+)\s+([a-z]+)$') AS ok,
    TRY_CAST(regexp_extract(lower(trim(duration)), '^([0-9]+)\s+([a-z]+)$', 1) AS INTEGER) AS n,
    regexp_extract(lower(trim(duration)), '^([0-9]+)\s+([a-z]+)$', 2) AS u
  FROM schedule_entries
), m AS (
  SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS farm, start, operation,
    CASE WHEN NOT coalesce(ok, false) THEN NULL
         WHEN u IN ('mon', 'mons', 'month', 'months') THEN n
         WHEN u IN ('yr', 'yrs', 'year', 'years') THEN n * 12
         WHEN u IN ('day', 'days') THEN 0 END AS months,
    CASE WHEN NOT coalesce(ok, false) THEN NULL
         WHEN u IN ('mon', 'mons', 'month', 'months', 'yr', 'yrs', 'year', 'years') THEN 0
         WHEN u IN ('day', 'days') THEN n END AS days
  FROM p
), iv AS (
  SELECT farm, start, CAST(start + to_months(months) + to_days(days) AS DATE) AS end_date, operation,
    row_number() OVER () AS rid
  FROM m
), v AS (SELECT * FROM iv WHERE start IS NOT NULL AND end_date IS NOT NULL AND start < end_date),
pr AS (
  SELECT x.farm, x.start AS s1, x.end_date AS e1, x.operation AS o1, y.start AS s2, y.end_date AS e2, y.operation AS o2
  FROM v x JOIN v y ON x.farm = y.farm AND x.rid < y.rid AND x.start < y.end_date AND y.start < x.end_date
), o AS (
  SELECT farm, s1, e1, o1, s2, e2, o2,
    (s1 < s2) OR (s1 = s2 AND e1 < e2) OR (s1 = s2 AND e1 = e2 AND o1 <= o2) AS first_is_a
  FROM pr
)
SELECT farm,
  CASE WHEN first_is_a THEN o1 ELSE o2 END AS a_operation,
  CASE WHEN first_is_a THEN s1 ELSE s2 END AS a_start,
  CASE WHEN first_is_a THEN e1 ELSE e2 END AS a_end,
  CASE WHEN first_is_a THEN o2 ELSE o1 END AS b_operation,
  CASE WHEN first_is_a THEN s2 ELSE s1 END AS b_start,
  CASE WHEN first_is_a THEN e2 ELSE e1 END AS b_end,
  CAST(least(e1, e2) - greatest(s1, s2) AS INTEGER) AS overlap_days
FROM o
