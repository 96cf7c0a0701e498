-- Mean of two-decimal prices per state, commodity and unit, rounded half up,
-- computed in integer cents so that the rounding is exact.
WITH prices AS (
  SELECT
    state_fips_code AS location,
    commodity_desc
      || CASE WHEN class_desc = 'ALL CLASSES' THEN '' ELSE ', ' || class_desc END
      || CASE WHEN util_practice_desc = 'ALL UTILIZATION PRACTICES' THEN '' ELSE ', ' || util_practice_desc END
      AS commodity,
    CAST(ROUND(TRY_CAST(trim(replace(value, ',', '')) AS DECIMAL(38, 10)), 2) * 100 AS BIGINT) AS cents,
    unit_desc AS unit
  FROM survey_records
  WHERE statisticcat_desc = 'PRICE RECEIVED'
    AND domain_desc = 'TOTAL'
    AND prodn_practice_desc = 'ALL PRODUCTION PRACTICES'
    AND freq_desc = 'ANNUAL'
    AND agg_level_desc = 'STATE'
    AND value IS NOT NULL
    AND NOT regexp_matches(value, '[DNAS|]')
    AND regexp_full_match(trim(replace(value, ',', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
), sums AS (
  SELECT location, commodity, unit, SUM(cents) AS s, COUNT(cents) AS n
  FROM prices GROUP BY location, commodity, unit
)
SELECT
  location,
  commodity,
  CAST(CAST(CASE WHEN s >= 0 THEN (2 * s + n) // (2 * n) ELSE -((-2 * s + n) // (2 * n)) END AS DECIMAL(38, 0)) / 100 AS DECIMAL(10, 2)) AS price,
  unit
FROM sums
