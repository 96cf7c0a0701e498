-- Irrigated acres, total acres and production in the smallest unit.
WITH base AS (
  SELECT
    commodity_desc
      || CASE WHEN class_desc = 'ALL CLASSES' THEN '' ELSE ', ' || class_desc END
      || CASE WHEN util_practice_desc = 'ALL UTILIZATION PRACTICES' THEN '' ELSE ', ' || util_practice_desc END
      AS commodity,
    CASE WHEN agg_level_desc = 'STATE' THEN state_fips_code ELSE state_fips_code || county_code END AS location,
    TRY_CAST(year AS INTEGER) AS year,
    statisticcat_desc AS stat, prodn_practice_desc AS practice, unit_desc,
    TRY_CAST(trim(replace(value, ',', '')) AS DOUBLE) AS v
  FROM survey_records
  WHERE domain_desc = 'TOTAL' AND freq_desc = 'ANNUAL' AND reference_period_desc = 'YEAR'
    AND agg_level_desc IN ('STATE', 'COUNTY')
    AND regexp_full_match(trim(replace(value, ',', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
), pu AS (
  SELECT commodity, location, year,
    min(unit_desc) FILTER (WHERE stat = 'PRODUCTION' AND practice = 'ALL PRODUCTION PRACTICES' AND unit_desc <> '$') AS unit
  FROM base GROUP BY commodity, location, year
), agg AS (
  SELECT b.commodity, b.location, b.year, pu.unit,
    avg(v) FILTER (WHERE stat = 'AREA HARVESTED' AND practice = 'IRRIGATED') AS irrigated_acres,
    avg(v) FILTER (WHERE stat = 'AREA HARVESTED' AND practice = 'ALL PRODUCTION PRACTICES') AS total_acres,
    avg(v) FILTER (WHERE stat = 'PRODUCTION' AND practice = 'ALL PRODUCTION PRACTICES' AND b.unit_desc = pu.unit) AS total_production
  FROM base b JOIN pu
    ON b.commodity IS NOT DISTINCT FROM pu.commodity AND b.location IS NOT DISTINCT FROM pu.location
   AND b.year IS NOT DISTINCT FROM pu.year
  GROUP BY b.commodity, b.location, b.year, pu.unit
)
SELECT commodity, location, year, total_acres IS NOT NULL AS reported,
  irrigated_acres, total_acres, total_production, unit
FROM agg
WHERE irrigated_acres IS NOT NULL OR total_acres IS NOT NULL OR total_production IS NOT NULL
