-- State yields, one column per irrigation practice.
WITH base AS (
  SELECT
    commodity_desc
      || CASE WHEN class_desc = 'ALL CLASSES' THEN '' ELSE ', ' || class_desc END
      || CASE WHEN util_practice_desc = 'ALL UTILIZATION PRACTICES' THEN '' ELSE ', ' || util_practice_desc END
      AS commodity,
    state_fips_code AS location, TRY_CAST(year AS INTEGER) AS year, unit_desc AS unit,
    prodn_practice_desc AS p,
    TRY_CAST(trim(replace(value, ',', '')) AS DOUBLE) AS v
  FROM survey_records
  WHERE domain_desc = 'TOTAL' AND freq_desc = 'ANNUAL' AND reference_period_desc = 'YEAR'
    AND statisticcat_desc = 'YIELD' AND agg_level_desc = 'STATE'
    AND regexp_full_match(trim(replace(value, ',', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND prodn_practice_desc IN ('IRRIGATED', 'IRRIGATED, ENTIRE CROP', 'IRRIGATED, PART OF CROP',
                                'NON-IRRIGATED', 'IRRIGATED, NONE OF CROP', 'ALL PRODUCTION PRACTICES')
)
SELECT commodity, location, year, unit,
  avg(v) FILTER (WHERE p IN ('IRRIGATED', 'IRRIGATED, ENTIRE CROP')) AS irrigated,
  avg(v) FILTER (WHERE p = 'IRRIGATED, PART OF CROP') AS partial,
  avg(v) FILTER (WHERE p IN ('NON-IRRIGATED', 'IRRIGATED, NONE OF CROP')) AS "none",
  avg(v) FILTER (WHERE p = 'ALL PRODUCTION PRACTICES') AS unspecified
FROM base
GROUP BY commodity, location, year, unit
