-- Normalized farm codes with district, state code, tax and limits.
WITH f AS (
  SELECT farm_id,
    CASE WHEN regexp_full_match(trim(location), '[0-9]{4}') THEN lpad(trim(location), 5, '0')
         WHEN regexp_full_match(trim(location), '[0-9]') THEN lpad(trim(location), 2, '0')
         ELSE trim(location) END AS fips
  FROM farm_sites
), g AS (
  SELECT farm_id, fips, CASE WHEN regexp_full_match(fips, '[0-9]{2}|[0-9]{5}') THEN substr(fips, 1, 2) END AS state_fips FROM f
), s AS (
  SELECT CASE WHEN length(trim(state_fips)) >= 2 THEN trim(state_fips) ELSE lpad(trim(state_fips), 2, '0') END AS state_fips,
    min((state_abbr, sales_tax, length, width, gvw)) AS r
  FROM state_profiles GROUP BY 1
), d AS (
  SELECT state_fips_code || county_code AS fips, min(state_fips_code || 'ag' || asd_code) AS adc
  FROM survey_records WHERE agg_level_desc = 'COUNTY' GROUP BY 1
)
SELECT g.farm_id, g.fips, g.state_fips, s.r[1] AS state_abbr,
  CASE WHEN length(g.fips) = 5 THEN d.adc END AS adc,
  CAST(s.r[2] AS DOUBLE) AS sales_tax, CAST(s.r[3] AS DOUBLE) AS length, CAST(s.r[4] AS DOUBLE) AS width,
  CAST(s.r[5] AS DOUBLE) AS gvw
FROM g LEFT JOIN s ON s.state_fips = g.state_fips LEFT JOIN d ON d.fips = g.fips
