-- State annual prices received, labelled, rounded half up to cents.
SELECT
  state_fips_code AS location,
  CAST(year AS VARCHAR) AS year,
  commodity_desc
    || CASE WHEN class_desc = 'ALL CLASSES' THEN '' ELSE ', ' || class_desc END
    || CASE WHEN util_practice_desc = 'ALL UTILIZATION PRACTICES' THEN '' ELSE ', ' || util_practice_desc END
    AS commodity,
  CAST(ROUND(TRY_CAST(trim(replace(value, ',', '')) AS DECIMAL(38, 10)), 2) AS DECIMAL(10, 2)) AS price,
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
