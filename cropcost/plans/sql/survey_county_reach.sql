-- Readable county rows and distinct counties per commodity, statistic and year.
SELECT commodity_desc, statisticcat_desc, year,
  COUNT(*) AS rows,
  COUNT(DISTINCT state_fips_code || county_code) AS counties
FROM survey_records
WHERE agg_level_desc = 'COUNTY'
  AND regexp_full_match(trim(replace(value, ',', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
GROUP BY commodity_desc, statisticcat_desc, year
