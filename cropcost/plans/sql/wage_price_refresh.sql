-- Price rows without the 2009 wage codes, plus fresh wage prices.
SELECT material, location, CAST(year AS INTEGER) AS year, price, unit, split_part(source_file, '/', 1) AS authority
FROM price_quotes
WHERE NOT coalesce(material IN ('oes452091', 'oes452092', 'oes533032') AND year = 2009, false)
UNION ALL
SELECT DISTINCT material, location, year, price, unit, authority FROM (
  SELECT 'oes452091' AS material, county AS location, 2009 AS year, avg_hourly_pay * 1.3 AS price, 'hr' AS unit, 'unk' AS authority FROM wage_records
  UNION ALL SELECT 'oes452092', county, 2009, avg_hourly_pay * 1.0, 'hr', 'unk' FROM wage_records
  UNION ALL SELECT 'oes533032', county, 2009, avg_hourly_pay * 1.3, 'hr', 'unk' FROM wage_records
)
