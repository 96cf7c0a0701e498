-- Harvest, yield and price coverage per commodity label.
WITH rows AS (
  SELECT commodity_desc
      || CASE WHEN class_desc = 'ALL CLASSES' THEN '' ELSE ', ' || class_desc END
      || CASE WHEN util_practice_desc = 'ALL UTILIZATION PRACTICES' THEN '' ELSE ', ' || util_practice_desc END
      AS commodity,
    statisticcat_desc AS stat, prodn_practice_desc, freq_desc, agg_level_desc, domain_desc, value
  FROM survey_records
), priced AS (
  SELECT DISTINCT commodity FROM rows
  WHERE stat = 'PRICE RECEIVED' AND domain_desc = 'TOTAL' AND prodn_practice_desc = 'ALL PRODUCTION PRACTICES'
    AND freq_desc = 'ANNUAL' AND agg_level_desc = 'STATE' AND value IS NOT NULL
    AND NOT regexp_matches(value, '[DNAS|]')
    AND regexp_full_match(trim(replace(value, ',', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND commodity IS NOT NULL
)
SELECT r.commodity,
  bool_or(stat IN ('AREA HARVESTED', 'PRODUCTION')) AS harvest,
  bool_or(stat = 'YIELD') AS yield,
  bool_or(p.commodity IS NOT NULL) AS price
FROM rows r LEFT JOIN priced p ON r.commodity = p.commodity
WHERE domain_desc = 'TOTAL' AND agg_level_desc IN ('STATE', 'COUNTY') AND r.commodity IS NOT NULL
  AND regexp_full_match(trim(replace(value, ',', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
GROUP BY r.commodity
