-- Value profile per commodity, statistic, level and year.
WITH v AS (
  SELECT commodity_desc, statisticcat_desc, agg_level_desc, year, value,
    coalesce(regexp_full_match(trim(replace(value, ',', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false) AS r,
    trim(value) AS c
  FROM survey_records
  WHERE year IS NULL OR year <> 'year'
)
SELECT commodity_desc, statisticcat_desc, agg_level_desc, year,
  COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE r) AS readable,
  COUNT(*) FILTER (WHERE NOT r AND c = '(D)') AS d,
  COUNT(*) FILTER (WHERE NOT r AND c = '(NA)') AS na,
  COUNT(*) FILTER (WHERE NOT r AND c = '(S)') AS s,
  COUNT(*) FILTER (WHERE NOT r AND c = '(Z)') AS z,
  COUNT(*) FILTER (WHERE NOT r AND c = '(X)') AS x,
  COUNT(*) FILTER (WHERE NOT r AND NOT coalesce(c IN ('(D)', '(NA)', '(S)', '(Z)', '(X)'), false)
                    AND (value IS NULL OR value = '')) AS missing,
  COUNT(*) FILTER (WHERE NOT r AND NOT coalesce(c IN ('(D)', '(NA)', '(S)', '(Z)', '(X)'), false)
                    AND NOT (value IS NULL OR value = '')) AS other
FROM v
GROUP BY commodity_desc, statisticcat_desc, agg_level_desc, year
