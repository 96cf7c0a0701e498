-- Least-squares wage line per state and labor type.
SELECT state_fips, labor_type,
  CASE WHEN var_pop(x) = 0 THEN 0 ELSE regr_slope(y, x) END AS m,
  CASE WHEN var_pop(x) = 0 THEN avg(y) ELSE regr_intercept(y, x) END AS b,
  count(*) AS n
FROM (
  SELECT substr(area_fips, 1, 2) AS state_fips, industry_code AS labor_type,
    CAST(year AS DOUBLE) AS x, CAST(avg_hourly_pay AS DOUBLE) AS y
  FROM wage_records WHERE avg_hourly_pay IS NOT NULL
) GROUP BY state_fips, labor_type
