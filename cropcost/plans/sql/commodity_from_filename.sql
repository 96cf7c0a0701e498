-- File-name commodity of each budget file against the commodities its lines state.
WITH f AS (
  SELECT source_file AS filename,
    upper(trim(replace(substr(regexp_replace(regexp_extract(source_file, '[^/]*$'), '\.csv$', ''), 4), '_', ' '))) AS fc,
    commodity
  FROM crop_budget_lines
)
SELECT filename, fc AS file_commodity,
  coalesce(list_sort(list_distinct(list(commodity) FILTER (WHERE commodity IS NOT NULL))), []) AS stated,
  coalesce(bool_and(commodity = fc) FILTER (WHERE commodity IS NOT NULL), true) AS agrees
FROM f GROUP BY filename, fc
