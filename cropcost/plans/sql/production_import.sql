-- Regional budget lines; a missing commodity comes from the file name.
SELECT material, location, phase, operation,
  coalesce(commodity, upper(trim(replace(substr(regexp_replace(regexp_extract(source_file, '[^/]*$'), '\.csv$', ''), 4), '_', ' ')))) AS commodity,
  unit, amount, source_file AS filename
FROM crop_budget_lines
