-- Catalog files that contributed rows, with base name and folder.
WITH p AS (
  SELECT DISTINCT path FROM (
    SELECT source_file AS path FROM material_catalog
    UNION ALL SELECT source_file FROM material_requirements
    UNION ALL SELECT source_file FROM price_quotes
  )
)
SELECT regexp_extract(path, '[^/]*$') AS name, regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, path
FROM p
WHERE regexp_extract(path, '[^/]*$') IN ('materials.csv', 'material_requirements.csv')
   OR list_bool_or(list_transform(string_split(path, '/'), lambda x: starts_with(x, 'prices')))
