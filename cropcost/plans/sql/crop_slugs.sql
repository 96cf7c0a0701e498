-- Crop names of amount documents with alias and slug.
SELECT DISTINCT crop,
  CASE crop WHEN 'Corn Grain' THEN 'Corn Grains' WHEN 'Lentils' THEN 'Lentil'
            WHEN 'Sugarbeets' THEN 'Sugar Beets' WHEN 'Fescue Seet' THEN 'Fescue Seed' ELSE crop END AS aliased,
  regexp_replace(regexp_replace(crop, '^([^/]*)/', '\1and'), '\s', '_', 'g') AS slug
FROM budget_docs
WHERE collection = 'amounts' AND crop IS NOT NULL
