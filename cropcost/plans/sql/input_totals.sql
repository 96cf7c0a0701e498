-- Amount per farm, class, material and unit over listed farms' operation lines.
WITH f AS (
  SELECT authority || '/' || farm AS farm, arg_min(authority, farm_id) AS authority FROM farm_sites GROUP BY 1
), l AS (
  SELECT f.farm, f.authority, o.material, o.unit, o.amount
  FROM operation_lines o JOIN f ON regexp_extract(o.source_file, '^(.*)/[^/]*$', 1) = f.farm
), own AS (
  SELECT authority, material, min(class) AS c FROM material_catalog WHERE authority IS NOT NULL GROUP BY 1, 2
), root AS (
  SELECT material, min(class) AS c FROM material_catalog WHERE authority IS NULL GROUP BY 1
), classed AS (
  SELECT l.farm, CASE WHEN own.material IS NOT NULL THEN own.c ELSE root.c END AS class, l.material, l.unit, l.amount
  FROM l LEFT JOIN own ON own.authority = l.authority AND own.material = l.material
         LEFT JOIN root ON root.material = l.material
)
SELECT farm, class, material, unit, sum(amount) AS amount, count(*) AS lines
FROM classed GROUP BY farm, class, material, unit
