-- Shortest loop back to each material in an authority's requirement graph.
WITH RECURSIVE e AS (
  SELECT DISTINCT authority, material, requires FROM material_requirements
), walk(authority, start, node, dist, path) AS (
  SELECT authority, material, requires, 1, [material, requires] FROM e
  UNION ALL
  SELECT w.authority, w.start, e.requires, w.dist + 1, list_append(w.path, e.requires)
  FROM walk w JOIN e ON w.authority IS NOT DISTINCT FROM e.authority AND w.node = e.material
  WHERE w.node <> w.start AND (e.requires = w.start OR NOT list_contains(w.path, e.requires))
)
SELECT authority, start AS material, CAST(min(dist) AS INTEGER) AS cycle_length
FROM walk WHERE node = start GROUP BY authority, start
