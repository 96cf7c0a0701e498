-- Quotes of listed price files, with the listing's place and year when missing.
WITH l AS (SELECT DISTINCT filename, location, year FROM file_manifest WHERE type = 'prices')
SELECT q.quote_id, l.filename AS price_file, split_part(l.filename, '/', 1) AS authority,
  q.material, q.price, q.unit,
  coalesce(q.location, l.location) AS location,
  CAST(coalesce(q.year, l.year) AS INTEGER) AS year
FROM price_quotes q JOIN l ON q.source_file = l.filename
