-- Mean listed price per year against the previous year with quotes.
WITH l AS (SELECT DISTINCT filename, location, year FROM file_manifest WHERE type = 'prices'),
q AS (
  SELECT q.material, q.unit, coalesce(q.location, l.location) AS location,
    CAST(coalesce(q.year, l.year) AS INTEGER) AS year, q.price
  FROM price_quotes q JOIN l ON q.source_file = l.filename
), y AS (
  SELECT material, unit, location, year, avg(price) AS mean_price, count(*) AS quotes
  FROM q WHERE price IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT material, unit, location, year, mean_price, quotes,
  lag(year) OVER w AS prev_year, lag(mean_price) OVER w AS prev_mean_price,
  CASE WHEN lag(mean_price) OVER w <> 0 THEN mean_price / lag(mean_price) OVER w - 1 END AS change
FROM y WINDOW w AS (PARTITION BY material, unit, location ORDER BY year)
