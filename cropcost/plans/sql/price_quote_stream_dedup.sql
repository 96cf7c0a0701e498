-- Distinct quote contents with load-time bounds, copies and first quote id.
SELECT source_file, material, location, year, price, unit,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS copies,
  arg_min(quote_id, (loaded_at, quote_id)) AS first_quote_id
FROM price_quotes
GROUP BY source_file, material, location, year, price, unit
