-- Quotes of per-state price files.
SELECT material, location, CAST(year AS INTEGER) AS year, price, unit, source_file AS filename
FROM price_quotes
WHERE regexp_full_match(regexp_extract(source_file, '[^/]*$'), '.{2}-prices\.csv')
