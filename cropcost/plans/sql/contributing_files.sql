-- Source files behind the regional production and price tables.
SELECT DISTINCT 'production' AS table_name, source_file AS filename FROM crop_budget_lines
UNION
SELECT DISTINCT 'price', source_file FROM price_quotes
WHERE regexp_full_match(regexp_extract(source_file, '[^/]*$'), '.{2}-prices\.csv')
