-- Manifest rows outside tool folders.
SELECT filename, type, location, year, commodity, source_file AS manifest
FROM file_manifest
WHERE NOT list_has_any(string_split(source_file, '/'), ['sql', '.git', 'ext', 'node_modules'])
