"""Column expressions: labels, number parsing, paths, dates and units."""
