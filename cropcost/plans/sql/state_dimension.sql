-- State name, two-digit FIPS code and postal abbreviation.
SELECT trim(state) AS name,
  CASE WHEN length(trim(state_fips)) >= 2 THEN trim(state_fips) ELSE lpad(trim(state_fips), 2, '0') END AS fips,
  state_abbr AS abbr
FROM state_profiles
