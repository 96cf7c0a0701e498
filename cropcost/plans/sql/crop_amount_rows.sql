-- Current amount documents as regional production rows, for known states.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY
      modified_at DESC NULLS LAST, value DESC NULLS LAST, item DESC NULLS LAST, unit DESC NULLS LAST,
      state DESC NULLS LAST, crop DESC NULLS LAST, budget DESC NULLS LAST, collection DESC NULLS LAST) AS r
    FROM budget_docs
  ) WHERE r = 1
), st AS (SELECT state, min(state_abbr) AS abbr FROM state_profiles GROUP BY state)
SELECT c.doc_id, c.budget, regexp_replace(c.crop, '^([^/]*)/', '\1and') AS crop, c.item, st.abbr AS location,
  c.unit, c.value AS amount
FROM cur c JOIN st ON c.state = st.state
WHERE c.collection = 'amounts'
