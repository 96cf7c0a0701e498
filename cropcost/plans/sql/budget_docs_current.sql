-- The winning version of each document.
SELECT doc_id, collection, state, crop, budget, item, unit, value, modified_at FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY
    modified_at DESC NULLS LAST, value DESC NULLS LAST, item DESC NULLS LAST, unit DESC NULLS LAST,
    state DESC NULLS LAST, crop DESC NULLS LAST, budget DESC NULLS LAST, collection DESC NULLS LAST) AS r
  FROM budget_docs
) WHERE r = 1
