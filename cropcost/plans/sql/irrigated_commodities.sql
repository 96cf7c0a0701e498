-- Labels with an explicit irrigated yield or harvested-area record.
SELECT DISTINCT commodity FROM (
  SELECT commodity_desc
      || CASE WHEN class_desc = 'ALL CLASSES' THEN '' ELSE ', ' || class_desc END
      || CASE WHEN util_practice_desc = 'ALL UTILIZATION PRACTICES' THEN '' ELSE ', ' || util_practice_desc END
      AS commodity
  FROM survey_records
  WHERE starts_with(prodn_practice_desc, 'IRRIGATED')
    AND statisticcat_desc IN ('YIELD', 'AREA HARVESTED')
    AND regexp_full_match(trim(replace(value, ',', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
) WHERE commodity IS NOT NULL
