-- Every unit of both landing tables, named by the largest text of its name tag.
WITH l AS (
  SELECT unit_id, var_id, measure FROM scada_landing
  UNION ALL SELECT unit_id, var_id, measure FROM identity_landing
)
SELECT unit_id AS well_id, max(measure) FILTER (var_id = 306) AS nombre_pozo
FROM l WHERE unit_id IS NOT NULL GROUP BY unit_id
