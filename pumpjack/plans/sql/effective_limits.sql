-- Every well's limits per template variable, each field falling back to well 1.
WITH lim AS (
  SELECT well_id, variable_name, max(target_value) AS target_value,
         max(baseline_value) AS baseline_value, max(min_critical) AS min_critical,
         max(min_warning) AS min_warning, max(max_warning) AS max_warning,
         max(max_critical) AS max_critical, max(tolerancia_variacion_pct) AS tol
  FROM well_limits GROUP BY ALL
), wells AS (
  SELECT well_id FROM well_master UNION SELECT well_id FROM well_limits
), t AS (SELECT * FROM lim WHERE well_id = 1)
SELECT w.well_id, t.variable_name,
  coalesce(o.target_value, t.target_value) AS target_value,
  coalesce(o.baseline_value, t.baseline_value) AS baseline_value,
  coalesce(o.min_critical, t.min_critical) AS min_critical,
  coalesce(o.min_warning, t.min_warning) AS min_warning,
  coalesce(o.max_warning, t.max_warning) AS max_warning,
  coalesce(o.max_critical, t.max_critical) AS max_critical,
  coalesce(o.tol, t.tol) AS tolerance_pct
FROM wells w CROSS JOIN t LEFT JOIN lim o ON o.well_id = w.well_id AND o.variable_name = t.variable_name
