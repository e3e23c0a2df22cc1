-- Legacy per-reading flags with the template well's wellhead pressure band.
WITH r AS (@@_merged_readings@@
), b AS (
  SELECT max(min_warning) AS lo, max(max_warning) AS hi FROM well_limits
  WHERE well_id = 1 AND variable_name = 'presion_cabezal'
), f AS (
  SELECT well_id, timestamp_lectura,
    coalesce(spm_promedio < 1 OR spm_promedio > 20, false) AS spm_flag,
    coalesce(potencia_actual_motor <= 0, false) AS power_flag,
    coalesce(presion_cabezal < b.lo, false) OR coalesce(presion_cabezal > b.hi, false) AS whp_flag
  FROM r CROSS JOIN b
)
SELECT *, CASE WHEN spm_flag OR power_flag OR whp_flag THEN 'FAIL' ELSE 'PASS' END AS verdict FROM f
