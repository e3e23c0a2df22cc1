-- Operating targets: own limit, template well 1, then defaults.
WITH lim AS (
  SELECT well_id, variable_name, max(target_value) AS target_value,
         max(baseline_value) AS baseline_value, max(min_critical) AS min_critical,
         max(min_warning) AS min_warning, max(max_warning) AS max_warning,
         max(max_critical) AS max_critical, max(tolerancia_variacion_pct) AS tol
  FROM well_limits GROUP BY ALL
), own AS (
  SELECT well_id,
    max(CASE WHEN variable_name = 'spm_promedio_diario_medidor' THEN target_value END) AS spm,
    max(CASE WHEN variable_name = 'llenado_bomba_minimo' THEN target_value END) AS fill,
    max(CASE WHEN variable_name = 'kwh_por_barril' THEN target_value END) AS kwh,
    max(CASE WHEN variable_name = 'longitud_carrera_nominal' THEN target_value END) AS stroke
  FROM lim GROUP BY well_id
), tmpl AS (
  SELECT max(spm) AS spm, max(fill) AS fill, max(kwh) AS kwh FROM own WHERE well_id = 1
), tg AS (
  SELECT m.well_id,
    coalesce(o.spm, t.spm, 1.8) AS spm_target, coalesce(o.fill, t.fill, 80.0) AS fill_target,
    coalesce(o.kwh, t.kwh, 10.0) AS kwh_bbl_target,
    coalesce(o.stroke, m.longitud_carrera_nominal_unidad_in, 360.0) AS stroke_target,
    2000.0 AS mtbf_target, 1500.0 AS mtbf_baseline, 95.0 AS uptime_target,
    12.0 AS kwh_bbl_baseline, 85.0 AS lift_eff_target, 85.0 AS vol_eff_target,
    5.0 AS gas_fill_target, 120.0 AS tank_temp_target, 85.0 AS load_low, 115.0 AS load_high
  FROM well_master m LEFT JOIN own o USING (well_id) CROSS JOIN tmpl t
)
SELECT * FROM tg
