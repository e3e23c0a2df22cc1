-- Traffic-light levels of each well's current KPIs.
WITH r AS (
  SELECT well_id, timestamp_lectura,
    max(presion_cabezal) AS presion_cabezal,
    max(presion_casing) AS presion_casing,
    max(temperatura_cabezal) AS temperatura_cabezal,
    max(presion_descarga_bomba) AS presion_descarga_bomba,
    max(pip) AS pip,
    max(temperatura_tanque_aceite) AS temperatura_tanque_aceite,
    max(presion_cilindro_hidraulico) AS presion_cilindro_hidraulico,
    max(produccion_fluido_diaria) AS produccion_fluido_diaria,
    max(produccion_petroleo_diaria) AS produccion_petroleo_diaria,
    max(produccion_agua_diaria) AS produccion_agua_diaria,
    max(produccion_gas_diaria) AS produccion_gas_diaria,
    max(porcentaje_agua) AS porcentaje_agua,
    max(monitor_llenado_gas) AS monitor_llenado_gas,
    max(monitor_llenado_liquido) AS monitor_llenado_liquido,
    max(fuga_diaria) AS fuga_diaria,
    max(fluid_flow_monitor_bpd) AS fluid_flow_monitor_bpd,
    max(medidor_produccion_fluido) AS medidor_produccion_fluido,
    max(produccion_petroleo_acumulada) AS produccion_petroleo_acumulada,
    max(medidor_produccion_agua) AS medidor_produccion_agua,
    max(medidor_produccion_gas) AS medidor_produccion_gas,
    max(spm_promedio) AS spm_promedio,
    max(spm_solicitado_arriba) AS spm_solicitado_arriba,
    max(spm_solicitado_abajo) AS spm_solicitado_abajo,
    max(nivel_fluido_flop) AS nivel_fluido_flop,
    max(pump_fill_monitor) AS pump_fill_monitor,
    max(potencia_actual_motor) AS potencia_actual_motor,
    max(current_amperage) AS current_amperage,
    max(rpm_motor) AS rpm_motor,
    bool_or(estado_motor) AS estado_motor,
    max(tiempo_actual_drive) AS tiempo_actual_drive,
    max(longitud_carrera_nominal_unidad_in) AS longitud_carrera_nominal_unidad_in,
    max(carrera_bomba_api) AS carrera_bomba_api,
    max(rod_weight_buoyant) AS rod_weight_buoyant,
    max(monitor_carga_bomba) AS monitor_carga_bomba,
    max(maximum_rod_load) AS maximum_rod_load,
    max(minimum_rod_load) AS minimum_rod_load,
    max(carga_caja_engranajes) AS carga_caja_engranajes,
    max(kwh_por_barril) AS kwh_por_barril,
    max(eficiencia_levantamiento) AS eficiencia_levantamiento,
    max(porcentaje_operacion_diario) AS porcentaje_operacion_diario,
    max(tiempo_parada_poc_diario) AS tiempo_parada_poc_diario,
    max(conteo_poc_diario) AS conteo_poc_diario,
    max(anchor_vertical_depth) AS anchor_vertical_depth,
    max(inclinacion_vastago) AS inclinacion_vastago,
    max(inclinacion_cilindro_x) AS inclinacion_cilindro_x,
    max(inclinacion_cilindro_y) AS inclinacion_cilindro_y,
    max(alerta_inclinacion_grados) AS alerta_inclinacion_grados,
    max(falla_inclinacion_grados) AS falla_inclinacion_grados,
    max(posicion_lineal) AS posicion_lineal,
    max(contador_emboladas) AS contador_emboladas,
    max(horas_operacion_acumuladas) AS horas_operacion_acumuladas,
    max(tiempo_operacion_medidor_acum) AS tiempo_operacion_medidor_acum,
    max(energia_medidor_acumulada) AS energia_medidor_acumulada,
    max(emboladas_medidor_acumuladas) AS emboladas_medidor_acumuladas,
    max(emboladas_diarias) AS emboladas_diarias,
    max(llenado_promedio_diario) AS llenado_promedio_diario,
    max(potencia_medidor_diaria) AS potencia_medidor_diaria,
    max(emboladas_arranque_poc) AS emboladas_arranque_poc,
    max(emboladas_espera_poc) AS emboladas_espera_poc,
    max(conteo_poc_medidor_acum) AS conteo_poc_medidor_acum,
    max(tiempo_parada_poc_medidor_acum) AS tiempo_parada_poc_medidor_acum,
    max(spm_promedio_diario_medidor) AS spm_promedio_diario_medidor,
    max(nivel_fluido_dinamico) AS nivel_fluido_dinamico,
    max(surface_rod_position) AS surface_rod_position,
    max(surface_rod_load) AS surface_rod_load,
    max(downhole_pump_position) AS downhole_pump_position,
    max(downhole_pump_load) AS downhole_pump_load
  FROM well_readings GROUP BY well_id, timestamp_lectura
), latest AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY timestamp_lectura DESC) = 1
), s AS (
  SELECT m.well_id, l.* EXCLUDE (well_id, timestamp_lectura), l.timestamp_lectura AS last_ts
  FROM (SELECT well_id FROM well_master) m LEFT JOIN latest l USING (well_id)
), lim AS (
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
), mt AS (
  SELECT s.well_id,
    CASE WHEN m.carga_nominal_unidad <> 0 THEN round(CAST(s.maximum_rod_load / m.carga_nominal_unidad * 100 AS DECIMAL(38,10)), 2)::DOUBLE END AS rod_load_pct,
    CASE WHEN m.carga_nominal_unidad <> 0 THEN round(CAST(s.carga_caja_engranajes / m.carga_nominal_unidad * 100 AS DECIMAL(38,10)), 2)::DOUBLE END AS gearbox_load_pct,
    round(CAST(s.pip + 0.433 * (m.profundidad_vertical_yacimiento - m.profundidad_vertical_bomba) AS DECIMAL(38,10)), 2)::DOUBLE AS pwf,
    CASE WHEN s.conteo_poc_medidor_acum > 0 THEN round(CAST(s.horas_operacion_acumuladas / s.conteo_poc_medidor_acum AS DECIMAL(38,10)), 2)::DOUBLE
         WHEN s.horas_operacion_acumuladas > 0 THEN s.horas_operacion_acumuladas END AS mtbf_hours,
    CASE WHEN s.produccion_fluido_diaria <> 0 THEN round(CAST(s.produccion_agua_diaria / s.produccion_fluido_diaria * 100 AS DECIMAL(38,10)), 2)::DOUBLE END AS water_cut_pct,
    CASE WHEN hour(s.last_ts) BETWEEN 6 AND 13 THEN 'DIA' WHEN hour(s.last_ts) BETWEEN 14 AND 21 THEN 'TARDE'
         WHEN s.last_ts IS NOT NULL THEN 'NOCHE' END AS shift
  FROM s LEFT JOIN well_master m USING (well_id)
), g AS (
  SELECT s.well_id, 'kpi_mtbf' AS metric, CAST(mt.mtbf_hours AS DOUBLE) AS value, CAST(tg.mtbf_target AS DOUBLE) AS reference, 'H' AS dir, 20.0 AS t0, 0.0 AS t1, -20.0 AS t3, -50.0 AS t4 FROM s LEFT JOIN tg USING (well_id) LEFT JOIN mt USING (well_id)
  UNION ALL SELECT s.well_id, 'kpi_uptime' AS metric, CAST(s.porcentaje_operacion_diario AS DOUBLE) AS value, CAST(tg.uptime_target AS DOUBLE) AS reference, 'H' AS dir, 5.0 AS t0, 0.0 AS t1, -5.0 AS t3, -10.0 AS t4 FROM s LEFT JOIN tg USING (well_id) LEFT JOIN mt USING (well_id)
  UNION ALL SELECT s.well_id, 'kpi_kwh_bbl' AS metric, CAST(s.kwh_por_barril AS DOUBLE) AS value, CAST(tg.kwh_bbl_target AS DOUBLE) AS reference, 'L' AS dir, -10.0 AS t0, 0.0 AS t1, 20.0 AS t3, 50.0 AS t4 FROM s LEFT JOIN tg USING (well_id) LEFT JOIN mt USING (well_id)
  UNION ALL SELECT s.well_id, 'kpi_vol_eff' AS metric, CAST(s.eficiencia_levantamiento AS DOUBLE) AS value, CAST(tg.vol_eff_target AS DOUBLE) AS reference, 'H' AS dir, 10.0 AS t0, 0.0 AS t1, -15.0 AS t3, -30.0 AS t4 FROM s LEFT JOIN tg USING (well_id) LEFT JOIN mt USING (well_id)
  UNION ALL SELECT s.well_id, 'pump_fill_monitor' AS metric, CAST(s.pump_fill_monitor AS DOUBLE) AS value, CAST(tg.fill_target AS DOUBLE) AS reference, 'H' AS dir, 10.0 AS t0, 0.0 AS t1, -10.0 AS t3, -30.0 AS t4 FROM s LEFT JOIN tg USING (well_id) LEFT JOIN mt USING (well_id)
  UNION ALL SELECT s.well_id, 'gas_fill_monitor' AS metric, CAST(s.monitor_llenado_gas AS DOUBLE) AS value, CAST(tg.gas_fill_target AS DOUBLE) AS reference, 'L' AS dir, -10.0 AS t0, 0.0 AS t1, 15.0 AS t3, 30.0 AS t4 FROM s LEFT JOIN tg USING (well_id) LEFT JOIN mt USING (well_id)
  UNION ALL SELECT s.well_id, 'tank_fluid_temperature' AS metric, CAST(s.temperatura_tanque_aceite AS DOUBLE) AS value, CAST(tg.tank_temp_target AS DOUBLE) AS reference, 'L' AS dir, -10.0 AS t0, 0.0 AS t1, 15.0 AS t3, 30.0 AS t4 FROM s LEFT JOIN tg USING (well_id) LEFT JOIN mt USING (well_id)
  UNION ALL SELECT s.well_id, 'daily_downtime' AS metric, CAST(s.tiempo_parada_poc_diario AS DOUBLE) AS value, CAST(90.0 AS DOUBLE) AS reference, 'L' AS dir, -20.0 AS t0, 0.0 AS t1, 30.0 AS t3, 60.0 AS t4 FROM s LEFT JOIN tg USING (well_id) LEFT JOIN mt USING (well_id)
  UNION ALL SELECT s.well_id, 'pump_spm' AS metric, CAST(s.spm_promedio AS DOUBLE) AS value, CAST(tg.spm_target AS DOUBLE) AS reference, 'H' AS dir, 5.0 AS t0, -5.0 AS t1, -15.0 AS t3, -30.0 AS t4 FROM s LEFT JOIN tg USING (well_id) LEFT JOIN mt USING (well_id)
  UNION ALL SELECT s.well_id, 'well_head_pressure' AS metric, CAST(s.presion_cabezal AS DOUBLE) AS value, CAST(1200.0 AS DOUBLE) AS reference, 'H' AS dir, 10.0 AS t0, -5.0 AS t1, -15.0 AS t3, -30.0 AS t4 FROM s LEFT JOIN tg USING (well_id) LEFT JOIN mt USING (well_id)
  UNION ALL SELECT s.well_id, 'road_load' AS metric, CAST(mt.rod_load_pct AS DOUBLE) AS value, CAST(100.0 AS DOUBLE) AS reference, 'H' AS dir, 5.0 AS t0, -5.0 AS t1, -15.0 AS t3, -25.0 AS t4 FROM s LEFT JOIN tg USING (well_id) LEFT JOIN mt USING (well_id)
), v AS (SELECT *, CASE WHEN value IS NOT NULL AND reference IS NOT NULL AND reference <> 0 THEN round(CAST((value - reference) / reference * 100 AS DECIMAL(38,10)), 2)::DOUBLE END AS variance FROM g), l AS (SELECT *, CAST(CASE WHEN value IS NULL THEN 7 WHEN reference IS NULL OR reference = 0 THEN 1
       WHEN dir = 'H' THEN CASE WHEN variance >= t0 THEN 0 WHEN variance >= t1 THEN 1 WHEN variance >= t3 THEN 3 WHEN variance >= t4 THEN 4 ELSE 5 END
       ELSE CASE WHEN variance <= t0 THEN 0 WHEN variance <= t1 THEN 1 WHEN variance <= t3 THEN 3 WHEN variance <= t4 THEN 4 ELSE 5 END END AS INTEGER) AS level FROM v)
SELECT well_id, metric, value, reference, variance, level,
  CASE level WHEN 0 THEN 'Óptimo' WHEN 1 THEN 'Normal' WHEN 3 THEN 'Alerta' WHEN 4 THEN 'Crítico' WHEN 5 THEN 'En Falla' WHEN 7 THEN 'Sin Datos' END AS status,
  CASE level WHEN 0 THEN '#00CC66' WHEN 1 THEN '#99CC00' WHEN 3 THEN '#FFBB33' WHEN 4 THEN '#FF4444' WHEN 5 THEN '#CC0000' WHEN 7 THEN '#B0B0B0' END AS colour
FROM l
