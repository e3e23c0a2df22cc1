-- Legacy rod-load corridor grading (85 to 115).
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
)
SELECT well_id, rod_load_pct,
  CAST(CASE WHEN rod_load_pct < 85 OR rod_load_pct > 115 THEN 3 WHEN rod_load_pct >= 110 AND rod_load_pct <= 115 THEN 2 ELSE 1 END AS INTEGER) AS level,
  CASE WHEN rod_load_pct < 85 OR rod_load_pct > 115 THEN '#FF4444' WHEN rod_load_pct >= 110 AND rod_load_pct <= 115 THEN '#FFBB33' ELSE '#00C851' END AS colour
FROM mt
