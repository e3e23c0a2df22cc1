-- Band state of each snapshot value against its effective limits.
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
), wl AS (
  SELECT well_id FROM well_master UNION SELECT well_id FROM well_limits
), t AS (SELECT * FROM lim WHERE well_id = 1), el AS (
  SELECT w.well_id, t.variable_name,
    coalesce(o.target_value, t.target_value) AS target_value,
    coalesce(o.min_critical, t.min_critical) AS min_critical,
    coalesce(o.min_warning, t.min_warning) AS min_warning,
    coalesce(o.max_warning, t.max_warning) AS max_warning,
    coalesce(o.max_critical, t.max_critical) AS max_critical,
    coalesce(o.tol, t.tol) AS tol
  FROM wl w CROSS JOIN t LEFT JOIN lim o ON o.well_id = w.well_id AND o.variable_name = t.variable_name
  WHERE t.variable_name IN ('presion_cabezal', 'presion_casing', 'temperatura_cabezal', 'presion_descarga_bomba', 'pip', 'temperatura_tanque_aceite', 'presion_cilindro_hidraulico', 'produccion_fluido_diaria', 'produccion_petroleo_diaria', 'produccion_agua_diaria', 'produccion_gas_diaria', 'porcentaje_agua', 'monitor_llenado_gas', 'monitor_llenado_liquido', 'fuga_diaria', 'fluid_flow_monitor_bpd', 'medidor_produccion_fluido', 'produccion_petroleo_acumulada', 'medidor_produccion_agua', 'medidor_produccion_gas', 'spm_promedio', 'spm_solicitado_arriba', 'spm_solicitado_abajo', 'nivel_fluido_flop', 'pump_fill_monitor', 'potencia_actual_motor', 'current_amperage', 'rpm_motor', 'tiempo_actual_drive', 'longitud_carrera_nominal_unidad_in', 'carrera_bomba_api', 'rod_weight_buoyant', 'monitor_carga_bomba', 'maximum_rod_load', 'minimum_rod_load', 'carga_caja_engranajes', 'kwh_por_barril', 'eficiencia_levantamiento', 'porcentaje_operacion_diario', 'tiempo_parada_poc_diario', 'conteo_poc_diario', 'anchor_vertical_depth', 'inclinacion_vastago', 'inclinacion_cilindro_x', 'inclinacion_cilindro_y', 'alerta_inclinacion_grados', 'falla_inclinacion_grados', 'posicion_lineal', 'contador_emboladas', 'horas_operacion_acumuladas', 'tiempo_operacion_medidor_acum', 'energia_medidor_acumulada', 'emboladas_medidor_acumuladas', 'emboladas_diarias', 'llenado_promedio_diario', 'potencia_medidor_diaria', 'emboladas_arranque_poc', 'emboladas_espera_poc', 'conteo_poc_medidor_acum', 'tiempo_parada_poc_medidor_acum', 'spm_promedio_diario_medidor', 'nivel_fluido_dinamico')
), sc AS (
  SELECT well_id, CAST(presion_cabezal AS DOUBLE) AS presion_cabezal, CAST(presion_casing AS DOUBLE) AS presion_casing, CAST(temperatura_cabezal AS DOUBLE) AS temperatura_cabezal, CAST(presion_descarga_bomba AS DOUBLE) AS presion_descarga_bomba, CAST(pip AS DOUBLE) AS pip, CAST(temperatura_tanque_aceite AS DOUBLE) AS temperatura_tanque_aceite, CAST(presion_cilindro_hidraulico AS DOUBLE) AS presion_cilindro_hidraulico, CAST(produccion_fluido_diaria AS DOUBLE) AS produccion_fluido_diaria, CAST(produccion_petroleo_diaria AS DOUBLE) AS produccion_petroleo_diaria, CAST(produccion_agua_diaria AS DOUBLE) AS produccion_agua_diaria, CAST(produccion_gas_diaria AS DOUBLE) AS produccion_gas_diaria, CAST(porcentaje_agua AS DOUBLE) AS porcentaje_agua, CAST(monitor_llenado_gas AS DOUBLE) AS monitor_llenado_gas, CAST(monitor_llenado_liquido AS DOUBLE) AS monitor_llenado_liquido, CAST(fuga_diaria AS DOUBLE) AS fuga_diaria, CAST(fluid_flow_monitor_bpd AS DOUBLE) AS fluid_flow_monitor_bpd, CAST(medidor_produccion_fluido AS DOUBLE) AS medidor_produccion_fluido, CAST(produccion_petroleo_acumulada AS DOUBLE) AS produccion_petroleo_acumulada, CAST(medidor_produccion_agua AS DOUBLE) AS medidor_produccion_agua, CAST(medidor_produccion_gas AS DOUBLE) AS medidor_produccion_gas, CAST(spm_promedio AS DOUBLE) AS spm_promedio, CAST(spm_solicitado_arriba AS DOUBLE) AS spm_solicitado_arriba, CAST(spm_solicitado_abajo AS DOUBLE) AS spm_solicitado_abajo, CAST(nivel_fluido_flop AS DOUBLE) AS nivel_fluido_flop, CAST(pump_fill_monitor AS DOUBLE) AS pump_fill_monitor, CAST(potencia_actual_motor AS DOUBLE) AS potencia_actual_motor, CAST(current_amperage AS DOUBLE) AS current_amperage, CAST(rpm_motor AS DOUBLE) AS rpm_motor, CAST(tiempo_actual_drive AS DOUBLE) AS tiempo_actual_drive, CAST(longitud_carrera_nominal_unidad_in AS DOUBLE) AS longitud_carrera_nominal_unidad_in, CAST(carrera_bomba_api AS DOUBLE) AS carrera_bomba_api, CAST(rod_weight_buoyant AS DOUBLE) AS rod_weight_buoyant, CAST(monitor_carga_bomba AS DOUBLE) AS monitor_carga_bomba, CAST(maximum_rod_load AS DOUBLE) AS maximum_rod_load, CAST(minimum_rod_load AS DOUBLE) AS minimum_rod_load, CAST(carga_caja_engranajes AS DOUBLE) AS carga_caja_engranajes, CAST(kwh_por_barril AS DOUBLE) AS kwh_por_barril, CAST(eficiencia_levantamiento AS DOUBLE) AS eficiencia_levantamiento, CAST(porcentaje_operacion_diario AS DOUBLE) AS porcentaje_operacion_diario, CAST(tiempo_parada_poc_diario AS DOUBLE) AS tiempo_parada_poc_diario, CAST(conteo_poc_diario AS DOUBLE) AS conteo_poc_diario, CAST(anchor_vertical_depth AS DOUBLE) AS anchor_vertical_depth, CAST(inclinacion_vastago AS DOUBLE) AS inclinacion_vastago, CAST(inclinacion_cilindro_x AS DOUBLE) AS inclinacion_cilindro_x, CAST(inclinacion_cilindro_y AS DOUBLE) AS inclinacion_cilindro_y, CAST(alerta_inclinacion_grados AS DOUBLE) AS alerta_inclinacion_grados, CAST(falla_inclinacion_grados AS DOUBLE) AS falla_inclinacion_grados, CAST(posicion_lineal AS DOUBLE) AS posicion_lineal, CAST(contador_emboladas AS DOUBLE) AS contador_emboladas, CAST(horas_operacion_acumuladas AS DOUBLE) AS horas_operacion_acumuladas, CAST(tiempo_operacion_medidor_acum AS DOUBLE) AS tiempo_operacion_medidor_acum, CAST(energia_medidor_acumulada AS DOUBLE) AS energia_medidor_acumulada, CAST(emboladas_medidor_acumuladas AS DOUBLE) AS emboladas_medidor_acumuladas, CAST(emboladas_diarias AS DOUBLE) AS emboladas_diarias, CAST(llenado_promedio_diario AS DOUBLE) AS llenado_promedio_diario, CAST(potencia_medidor_diaria AS DOUBLE) AS potencia_medidor_diaria, CAST(emboladas_arranque_poc AS DOUBLE) AS emboladas_arranque_poc, CAST(emboladas_espera_poc AS DOUBLE) AS emboladas_espera_poc, CAST(conteo_poc_medidor_acum AS DOUBLE) AS conteo_poc_medidor_acum, CAST(tiempo_parada_poc_medidor_acum AS DOUBLE) AS tiempo_parada_poc_medidor_acum, CAST(spm_promedio_diario_medidor AS DOUBLE) AS spm_promedio_diario_medidor, CAST(nivel_fluido_dinamico AS DOUBLE) AS nivel_fluido_dinamico FROM s
), su AS (
  UNPIVOT sc ON presion_cabezal, presion_casing, temperatura_cabezal, presion_descarga_bomba, pip, temperatura_tanque_aceite, presion_cilindro_hidraulico, produccion_fluido_diaria, produccion_petroleo_diaria, produccion_agua_diaria, produccion_gas_diaria, porcentaje_agua, monitor_llenado_gas, monitor_llenado_liquido, fuga_diaria, fluid_flow_monitor_bpd, medidor_produccion_fluido, produccion_petroleo_acumulada, medidor_produccion_agua, medidor_produccion_gas, spm_promedio, spm_solicitado_arriba, spm_solicitado_abajo, nivel_fluido_flop, pump_fill_monitor, potencia_actual_motor, current_amperage, rpm_motor, tiempo_actual_drive, longitud_carrera_nominal_unidad_in, carrera_bomba_api, rod_weight_buoyant, monitor_carga_bomba, maximum_rod_load, minimum_rod_load, carga_caja_engranajes, kwh_por_barril, eficiencia_levantamiento, porcentaje_operacion_diario, tiempo_parada_poc_diario, conteo_poc_diario, anchor_vertical_depth, inclinacion_vastago, inclinacion_cilindro_x, inclinacion_cilindro_y, alerta_inclinacion_grados, falla_inclinacion_grados, posicion_lineal, contador_emboladas, horas_operacion_acumuladas, tiempo_operacion_medidor_acum, energia_medidor_acumulada, emboladas_medidor_acumuladas, emboladas_diarias, llenado_promedio_diario, potencia_medidor_diaria, emboladas_arranque_poc, emboladas_espera_poc, conteo_poc_medidor_acum, tiempo_parada_poc_medidor_acum, spm_promedio_diario_medidor, nivel_fluido_dinamico INTO NAME variable_name VALUE value
), lv AS (
  SELECT el.*, su.value FROM el LEFT JOIN su ON su.well_id = el.well_id AND su.variable_name = el.variable_name
), bs AS (
  SELECT *, CASE WHEN value IS NULL THEN 'UNKNOWN'
    WHEN coalesce(value <= min_critical, false) OR coalesce(value >= max_critical, false) THEN 'CRITICAL'
    WHEN coalesce(value <= min_warning, false) OR coalesce(value >= max_warning, false) THEN 'WARNING'
    ELSE 'NORMAL' END AS band FROM lv
)
SELECT well_id, variable_name, value, band AS state,
  CASE band WHEN 'NORMAL' THEN '#00C851' WHEN 'WARNING' THEN '#FFBB33' WHEN 'CRITICAL' THEN '#FF4444' WHEN 'UNKNOWN' THEN '#33B5E5' END AS colour,
  CAST(CASE band WHEN 'NORMAL' THEN 0 WHEN 'WARNING' THEN 1 WHEN 'CRITICAL' THEN 3 WHEN 'UNKNOWN' THEN 0 END AS INTEGER) AS severity
FROM bs
