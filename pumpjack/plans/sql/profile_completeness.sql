-- Rows, non-null and distinct counts and coverage of every readings column.
WITH p AS (
  SELECT 'well_id' AS column_name, count(*) AS rows, count(well_id) AS non_null, count(DISTINCT well_id) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'timestamp_lectura' AS column_name, count(*) AS rows, count(timestamp_lectura) AS non_null, count(DISTINCT timestamp_lectura) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'presion_cabezal' AS column_name, count(*) AS rows, count(presion_cabezal) AS non_null, count(DISTINCT presion_cabezal) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'presion_casing' AS column_name, count(*) AS rows, count(presion_casing) AS non_null, count(DISTINCT presion_casing) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'temperatura_cabezal' AS column_name, count(*) AS rows, count(temperatura_cabezal) AS non_null, count(DISTINCT temperatura_cabezal) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'presion_descarga_bomba' AS column_name, count(*) AS rows, count(presion_descarga_bomba) AS non_null, count(DISTINCT presion_descarga_bomba) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'pip' AS column_name, count(*) AS rows, count(pip) AS non_null, count(DISTINCT pip) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'temperatura_tanque_aceite' AS column_name, count(*) AS rows, count(temperatura_tanque_aceite) AS non_null, count(DISTINCT temperatura_tanque_aceite) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'presion_cilindro_hidraulico' AS column_name, count(*) AS rows, count(presion_cilindro_hidraulico) AS non_null, count(DISTINCT presion_cilindro_hidraulico) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'produccion_fluido_diaria' AS column_name, count(*) AS rows, count(produccion_fluido_diaria) AS non_null, count(DISTINCT produccion_fluido_diaria) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'produccion_petroleo_diaria' AS column_name, count(*) AS rows, count(produccion_petroleo_diaria) AS non_null, count(DISTINCT produccion_petroleo_diaria) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'produccion_agua_diaria' AS column_name, count(*) AS rows, count(produccion_agua_diaria) AS non_null, count(DISTINCT produccion_agua_diaria) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'produccion_gas_diaria' AS column_name, count(*) AS rows, count(produccion_gas_diaria) AS non_null, count(DISTINCT produccion_gas_diaria) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'porcentaje_agua' AS column_name, count(*) AS rows, count(porcentaje_agua) AS non_null, count(DISTINCT porcentaje_agua) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'monitor_llenado_gas' AS column_name, count(*) AS rows, count(monitor_llenado_gas) AS non_null, count(DISTINCT monitor_llenado_gas) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'monitor_llenado_liquido' AS column_name, count(*) AS rows, count(monitor_llenado_liquido) AS non_null, count(DISTINCT monitor_llenado_liquido) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'fuga_diaria' AS column_name, count(*) AS rows, count(fuga_diaria) AS non_null, count(DISTINCT fuga_diaria) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'fluid_flow_monitor_bpd' AS column_name, count(*) AS rows, count(fluid_flow_monitor_bpd) AS non_null, count(DISTINCT fluid_flow_monitor_bpd) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'medidor_produccion_fluido' AS column_name, count(*) AS rows, count(medidor_produccion_fluido) AS non_null, count(DISTINCT medidor_produccion_fluido) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'produccion_petroleo_acumulada' AS column_name, count(*) AS rows, count(produccion_petroleo_acumulada) AS non_null, count(DISTINCT produccion_petroleo_acumulada) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'medidor_produccion_agua' AS column_name, count(*) AS rows, count(medidor_produccion_agua) AS non_null, count(DISTINCT medidor_produccion_agua) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'medidor_produccion_gas' AS column_name, count(*) AS rows, count(medidor_produccion_gas) AS non_null, count(DISTINCT medidor_produccion_gas) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'spm_promedio' AS column_name, count(*) AS rows, count(spm_promedio) AS non_null, count(DISTINCT spm_promedio) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'spm_solicitado_arriba' AS column_name, count(*) AS rows, count(spm_solicitado_arriba) AS non_null, count(DISTINCT spm_solicitado_arriba) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'spm_solicitado_abajo' AS column_name, count(*) AS rows, count(spm_solicitado_abajo) AS non_null, count(DISTINCT spm_solicitado_abajo) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'nivel_fluido_flop' AS column_name, count(*) AS rows, count(nivel_fluido_flop) AS non_null, count(DISTINCT nivel_fluido_flop) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'pump_fill_monitor' AS column_name, count(*) AS rows, count(pump_fill_monitor) AS non_null, count(DISTINCT pump_fill_monitor) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'potencia_actual_motor' AS column_name, count(*) AS rows, count(potencia_actual_motor) AS non_null, count(DISTINCT potencia_actual_motor) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'current_amperage' AS column_name, count(*) AS rows, count(current_amperage) AS non_null, count(DISTINCT current_amperage) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'rpm_motor' AS column_name, count(*) AS rows, count(rpm_motor) AS non_null, count(DISTINCT rpm_motor) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'estado_motor' AS column_name, count(*) AS rows, count(estado_motor) AS non_null, count(DISTINCT estado_motor) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'tiempo_actual_drive' AS column_name, count(*) AS rows, count(tiempo_actual_drive) AS non_null, count(DISTINCT tiempo_actual_drive) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'longitud_carrera_nominal_unidad_in' AS column_name, count(*) AS rows, count(longitud_carrera_nominal_unidad_in) AS non_null, count(DISTINCT longitud_carrera_nominal_unidad_in) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'carrera_bomba_api' AS column_name, count(*) AS rows, count(carrera_bomba_api) AS non_null, count(DISTINCT carrera_bomba_api) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'rod_weight_buoyant' AS column_name, count(*) AS rows, count(rod_weight_buoyant) AS non_null, count(DISTINCT rod_weight_buoyant) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'monitor_carga_bomba' AS column_name, count(*) AS rows, count(monitor_carga_bomba) AS non_null, count(DISTINCT monitor_carga_bomba) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'maximum_rod_load' AS column_name, count(*) AS rows, count(maximum_rod_load) AS non_null, count(DISTINCT maximum_rod_load) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'minimum_rod_load' AS column_name, count(*) AS rows, count(minimum_rod_load) AS non_null, count(DISTINCT minimum_rod_load) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'carga_caja_engranajes' AS column_name, count(*) AS rows, count(carga_caja_engranajes) AS non_null, count(DISTINCT carga_caja_engranajes) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'kwh_por_barril' AS column_name, count(*) AS rows, count(kwh_por_barril) AS non_null, count(DISTINCT kwh_por_barril) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'eficiencia_levantamiento' AS column_name, count(*) AS rows, count(eficiencia_levantamiento) AS non_null, count(DISTINCT eficiencia_levantamiento) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'porcentaje_operacion_diario' AS column_name, count(*) AS rows, count(porcentaje_operacion_diario) AS non_null, count(DISTINCT porcentaje_operacion_diario) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'tiempo_parada_poc_diario' AS column_name, count(*) AS rows, count(tiempo_parada_poc_diario) AS non_null, count(DISTINCT tiempo_parada_poc_diario) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'conteo_poc_diario' AS column_name, count(*) AS rows, count(conteo_poc_diario) AS non_null, count(DISTINCT conteo_poc_diario) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'anchor_vertical_depth' AS column_name, count(*) AS rows, count(anchor_vertical_depth) AS non_null, count(DISTINCT anchor_vertical_depth) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'inclinacion_vastago' AS column_name, count(*) AS rows, count(inclinacion_vastago) AS non_null, count(DISTINCT inclinacion_vastago) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'inclinacion_cilindro_x' AS column_name, count(*) AS rows, count(inclinacion_cilindro_x) AS non_null, count(DISTINCT inclinacion_cilindro_x) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'inclinacion_cilindro_y' AS column_name, count(*) AS rows, count(inclinacion_cilindro_y) AS non_null, count(DISTINCT inclinacion_cilindro_y) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'alerta_inclinacion_grados' AS column_name, count(*) AS rows, count(alerta_inclinacion_grados) AS non_null, count(DISTINCT alerta_inclinacion_grados) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'falla_inclinacion_grados' AS column_name, count(*) AS rows, count(falla_inclinacion_grados) AS non_null, count(DISTINCT falla_inclinacion_grados) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'posicion_lineal' AS column_name, count(*) AS rows, count(posicion_lineal) AS non_null, count(DISTINCT posicion_lineal) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'contador_emboladas' AS column_name, count(*) AS rows, count(contador_emboladas) AS non_null, count(DISTINCT contador_emboladas) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'horas_operacion_acumuladas' AS column_name, count(*) AS rows, count(horas_operacion_acumuladas) AS non_null, count(DISTINCT horas_operacion_acumuladas) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'tiempo_operacion_medidor_acum' AS column_name, count(*) AS rows, count(tiempo_operacion_medidor_acum) AS non_null, count(DISTINCT tiempo_operacion_medidor_acum) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'energia_medidor_acumulada' AS column_name, count(*) AS rows, count(energia_medidor_acumulada) AS non_null, count(DISTINCT energia_medidor_acumulada) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'emboladas_medidor_acumuladas' AS column_name, count(*) AS rows, count(emboladas_medidor_acumuladas) AS non_null, count(DISTINCT emboladas_medidor_acumuladas) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'emboladas_diarias' AS column_name, count(*) AS rows, count(emboladas_diarias) AS non_null, count(DISTINCT emboladas_diarias) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'llenado_promedio_diario' AS column_name, count(*) AS rows, count(llenado_promedio_diario) AS non_null, count(DISTINCT llenado_promedio_diario) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'potencia_medidor_diaria' AS column_name, count(*) AS rows, count(potencia_medidor_diaria) AS non_null, count(DISTINCT potencia_medidor_diaria) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'emboladas_arranque_poc' AS column_name, count(*) AS rows, count(emboladas_arranque_poc) AS non_null, count(DISTINCT emboladas_arranque_poc) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'emboladas_espera_poc' AS column_name, count(*) AS rows, count(emboladas_espera_poc) AS non_null, count(DISTINCT emboladas_espera_poc) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'conteo_poc_medidor_acum' AS column_name, count(*) AS rows, count(conteo_poc_medidor_acum) AS non_null, count(DISTINCT conteo_poc_medidor_acum) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'tiempo_parada_poc_medidor_acum' AS column_name, count(*) AS rows, count(tiempo_parada_poc_medidor_acum) AS non_null, count(DISTINCT tiempo_parada_poc_medidor_acum) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'spm_promedio_diario_medidor' AS column_name, count(*) AS rows, count(spm_promedio_diario_medidor) AS non_null, count(DISTINCT spm_promedio_diario_medidor) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'nivel_fluido_dinamico' AS column_name, count(*) AS rows, count(nivel_fluido_dinamico) AS non_null, count(DISTINCT nivel_fluido_dinamico) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'surface_rod_position' AS column_name, count(*) AS rows, count(surface_rod_position) AS non_null, count(DISTINCT surface_rod_position) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'surface_rod_load' AS column_name, count(*) AS rows, count(surface_rod_load) AS non_null, count(DISTINCT surface_rod_load) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'downhole_pump_position' AS column_name, count(*) AS rows, count(downhole_pump_position) AS non_null, count(DISTINCT downhole_pump_position) AS distinct_approx FROM well_readings
  UNION ALL SELECT 'downhole_pump_load' AS column_name, count(*) AS rows, count(downhole_pump_load) AS non_null, count(DISTINCT downhole_pump_load) AS distinct_approx FROM well_readings
)
SELECT column_name, rows, non_null, distinct_approx,
  CASE WHEN rows > 0 THEN non_null / rows * 100 END AS coverage_pct
FROM p
