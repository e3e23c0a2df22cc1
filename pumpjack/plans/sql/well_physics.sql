-- Fluid level, flowing bottom-hole pressure and load percentages per well.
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
), rv0 AS (
  SELECT well_id, fecha_registro, max(gravedad_api) AS gravedad_api,
         max(reserva_inicial_teorica) AS reserva_inicial_teorica,
         max(presion_fondo_fluyente_critico) AS presion_fondo_fluyente_critico,
         max(presion_estatica_yacimiento) AS presion_estatica_yacimiento
  FROM reserve_records GROUP BY ALL
), rv AS (
  SELECT * FROM rv0 QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY fecha_registro DESC) = 1
), ph AS (
  SELECT s.well_id, rv.gravedad_api AS api_used,
    round(CAST(s.pip / (0.433 * (141.5 / (131.5 + rv.gravedad_api))) AS DECIMAL(38,10)), 2)::DOUBLE AS fluid_level_ft,
    s.pip, m.profundidad_vertical_bomba AS pump, 0.433 * (141.5 / (131.5 + rv.gravedad_api)) AS grad,
    s.maximum_rod_load, round(CAST(m.carga_nominal_unidad / 1000 AS DECIMAL(38,10)), 2)::DOUBLE AS rated_klb, m.carga_maxima_fluido_api AS api_load
  FROM s LEFT JOIN well_master m USING (well_id) LEFT JOIN rv USING (well_id)
), phys AS (
  SELECT well_id, api_used, fluid_level_ft,
    CASE WHEN pump <= fluid_level_ft THEN pip ELSE round(CAST(pip + (pump - fluid_level_ft) * grad AS DECIMAL(38,10)), 2)::DOUBLE END AS pwf,
    CASE WHEN rated_klb > 0 THEN round(CAST(maximum_rod_load / (rated_klb * 1000) * 100 AS DECIMAL(38,10)), 2)::DOUBLE END AS unit_load_pct,
    CASE WHEN api_load > 0 THEN round(CAST(maximum_rod_load / api_load * 100 AS DECIMAL(38,10)), 2)::DOUBLE END AS rod_load_api_pct
  FROM ph
)
SELECT * FROM phys
