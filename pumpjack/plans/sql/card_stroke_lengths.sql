-- Parsed cards and stroke lengths of each merged reading with a card.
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
), c AS (
  SELECT well_id, timestamp_lectura,
    CASE WHEN len(list_filter(string_split(regexp_replace(surface_rod_position, '[\[\]\s]', '', 'g'), ','), lambda t: regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$'))) > 0 THEN list_transform(list_filter(string_split(regexp_replace(surface_rod_position, '[\[\]\s]', '', 'g'), ','), lambda t: regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$')), lambda t: CAST(t AS DOUBLE)) END AS surface_position,
    CASE WHEN len(list_filter(string_split(regexp_replace(surface_rod_load, '[\[\]\s]', '', 'g'), ','), lambda t: regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$'))) > 0 THEN list_transform(list_filter(string_split(regexp_replace(surface_rod_load, '[\[\]\s]', '', 'g'), ','), lambda t: regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$')), lambda t: CAST(t AS DOUBLE)) END AS surface_load,
    CASE WHEN len(list_filter(string_split(regexp_replace(downhole_pump_position, '[\[\]\s]', '', 'g'), ','), lambda t: regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$'))) > 0 THEN list_transform(list_filter(string_split(regexp_replace(downhole_pump_position, '[\[\]\s]', '', 'g'), ','), lambda t: regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$')), lambda t: CAST(t AS DOUBLE)) END AS pump_position,
    CASE WHEN len(list_filter(string_split(regexp_replace(downhole_pump_load, '[\[\]\s]', '', 'g'), ','), lambda t: regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$'))) > 0 THEN list_transform(list_filter(string_split(regexp_replace(downhole_pump_load, '[\[\]\s]', '', 'g'), ','), lambda t: regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$')), lambda t: CAST(t AS DOUBLE)) END AS pump_load
  FROM r WHERE coalesce(surface_rod_position, surface_rod_load, downhole_pump_position, downhole_pump_load) IS NOT NULL
)
SELECT *, list_max(surface_position) AS surface_stroke, list_max(pump_position) AS pump_stroke FROM c
