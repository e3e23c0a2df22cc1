-- Typed readings pivoted from landing rows of known wells and mapped tags.
WITH l AS (
  SELECT l.unit_id AS well_id, CAST(l.moddate AS DATE) + try_cast(l.modtime AS TIME) AS timestamp_lectura,
         t.column_name, l.measure,
         TRY_CAST(replace(trim(l.measure), ',', '.') AS DOUBLE) AS num
  FROM scada_landing l JOIN tag_map t ON t.var_id = l.var_id
  WHERE l.unit_id IN (SELECT well_id FROM well_master)
)
SELECT well_id, timestamp_lectura,
  max(num) FILTER (WHERE column_name = 'presion_cabezal') AS presion_cabezal,
  max(num) FILTER (WHERE column_name = 'presion_casing') AS presion_casing,
  max(num) FILTER (WHERE column_name = 'temperatura_cabezal') AS temperatura_cabezal,
  max(num) FILTER (WHERE column_name = 'presion_descarga_bomba') AS presion_descarga_bomba,
  max(num) FILTER (WHERE column_name = 'pip') AS pip,
  max(num) FILTER (WHERE column_name = 'temperatura_tanque_aceite') AS temperatura_tanque_aceite,
  max(num) FILTER (WHERE column_name = 'presion_cilindro_hidraulico') AS presion_cilindro_hidraulico,
  max(num) FILTER (WHERE column_name = 'produccion_fluido_diaria') AS produccion_fluido_diaria,
  max(num) FILTER (WHERE column_name = 'produccion_petroleo_diaria') AS produccion_petroleo_diaria,
  max(num) FILTER (WHERE column_name = 'produccion_agua_diaria') AS produccion_agua_diaria,
  max(num) FILTER (WHERE column_name = 'produccion_gas_diaria') AS produccion_gas_diaria,
  max(num) FILTER (WHERE column_name = 'porcentaje_agua') AS porcentaje_agua,
  max(num) FILTER (WHERE column_name = 'monitor_llenado_gas') AS monitor_llenado_gas,
  max(num) FILTER (WHERE column_name = 'monitor_llenado_liquido') AS monitor_llenado_liquido,
  max(num) FILTER (WHERE column_name = 'fuga_diaria') AS fuga_diaria,
  max(num) FILTER (WHERE column_name = 'fluid_flow_monitor_bpd') AS fluid_flow_monitor_bpd,
  max(num) FILTER (WHERE column_name = 'medidor_produccion_fluido') AS medidor_produccion_fluido,
  max(num) FILTER (WHERE column_name = 'produccion_petroleo_acumulada') AS produccion_petroleo_acumulada,
  max(num) FILTER (WHERE column_name = 'medidor_produccion_agua') AS medidor_produccion_agua,
  max(num) FILTER (WHERE column_name = 'medidor_produccion_gas') AS medidor_produccion_gas,
  max(num) FILTER (WHERE column_name = 'spm_promedio') AS spm_promedio,
  max(num) FILTER (WHERE column_name = 'spm_solicitado_arriba') AS spm_solicitado_arriba,
  max(num) FILTER (WHERE column_name = 'spm_solicitado_abajo') AS spm_solicitado_abajo,
  max(num) FILTER (WHERE column_name = 'nivel_fluido_flop') AS nivel_fluido_flop,
  max(num) FILTER (WHERE column_name = 'pump_fill_monitor') AS pump_fill_monitor,
  max(num) FILTER (WHERE column_name = 'potencia_actual_motor') AS potencia_actual_motor,
  max(num) FILTER (WHERE column_name = 'current_amperage') AS current_amperage,
  max(num) FILTER (WHERE column_name = 'rpm_motor') AS rpm_motor,
  max(CAST(num AS BOOLEAN)) FILTER (WHERE column_name = 'estado_motor') AS estado_motor,
  max(num) FILTER (WHERE column_name = 'tiempo_actual_drive') AS tiempo_actual_drive,
  max(num) FILTER (WHERE column_name = 'longitud_carrera_nominal_unidad_in') AS longitud_carrera_nominal_unidad_in,
  max(num) FILTER (WHERE column_name = 'carrera_bomba_api') AS carrera_bomba_api,
  max(num) FILTER (WHERE column_name = 'rod_weight_buoyant') AS rod_weight_buoyant,
  max(num) FILTER (WHERE column_name = 'monitor_carga_bomba') AS monitor_carga_bomba,
  max(num) FILTER (WHERE column_name = 'maximum_rod_load') AS maximum_rod_load,
  max(num) FILTER (WHERE column_name = 'minimum_rod_load') AS minimum_rod_load,
  max(num) FILTER (WHERE column_name = 'carga_caja_engranajes') AS carga_caja_engranajes,
  max(num) FILTER (WHERE column_name = 'kwh_por_barril') AS kwh_por_barril,
  max(num) FILTER (WHERE column_name = 'eficiencia_levantamiento') AS eficiencia_levantamiento,
  max(num) FILTER (WHERE column_name = 'porcentaje_operacion_diario') AS porcentaje_operacion_diario,
  max(num) FILTER (WHERE column_name = 'tiempo_parada_poc_diario') AS tiempo_parada_poc_diario,
  max(CASE WHEN num = floor(num) THEN TRY_CAST(num AS INTEGER) END) FILTER (WHERE column_name = 'conteo_poc_diario') AS conteo_poc_diario,
  max(num) FILTER (WHERE column_name = 'anchor_vertical_depth') AS anchor_vertical_depth,
  max(num) FILTER (WHERE column_name = 'inclinacion_vastago') AS inclinacion_vastago,
  max(num) FILTER (WHERE column_name = 'inclinacion_cilindro_x') AS inclinacion_cilindro_x,
  max(num) FILTER (WHERE column_name = 'inclinacion_cilindro_y') AS inclinacion_cilindro_y,
  max(num) FILTER (WHERE column_name = 'alerta_inclinacion_grados') AS alerta_inclinacion_grados,
  max(num) FILTER (WHERE column_name = 'falla_inclinacion_grados') AS falla_inclinacion_grados,
  max(num) FILTER (WHERE column_name = 'posicion_lineal') AS posicion_lineal,
  max(CASE WHEN num = floor(num) THEN TRY_CAST(num AS BIGINT) END) FILTER (WHERE column_name = 'contador_emboladas') AS contador_emboladas,
  max(num) FILTER (WHERE column_name = 'horas_operacion_acumuladas') AS horas_operacion_acumuladas,
  max(num) FILTER (WHERE column_name = 'tiempo_operacion_medidor_acum') AS tiempo_operacion_medidor_acum,
  max(num) FILTER (WHERE column_name = 'energia_medidor_acumulada') AS energia_medidor_acumulada,
  max(CASE WHEN num = floor(num) THEN TRY_CAST(num AS BIGINT) END) FILTER (WHERE column_name = 'emboladas_medidor_acumuladas') AS emboladas_medidor_acumuladas,
  max(CASE WHEN num = floor(num) THEN TRY_CAST(num AS INTEGER) END) FILTER (WHERE column_name = 'emboladas_diarias') AS emboladas_diarias,
  max(num) FILTER (WHERE column_name = 'llenado_promedio_diario') AS llenado_promedio_diario,
  max(num) FILTER (WHERE column_name = 'potencia_medidor_diaria') AS potencia_medidor_diaria,
  max(CASE WHEN num = floor(num) THEN TRY_CAST(num AS BIGINT) END) FILTER (WHERE column_name = 'emboladas_arranque_poc') AS emboladas_arranque_poc,
  max(CASE WHEN num = floor(num) THEN TRY_CAST(num AS BIGINT) END) FILTER (WHERE column_name = 'emboladas_espera_poc') AS emboladas_espera_poc,
  max(CASE WHEN num = floor(num) THEN TRY_CAST(num AS BIGINT) END) FILTER (WHERE column_name = 'conteo_poc_medidor_acum') AS conteo_poc_medidor_acum,
  max(num) FILTER (WHERE column_name = 'tiempo_parada_poc_medidor_acum') AS tiempo_parada_poc_medidor_acum,
  max(num) FILTER (WHERE column_name = 'spm_promedio_diario_medidor') AS spm_promedio_diario_medidor,
  max(num) FILTER (WHERE column_name = 'nivel_fluido_dinamico') AS nivel_fluido_dinamico,
  max(CASE WHEN trim(measure) <> '' THEN measure END) FILTER (WHERE column_name = 'surface_rod_position') AS surface_rod_position,
  max(CASE WHEN trim(measure) <> '' THEN measure END) FILTER (WHERE column_name = 'surface_rod_load') AS surface_rod_load,
  max(CASE WHEN trim(measure) <> '' THEN measure END) FILTER (WHERE column_name = 'downhole_pump_position') AS downhole_pump_position,
  max(CASE WHEN trim(measure) <> '' THEN measure END) FILTER (WHERE column_name = 'downhole_pump_load') AS downhole_pump_load
FROM l WHERE timestamp_lectura IS NOT NULL GROUP BY well_id, timestamp_lectura
