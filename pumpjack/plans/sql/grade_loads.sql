-- Unit and rod load bands and the pump stroke colour per well.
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
), vr AS (
  SELECT s.well_id,
    coalesce(s.fluid_flow_monitor_bpd, s.produccion_fluido_diaria) AS flow,
    coalesce(list_max(CASE WHEN len(list_filter(string_split(regexp_replace(s.downhole_pump_position, '[\[\]\s]', '', 'g'), ','), lambda t: regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$'))) > 0 THEN list_transform(list_filter(string_split(regexp_replace(s.downhole_pump_position, '[\[\]\s]', '', 'g'), ','), lambda t: regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$')), lambda t: CAST(t AS DOUBLE)) END), list_max(CASE WHEN len(list_filter(string_split(regexp_replace(s.surface_rod_position, '[\[\]\s]', '', 'g'), ','), lambda t: regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$'))) > 0 THEN list_transform(list_filter(string_split(regexp_replace(s.surface_rod_position, '[\[\]\s]', '', 'g'), ','), lambda t: regexp_matches(t, '^[+-]?[0-9]+(\.[0-9]+)?$')), lambda t: CAST(t AS DOUBLE)) END)) AS pump_stroke,
    s.spm_promedio, s.pump_fill_monitor, tg.spm_target, tg.stroke_target, tg.fill_target
  FROM s LEFT JOIN tg USING (well_id)
), var AS (
  SELECT well_id, flow, pump_stroke,
    CASE WHEN spm_target <> 0 THEN round(CAST((spm_promedio - spm_target) / spm_target * 100 AS DECIMAL(38,10)), 2)::DOUBLE END AS spm_var,
    CASE WHEN stroke_target <> 0 THEN round(CAST((pump_stroke - stroke_target) / stroke_target * 100 AS DECIMAL(38,10)), 2)::DOUBLE END AS stroke_var,
    CASE WHEN fill_target <> 0 THEN round(CAST((pump_fill_monitor - fill_target) / fill_target * 100 AS DECIMAL(38,10)), 2)::DOUBLE END AS fill_var
  FROM vr
), ld AS (
  SELECT m.well_id, phys.unit_load_pct AS ul, mt.rod_load_pct AS rl, var.stroke_var AS sv
  FROM well_master m LEFT JOIN phys USING (well_id) LEFT JOIN mt USING (well_id) LEFT JOIN var USING (well_id)
), gl AS (
  SELECT well_id,
    CAST(CASE WHEN ul IS NULL THEN 7 WHEN ul <= 85 THEN 0 WHEN ul <= 115 THEN 3 ELSE 4 END AS INTEGER) AS unit_load_level,
    CASE WHEN ul IS NULL THEN 'SIN DATOS' WHEN ul <= 85 THEN 'NORMAL' WHEN ul <= 115 THEN 'ALERTA' ELSE 'CRÍTICO' END AS unit_load_label,
    CASE WHEN ul IS NULL THEN '#B0B0B0' WHEN ul <= 85 THEN '#00CC66' WHEN ul <= 115 THEN '#FFBB33' ELSE '#FF4444' END AS unit_load_colour,
    CAST(CASE WHEN rl IS NULL THEN 7 WHEN rl <= 85 THEN 0 WHEN rl <= 115 THEN 3 ELSE 4 END AS INTEGER) AS rod_load_level,
    CASE WHEN rl IS NULL THEN 'SIN DATOS' WHEN rl <= 85 THEN 'NORMAL' WHEN rl <= 115 THEN 'ALERTA' ELSE 'CRÍTICO' END AS rod_load_label,
    CASE WHEN rl IS NULL THEN '#B0B0B0' WHEN rl <= 85 THEN '#00CC66' WHEN rl <= 115 THEN '#FFBB33' ELSE '#FF4444' END AS rod_load_colour,
    CASE WHEN sv IS NULL THEN '#B0B0B0' WHEN abs(sv) <= 5 THEN '#00CC66' WHEN abs(sv) <= 15 THEN '#FFBB33' ELSE '#FF4444' END AS stroke_colour
  FROM ld
)
SELECT * FROM gl
