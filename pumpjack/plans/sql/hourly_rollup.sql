-- Hourly facts: merged readings grouped by well, date and hour.
WITH r AS (
  SELECT well_id, timestamp_lectura,
         max(spm_promedio) AS spm_promedio, max(presion_cabezal) AS presion_cabezal,
         max(presion_casing) AS presion_casing, max(pip) AS pip,
         max(presion_descarga_bomba) AS presion_descarga_bomba,
         max(temperatura_tanque_aceite) AS temperatura_tanque_aceite,
         max(current_amperage) AS current_amperage,
         max(potencia_actual_motor) AS potencia_actual_motor,
         max(fluid_flow_monitor_bpd) AS fluid_flow_monitor_bpd,
         max(longitud_carrera_nominal_unidad_in) AS longitud_carrera_nominal_unidad_in,
         max(produccion_petroleo_diaria) AS produccion_petroleo_diaria,
         max(produccion_agua_diaria) AS produccion_agua_diaria,
         max(produccion_gas_diaria) AS produccion_gas_diaria,
         max(produccion_fluido_diaria) AS produccion_fluido_diaria,
         max(conteo_poc_diario) AS conteo_poc_diario,
         bool_or(estado_motor) AS estado_motor,
         max(horas_operacion_acumuladas) AS horas_operacion_acumuladas
  FROM well_readings GROUP BY well_id, timestamp_lectura
), h AS (
  SELECT well_id, CAST(timestamp_lectura AS DATE) AS day,
         CAST(hour(timestamp_lectura) AS INTEGER) AS hour,
         avg(spm_promedio) AS spm, avg(presion_cabezal) AS whp, avg(presion_casing) AS chp,
         avg(pip) AS pip, avg(presion_descarga_bomba) AS pdp,
         avg(temperatura_tanque_aceite) AS tank_temp, avg(current_amperage) AS amperage,
         avg(potencia_actual_motor) AS power_hp, avg(fluid_flow_monitor_bpd) AS fluid_flow,
         max(longitud_carrera_nominal_unidad_in) AS stroke_length,
         max(produccion_petroleo_diaria) AS oil_counter,
         max(produccion_agua_diaria) AS water_counter,
         max(produccion_gas_diaria) AS gas_counter,
         max(produccion_fluido_diaria) AS fluid_counter,
         CAST(max(conteo_poc_diario) AS BIGINT) AS failures_day,
         bool_or(estado_motor) AS motor_on_any,
         max(horas_operacion_acumuladas) - min(horas_operacion_acumuladas) AS span,
         count(*) AS readings
  FROM r GROUP BY ALL
)
SELECT well_id, day, hour,
       round(CAST(spm AS DECIMAL(38,10)), 2)::DOUBLE AS spm,
       round(CAST(whp AS DECIMAL(38,10)), 2)::DOUBLE AS whp,
       round(CAST(chp AS DECIMAL(38,10)), 2)::DOUBLE AS chp,
       round(CAST(pip AS DECIMAL(38,10)), 2)::DOUBLE AS pip,
       round(CAST(pdp AS DECIMAL(38,10)), 2)::DOUBLE AS pdp,
       round(CAST(tank_temp AS DECIMAL(38,10)), 2)::DOUBLE AS tank_temp,
       round(CAST(amperage AS DECIMAL(38,10)), 2)::DOUBLE AS amperage,
       round(CAST(power_hp AS DECIMAL(38,10)), 2)::DOUBLE AS power_hp,
       round(CAST(fluid_flow AS DECIMAL(38,10)), 2)::DOUBLE AS fluid_flow,
       round(CAST(stroke_length AS DECIMAL(38,10)), 2)::DOUBLE AS stroke_length,
       round(CAST(oil_counter AS DECIMAL(38,10)), 2)::DOUBLE AS oil_counter,
       round(CAST(water_counter AS DECIMAL(38,10)), 2)::DOUBLE AS water_counter,
       round(CAST(gas_counter AS DECIMAL(38,10)), 2)::DOUBLE AS gas_counter,
       round(CAST(fluid_counter AS DECIMAL(38,10)), 2)::DOUBLE AS fluid_counter,
       failures_day, motor_on_any,
       CASE WHEN span IS NULL THEN 60.0
            ELSE least(60.0, round(CAST(span * 60 AS DECIMAL(38,10)), 2)::DOUBLE) END AS run_min,
       readings
FROM h
