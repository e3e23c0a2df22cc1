-- Hourly fluid level, tank temperature, buoyant rod weight and the day's lift efficiency.
WITH r AS (
  SELECT well_id, timestamp_lectura,
         max(spm_promedio) AS spm_promedio, max(potencia_actual_motor) AS potencia,
         max(pip) AS pip, max(temperatura_tanque_aceite) AS tank,
         max(longitud_carrera_nominal_unidad_in) AS stroke,
         max(produccion_petroleo_diaria) AS oil, max(produccion_fluido_diaria) AS fluid,
         max(conteo_poc_diario) AS poc, max(horas_operacion_acumuladas) AS horas
  FROM well_readings GROUP BY well_id, timestamp_lectura
), h0 AS (
  SELECT well_id, CAST(timestamp_lectura AS DATE) AS day,
         CAST(hour(timestamp_lectura) AS INTEGER) AS hour,
         avg(spm_promedio) AS spm, avg(potencia) AS power_hp, avg(pip) AS pip,
         avg(tank) AS tank_temp, max(stroke) AS stroke_length,
         max(oil) AS oil, max(fluid) AS fluid, CAST(max(poc) AS BIGINT) AS poc,
         max(horas) - min(horas) AS span
  FROM r GROUP BY ALL
), h1 AS (
  SELECT *, lag(oil) OVER w AS p_oil, lag(fluid) OVER w AS p_fluid, lag(poc) OVER w AS p_poc
  FROM h0 WINDOW w AS (PARTITION BY well_id, day ORDER BY hour)
), h AS (
  SELECT well_id, day, hour,
    round(CAST(spm AS DECIMAL(38,10)), 2)::DOUBLE AS spm, round(CAST(power_hp AS DECIMAL(38,10)), 2)::DOUBLE AS power_hp,
    round(CAST(pip AS DECIMAL(38,10)), 2)::DOUBLE AS pip, round(CAST(tank_temp AS DECIMAL(38,10)), 2)::DOUBLE AS tank_temp,
    round(CAST(stroke_length AS DECIMAL(38,10)), 2)::DOUBLE AS stroke_length,
    CASE WHEN span IS NULL THEN 60.0
         ELSE least(60.0, round(CAST(span * 60 AS DECIMAL(38,10)), 2)::DOUBLE) END AS run_min,
    round(CAST(CASE WHEN hour = 0 THEN oil WHEN oil IS NULL OR p_oil IS NULL THEN 0
             WHEN oil - p_oil < 0 THEN oil ELSE oil - p_oil END AS DECIMAL(38,10)), 2)::DOUBLE AS oil_inc,
    round(CAST(CASE WHEN hour = 0 THEN fluid WHEN fluid IS NULL OR p_fluid IS NULL THEN 0
             ELSE greatest(0, fluid - p_fluid) END AS DECIMAL(38,10)), 2)::DOUBLE AS fluid_inc,
    CAST(CASE WHEN hour = 0 THEN poc WHEN poc IS NULL THEN 0
         ELSE greatest(0, poc - coalesce(p_poc, 0)) END AS BIGINT) AS failures_inc
  FROM h1
), dr AS (
  SELECT well_id, timestamp_lectura,
         max(spm_promedio) AS spm_promedio, max(emboladas_diarias) AS emboladas_diarias,
         max(horas_operacion_acumuladas) AS horas, max(tiempo_parada_poc_diario) AS downtime,
         max(produccion_fluido_diaria) AS fluid, max(produccion_petroleo_diaria) AS oil,
         max(produccion_agua_diaria) AS water, max(produccion_gas_diaria) AS gas,
         max(porcentaje_agua) AS porcentaje_agua, max(energia_medidor_acumulada) AS energia,
         max(presion_cabezal) AS whp, max(pip) AS pip, max(llenado_promedio_diario) AS fill,
         max(conteo_poc_diario) AS poc
  FROM well_readings GROUP BY well_id, timestamp_lectura
), d AS (
  SELECT well_id, CAST(timestamp_lectura AS DATE) AS day,
         avg(spm_promedio) AS spm_avg,
         coalesce(least(24.0, max(horas) - min(horas)), 24.0) AS run_hours,
         max(downtime) AS downtime, max(fluid) AS fluid, max(oil) AS oil, max(water) AS water,
         max(gas) AS gas, avg(porcentaje_agua) AS water_cut,
         max(energia) - min(energia) AS energy_kwh, avg(whp) AS whp, avg(pip) AS pip,
         max(fill) AS pump_fill, CAST(max(poc) AS BIGINT) AS failures,
         count(*) AS readings, count(pip) AS valid_readings
  FROM dr GROUP BY ALL
), dk AS (
  SELECT d.*, 0.0010 * m.diametro_embolo_bomba * m.diametro_embolo_bomba
              * m.longitud_carrera_nominal_unidad_in * d.spm_avg * 1440 AS theoretical_bbl
  FROM d LEFT JOIN well_master m USING (well_id)
), rv0 AS (
  SELECT well_id, fecha_registro, max(gravedad_api) AS gravedad_api,
         max(reserva_inicial_teorica) AS reserva_inicial_teorica
  FROM reserve_records GROUP BY ALL
), rv AS (
  SELECT * FROM rv0 WHERE (well_id, fecha_registro) IN
    (SELECT (well_id, max(fecha_registro)) FROM rv0 GROUP BY well_id)
)
SELECT h.well_id, h.day, h.hour,
  round(CAST(h.pip / (0.433 * (141.5 / (131.5 + rv.gravedad_api))) AS DECIMAL(38,10)), 2)::DOUBLE AS fluid_level_ft,
  h.tank_temp AS tank_temp_f,
  round(CAST(m.peso_sarta_aire / 1000 AS DECIMAL(38,10)), 2)::DOUBLE * (1 - coalesce(rv.gravedad_api, 30.0) / 141.5) AS buoyant_rod_weight,
  CASE WHEN dk.fluid > 0 AND dk.theoretical_bbl > 0
       THEN round(CAST(dk.fluid / dk.theoretical_bbl * 100 AS DECIMAL(38,10)), 2)::DOUBLE END AS lift_eff_pct
FROM h LEFT JOIN dk ON h.well_id = dk.well_id AND h.day = dk.day
LEFT JOIN well_master m ON h.well_id = m.well_id
LEFT JOIN rv ON h.well_id = rv.well_id
