-- Hourly KPIs from hourly facts and the well's pump geometry.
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
), k AS (
  SELECT h.*, m.diametro_embolo_bomba AS dia,
         coalesce(h.stroke_length, m.longitud_carrera_nominal_unidad_in) AS len,
         CASE WHEN run_min > 0 AND spm > 0 THEN round(CAST(3.14159265 / 4 * m.diametro_embolo_bomba * m.diametro_embolo_bomba * coalesce(h.stroke_length, m.longitud_carrera_nominal_unidad_in) * spm * run_min / 9702 AS DECIMAL(38,10)), 2)::DOUBLE END AS theoretical_bbl
  FROM h LEFT JOIN well_master m USING (well_id)
)
SELECT well_id, day, hour, run_min / 60 * 100 AS uptime_pct,
  CASE WHEN run_min > 0 AND fluid_inc > 0
       THEN round(CAST(power_hp * 0.7457 * (run_min / 60) / fluid_inc AS DECIMAL(38,10)), 4)::DOUBLE END AS kwh_bbl,
  theoretical_bbl,
  CASE WHEN fluid_inc > 0 AND theoretical_bbl > 0
       THEN round(CAST(least(fluid_inc / theoretical_bbl * 100, 150.0) AS DECIMAL(38,10)), 2)::DOUBLE END AS vol_eff_pct
FROM k
