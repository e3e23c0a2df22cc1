-- Share of each well-day's readings carrying a pump intake pressure.
WITH dr AS (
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
)
SELECT well_id, day, valid_readings / readings * 100 AS completeness_pct,
       CASE WHEN valid_readings / readings >= 0.9 THEN 'OK' ELSE 'WARNING' END AS state
FROM d
