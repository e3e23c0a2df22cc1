-- Per-hour increments of the daily counters within each well-day.
WITH r AS (
  SELECT well_id, timestamp_lectura,
         max(produccion_petroleo_diaria) AS oil, max(produccion_agua_diaria) AS water,
         max(produccion_gas_diaria) AS gas, max(produccion_fluido_diaria) AS fluid,
         max(conteo_poc_diario) AS poc
  FROM well_readings GROUP BY well_id, timestamp_lectura
), h AS (
  SELECT well_id, CAST(timestamp_lectura AS DATE) AS day,
         CAST(hour(timestamp_lectura) AS INTEGER) AS hour,
         max(oil) AS oil, max(water) AS water, max(gas) AS gas, max(fluid) AS fluid,
         CAST(max(poc) AS BIGINT) AS poc
  FROM r GROUP BY ALL
), p AS (
  SELECT *, lag(oil) OVER w AS p_oil, lag(water) OVER w AS p_water, lag(gas) OVER w AS p_gas,
         lag(fluid) OVER w AS p_fluid, lag(poc) OVER w AS p_poc
  FROM h WINDOW w AS (PARTITION BY well_id, day ORDER BY hour)
)
SELECT well_id, day, hour,
  round(CAST(CASE WHEN hour = 0 THEN oil WHEN oil IS NULL OR p_oil IS NULL THEN 0
             WHEN oil - p_oil < 0 THEN oil ELSE oil - p_oil END AS DECIMAL(38,10)), 2)::DOUBLE AS oil_inc,
  round(CAST(CASE WHEN hour = 0 THEN water WHEN water IS NULL OR p_water IS NULL THEN 0
             ELSE greatest(0, water - p_water) END AS DECIMAL(38,10)), 2)::DOUBLE AS water_inc,
  round(CAST(CASE WHEN hour = 0 THEN gas WHEN gas IS NULL OR p_gas IS NULL THEN 0
             ELSE greatest(0, gas - p_gas) END AS DECIMAL(38,10)), 2)::DOUBLE AS gas_inc,
  round(CAST(CASE WHEN hour = 0 THEN fluid WHEN fluid IS NULL OR p_fluid IS NULL THEN 0
             ELSE greatest(0, fluid - p_fluid) END AS DECIMAL(38,10)), 2)::DOUBLE AS fluid_inc,
  CAST(CASE WHEN hour = 0 THEN poc WHEN poc IS NULL THEN 0
       ELSE greatest(0, poc - coalesce(p_poc, 0)) END AS BIGINT) AS failures_inc,
  round(CAST(oil AS DECIMAL(38,10)), 2)::DOUBLE AS day_oil
FROM p
