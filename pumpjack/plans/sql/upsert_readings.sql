-- Readings before 2025-09-15 merged with a corrected batch from 2025-09-10 on.
WITH r AS (
  SELECT well_id, timestamp_lectura, max(pip) AS pip, max(presion_cabezal) AS presion_cabezal,
         bool_or(estado_motor) AS estado_motor,
         max(produccion_petroleo_diaria) AS produccion_petroleo_diaria
  FROM well_readings GROUP BY ALL
), t AS (SELECT * FROM r WHERE timestamp_lectura < TIMESTAMP '2025-09-15 00:00:00'
), u AS (
  SELECT well_id, timestamp_lectura, pip + 1 AS pip, presion_cabezal, estado_motor,
         produccion_petroleo_diaria
  FROM r WHERE timestamp_lectura >= TIMESTAMP '2025-09-10 00:00:00'
)
SELECT coalesce(t.well_id, u.well_id) AS well_id,
  coalesce(t.timestamp_lectura, u.timestamp_lectura) AS timestamp_lectura,
  CASE WHEN u.well_id IS NOT NULL THEN u.pip ELSE t.pip END AS pip,
  CASE WHEN u.well_id IS NOT NULL THEN u.presion_cabezal ELSE t.presion_cabezal END AS presion_cabezal,
  CASE WHEN u.well_id IS NOT NULL THEN u.estado_motor ELSE t.estado_motor END AS estado_motor,
  CASE WHEN t.well_id IS NOT NULL THEN t.produccion_petroleo_diaria
       ELSE u.produccion_petroleo_diaria END AS produccion_petroleo_diaria
FROM t FULL OUTER JOIN u ON t.well_id = u.well_id AND t.timestamp_lectura = u.timestamp_lectura
