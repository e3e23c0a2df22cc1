-- Wells in picker order: offline, then stopped, then the rest; by trimmed name, then id.
WITH l AS (@@link_status@@
), s AS (
  SELECT well_id, bool_or(estado_motor) AS motor FROM well_readings
  GROUP BY well_id, timestamp_lectura
  QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY timestamp_lectura DESC) = 1
), p AS (
  SELECT m.well_id, trim(m.nombre_pozo) AS nombre_pozo,
    CASE WHEN l.state = 'OFFLINE' THEN 1 WHEN s.motor = false THEN 2 ELSE 3 END AS priority
  FROM well_master m LEFT JOIN l USING (well_id) LEFT JOIN s USING (well_id)
)
SELECT well_id, nombre_pozo, priority,
  CAST(row_number() OVER (ORDER BY priority, nombre_pozo NULLS LAST, well_id) AS INTEGER) AS position
FROM p
