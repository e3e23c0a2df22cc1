-- Wells whose current values break each consistency rule.
WITH r AS (@@_merged_readings@@
), s AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY timestamp_lectura DESC) = 1
), rr AS (
  SELECT well_id, max(presion_fondo_fluyente_critico) AS pfc, max(presion_estatica_yacimiento) AS pe
  FROM reserve_records GROUP BY well_id, fecha_registro
  QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY fecha_registro DESC) = 1
), x AS (
  SELECT m.well_id, s.maximum_rod_load AS mx, s.minimum_rod_load AS mn, s.rod_weight_buoyant AS rw,
    s.presion_cabezal AS whp, rr.pfc, rr.pe, m.profundidad_vertical_bomba AS pb,
    m.profundidad_vertical_yacimiento AS py, m.radio_pozo AS rp, m.radio_drenaje AS rd
  FROM well_master m LEFT JOIN s USING (well_id) LEFT JOIN rr USING (well_id)
)
SELECT 'RC-001' AS rule_code, 'CRITICAL' AS severity,
  count(*) FILTER (WHERE mx IS NOT NULL AND mn IS NOT NULL) AS checked,
  count(*) FILTER (WHERE mx IS NOT NULL AND mn IS NOT NULL AND NOT (mx > mn)) AS violations FROM x
UNION ALL SELECT 'RC-002', 'HIGH', count(*) FILTER (WHERE mx IS NOT NULL AND rw IS NOT NULL),
  count(*) FILTER (WHERE mx IS NOT NULL AND rw IS NOT NULL AND NOT (mx > rw)) FROM x
UNION ALL SELECT 'RC-003', 'CRITICAL', count(*) FILTER (WHERE whp IS NOT NULL AND pfc IS NOT NULL),
  count(*) FILTER (WHERE whp IS NOT NULL AND pfc IS NOT NULL AND NOT (whp < pfc)) FROM x
UNION ALL SELECT 'RC-004', 'HIGH', count(*) FILTER (WHERE pfc IS NOT NULL AND pe IS NOT NULL),
  count(*) FILTER (WHERE pfc IS NOT NULL AND pe IS NOT NULL AND NOT (pfc < pe)) FROM x
UNION ALL SELECT 'RC-005', 'MEDIUM', count(*) FILTER (WHERE pb IS NOT NULL AND py IS NOT NULL),
  count(*) FILTER (WHERE pb IS NOT NULL AND py IS NOT NULL AND NOT (pb < py)) FROM x
UNION ALL SELECT 'RC-006', 'MEDIUM', count(*) FILTER (WHERE rp IS NOT NULL AND rd IS NOT NULL),
  count(*) FILTER (WHERE rp IS NOT NULL AND rd IS NOT NULL AND NOT (rp < rd)) FROM x
