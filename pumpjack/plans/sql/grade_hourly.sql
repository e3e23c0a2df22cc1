-- Hourly grades of running MTBF, uptime, energy per barrel and volumetric efficiency.
WITH rm AS (@@running_mtbf@@
), hk AS (@@hourly_kpis@@
), tg AS (@@resolve_targets@@
), g AS (
  SELECT hk.well_id, hk.day, hk.hour, 'kpi_mtbf' AS metric, CAST(rm.mtbf_running AS DOUBLE) AS value,
         CAST(tg.mtbf_target AS DOUBLE) AS reference, 'H' AS dir, 20.0 AS t0, 0.0 AS t1, -20.0 AS t3, -50.0 AS t4
  FROM hk JOIN rm USING (well_id, day, hour) LEFT JOIN tg USING (well_id)
  UNION ALL
  SELECT hk.well_id, hk.day, hk.hour, 'kpi_uptime', hk.uptime_pct, tg.uptime_target, 'H', 5.0, 0.0, -5.0, -10.0
  FROM hk LEFT JOIN tg USING (well_id)
  UNION ALL
  SELECT hk.well_id, hk.day, hk.hour, 'kpi_kwh_bbl', hk.kwh_bbl, tg.kwh_bbl_target, 'L', -10.0, 0.0, 20.0, 50.0
  FROM hk LEFT JOIN tg USING (well_id)
  UNION ALL
  SELECT hk.well_id, hk.day, hk.hour, 'kpi_vol_eff', hk.vol_eff_pct, tg.vol_eff_target, 'H', 10.0, 0.0, -15.0, -30.0
  FROM hk LEFT JOIN tg USING (well_id)
), v AS (
  SELECT *, CASE WHEN value IS NOT NULL AND reference IS NOT NULL AND reference <> 0
    THEN round(CAST((value - reference) / reference * 100 AS DECIMAL(38,10)), 2)::DOUBLE END AS variance
  FROM g
), l AS (
  SELECT *, CAST(CASE WHEN value IS NULL THEN 7 WHEN reference IS NULL OR reference = 0 THEN 1
    WHEN dir = 'H' THEN CASE WHEN variance >= t0 THEN 0 WHEN variance >= t1 THEN 1 WHEN variance >= t3 THEN 3 WHEN variance >= t4 THEN 4 ELSE 5 END
    ELSE CASE WHEN variance <= t0 THEN 0 WHEN variance <= t1 THEN 1 WHEN variance <= t3 THEN 3 WHEN variance <= t4 THEN 4 ELSE 5 END END AS INTEGER) AS level
  FROM v
)
SELECT well_id, day, hour, metric, value, reference, variance, level,
  CASE level WHEN 0 THEN 'Óptimo' WHEN 1 THEN 'Normal' WHEN 3 THEN 'Alerta' WHEN 4 THEN 'Crítico' WHEN 5 THEN 'En Falla' WHEN 7 THEN 'Sin Datos' END AS status,
  CASE level WHEN 0 THEN '#00CC66' WHEN 1 THEN '#99CC00' WHEN 3 THEN '#FFBB33' WHEN 4 THEN '#FF4444' WHEN 5 THEN '#CC0000' WHEN 7 THEN '#B0B0B0' END AS colour
FROM l
