-- Wells with KPI alerts (level 3 or worse, no data included), offline or stopped.
WITH g AS (@@grade_snapshot_kpis@@
), gl AS (@@grade_loads@@
), l AS (@@link_status@@
), s AS (
  SELECT well_id, bool_or(estado_motor) AS motor FROM well_readings
  GROUP BY well_id, timestamp_lectura
  QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY timestamp_lectura DESC) = 1
), lv AS (
  SELECT well_id,
    max(level) FILTER (WHERE metric = 'kpi_mtbf') AS mtbf,
    max(level) FILTER (WHERE metric = 'kpi_uptime') AS uptime,
    max(level) FILTER (WHERE metric = 'kpi_kwh_bbl') AS kwh,
    max(level) FILTER (WHERE metric = 'kpi_vol_eff') AS vol
  FROM g GROUP BY well_id
), f AS (
  SELECT m.well_id, coalesce(lv.mtbf >= 3, false) AS alert_mtbf,
    coalesce(lv.uptime >= 3, false) AS alert_uptime, coalesce(lv.kwh >= 3, false) AS alert_kwh,
    coalesce(lv.vol >= 3, false) AS alert_vol_eff,
    coalesce(gl.rod_load_level >= 3, false) AS alert_rod_load, l.state, s.motor
  FROM well_master m LEFT JOIN lv USING (well_id) LEFT JOIN gl USING (well_id)
  LEFT JOIN l USING (well_id) LEFT JOIN s USING (well_id)
), c AS (
  SELECT *, CAST(alert_mtbf AS INTEGER) + CAST(alert_uptime AS INTEGER) + CAST(alert_kwh AS INTEGER)
            + CAST(alert_vol_eff AS INTEGER) + CAST(alert_rod_load AS INTEGER) AS alerts FROM f
)
SELECT well_id, alert_mtbf, alert_uptime, alert_kwh, alert_vol_eff, alert_rod_load,
  CAST(alerts AS INTEGER) AS alerts, state, motor
FROM c WHERE alerts > 0 OR state = 'OFFLINE' OR motor = false
