-- Newest inflow result per well and the inflow efficiency of its current fluid rate.
WITH r AS (
  SELECT well_id, max(produccion_fluido_diaria) AS q FROM well_readings
  GROUP BY well_id, timestamp_lectura
  QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY timestamp_lectura DESC) = 1
), n AS (
  SELECT * FROM inflow_results WHERE qmax IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY fecha_calculo DESC, metodo, origen) = 1
)
SELECT m.well_id, n.fecha_calculo AS result_ts, n.qmax, n.pwf_actual AS pwf,
  CASE WHEN r.q > 0 AND n.qmax > 0 THEN least(r.q / n.qmax * 100, 100.0) END AS efficiency_pct
FROM well_master m LEFT JOIN r USING (well_id) LEFT JOIN n USING (well_id)
