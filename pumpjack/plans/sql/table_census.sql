-- Rows, wells and time span of the telemetry and model tables.
SELECT 'well_readings' AS table_name, count(*) AS rows, count(DISTINCT well_id) AS wells,
  min(timestamp_lectura) AS first_ts, max(timestamp_lectura) AS last_ts FROM well_readings
UNION ALL SELECT 'scada_landing', count(*), count(DISTINCT unit_id), min(moddate), max(moddate) FROM scada_landing
UNION ALL SELECT 'card_strokes', count(*), count(DISTINCT well_id), min(stroke_ts), max(stroke_ts) FROM card_strokes
UNION ALL SELECT 'inflow_results', count(*), count(DISTINCT well_id), min(fecha_calculo), max(fecha_calculo) FROM inflow_results
UNION ALL SELECT 'decline_fits', count(*), count(DISTINCT well_id), min(fecha_analisis), max(fecha_analisis) FROM decline_fits
UNION ALL SELECT 'reserve_records', count(*), count(DISTINCT well_id), CAST(min(fecha_registro) AS TIMESTAMP), CAST(max(fecha_registro) AS TIMESTAMP) FROM reserve_records
