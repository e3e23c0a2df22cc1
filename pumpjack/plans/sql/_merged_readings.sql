-- Readings merged per (well, timestamp): every column its largest non-null value.
SELECT well_id, timestamp_lectura, max(COLUMNS(* EXCLUDE (well_id, timestamp_lectura)))
FROM well_readings GROUP BY well_id, timestamp_lectura
