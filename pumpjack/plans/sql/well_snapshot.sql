-- Every well's whole newest merged reading; a silent well keeps a row of NULLs.
WITH r AS (@@_merged_readings@@
), latest AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY timestamp_lectura DESC) = 1
)
SELECT m.well_id, l.timestamp_lectura AS last_ts, l.* EXCLUDE (well_id, timestamp_lectura)
FROM (SELECT well_id FROM well_master) m LEFT JOIN latest l USING (well_id)
