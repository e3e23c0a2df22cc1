-- Per-well counts per layer, each counted on its own table before joining.
WITH rd AS (
  SELECT well_id, count(*) AS readings, count(DISTINCT CAST(timestamp_lectura AS DATE)) AS days
  FROM well_readings GROUP BY well_id
), rs AS (SELECT well_id, count(*) AS reserves FROM reserve_records GROUP BY well_id)
SELECT m.well_id, CAST(coalesce(readings, 0) AS BIGINT) AS readings,
  CAST(coalesce(reserves, 0) AS BIGINT) AS reserves, CAST(coalesce(days, 0) AS BIGINT) AS days,
  CASE WHEN coalesce(readings, 0) > 0 AND coalesce(days, 0) > 0 THEN 'OK' ELSE 'MISSING' END AS status
FROM well_master m LEFT JOIN rd USING (well_id) LEFT JOIN rs USING (well_id)
