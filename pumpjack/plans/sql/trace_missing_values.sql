-- Where the values of every tag get lost: landing, readings, well-days or current state.
WITH l AS (
  SELECT t.var_id, m.well_id IS NOT NULL AS known, replace(trim(measure), ',', '.') AS number,
         CASE WHEN t.value_type = 'string' THEN trim(measure) <> ''
              ELSE regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND (t.value_type <> 'int' OR TRY_CAST(number AS DOUBLE) % 1 = 0)
         END AS readable
  FROM scada_landing s JOIN tag_map t USING (var_id) LEFT JOIN well_master m ON s.unit_id = m.well_id
), landed AS (
  SELECT var_id, count(*) AS landing_rows, count(*) FILTER (WHERE NOT known) AS landing_no_well,
         count(*) FILTER (WHERE known AND readable IS NOT TRUE) AS landing_unreadable
  FROM l GROUP BY var_id
), flags AS (
  SELECT well_id, timestamp_lectura,
         max(CASE WHEN COLUMNS(* EXCLUDE (well_id, timestamp_lectura)) IS NULL THEN 0 ELSE 1 END)
           AS '\0'
  FROM well_readings SEMI JOIN well_master USING (well_id) GROUP BY well_id, timestamp_lectura
), cells AS (
  UNPIVOT flags ON COLUMNS(* EXCLUDE (well_id, timestamp_lectura)) INTO NAME column_name VALUE found
), newest AS (
  SELECT well_id, max(timestamp_lectura) AS ts FROM flags GROUP BY well_id
), days AS (
  SELECT column_name, well_id, count(*) AS n, sum(found) AS found
  FROM cells GROUP BY column_name, well_id, CAST(timestamp_lectura AS DATE)
), wells AS (
  SELECT column_name, well_id, sum(n) AS n, sum(found) AS found,
         count(*) FILTER (WHERE found = 0) AS empty_days
  FROM days GROUP BY column_name, well_id
), lost AS (
  SELECT c.column_name, count(*) AS n
  FROM cells c JOIN newest w ON c.well_id = w.well_id AND timestamp_lectura = ts
  JOIN wells v ON v.column_name = c.column_name AND v.well_id = c.well_id
  WHERE c.found = 0 AND v.found > 0 GROUP BY c.column_name
)
SELECT t.column_name, t.var_id, coalesce(any_value(landing_rows), 0) AS landing_rows,
       coalesce(any_value(landing_no_well), 0) AS landing_no_well,
       coalesce(any_value(landing_unreadable), 0) AS landing_unreadable,
       CAST(sum(wells.n) AS BIGINT) AS readings, CAST(sum(wells.n - found) AS BIGINT) AS null_readings,
       CAST(sum(empty_days) AS BIGINT) AS days_without,
       (SELECT count(*) FROM well_master) - count(*) FILTER (WHERE found > 0) AS wells_never,
       coalesce(any_value(lost.n), 0) AS wells_lost_now
FROM tag_map t LEFT JOIN landed ON landed.var_id = t.var_id
LEFT JOIN wells ON wells.column_name = t.column_name
LEFT JOIN lost ON lost.column_name = t.column_name GROUP BY t.column_name, t.var_id
