-- The twenty busiest landing tags.
WITH l AS (
  SELECT var_id, unit_id, CAST(moddate AS DATE) + try_cast(modtime AS TIME) AS ts FROM scada_landing
), t AS (
  SELECT var_id, count(*) AS rows, count(DISTINCT unit_id) AS wells,
         min(ts) AS first_seen, max(ts) AS last_seen
  FROM l GROUP BY var_id ORDER BY rows DESC, var_id LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, var_id) AS INTEGER) AS rank, var_id, rows,
       wells, first_seen, last_seen FROM t
