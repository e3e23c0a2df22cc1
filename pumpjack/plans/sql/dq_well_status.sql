-- Each well's quality status over verdicts of the 24 hours before 2025-09-29.
WITH v AS (@@dq_range_check@@
), w AS (
  SELECT well_id, count(*) AS n, count(*) FILTER (WHERE verdict = 'FAIL') AS fails,
         count(*) FILTER (WHERE verdict = 'WARNING') AS warns
  FROM v WHERE timestamp_lectura >= TIMESTAMP '2025-09-28 00:00:00' GROUP BY well_id
)
SELECT m.well_id,
  CASE WHEN w.n IS NULL THEN 'NO_DATA' WHEN w.fails > 0 THEN 'FAIL'
       WHEN w.warns > 0 THEN 'WARNING' ELSE 'PASS' END AS status,
  CAST(coalesce(w.fails, 0) AS BIGINT) AS fails
FROM well_master m LEFT JOIN w USING (well_id)
