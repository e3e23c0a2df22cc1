-- Stops of each well's motor: unbroken series of readings with the motor off.
WITH r AS (
  SELECT well_id, timestamp_lectura AS ts, bool_or(estado_motor) AS motor
  FROM well_readings WHERE timestamp_lectura IS NOT NULL
  GROUP BY well_id, timestamp_lectura HAVING bool_or(estado_motor) IS NOT NULL
), s AS (
  SELECT *, count(*) FILTER (WHERE motor) OVER w AS starts,
         min(CASE WHEN motor THEN ts END)
           OVER (PARTITION BY well_id ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_on
  FROM r WINDOW w AS (PARTITION BY well_id ORDER BY ts)
)
SELECT well_id, min(ts) AS start_ts, any_value(next_on) AS restart_ts,
       epoch(any_value(next_on) - min(ts)) / 60.0 AS minutes, count(*) AS readings
FROM s WHERE NOT motor GROUP BY well_id, starts
