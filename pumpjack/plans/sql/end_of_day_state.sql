-- Motor state of each well-day's last merged reading.
WITH r AS (
  SELECT well_id, timestamp_lectura, bool_or(estado_motor) AS motor
  FROM well_readings GROUP BY well_id, timestamp_lectura
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY well_id, CAST(timestamp_lectura AS DATE)
                               ORDER BY timestamp_lectura DESC) AS rn
  FROM r
)
SELECT well_id, CAST(timestamp_lectura AS DATE) AS day, timestamp_lectura AS last_ts,
       motor AS motor_on_end
FROM ranked WHERE rn = 1
