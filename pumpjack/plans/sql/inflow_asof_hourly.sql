-- Qmax of the newest inflow result at or before each well-hour's start.
WITH h AS (
  SELECT DISTINCT well_id, CAST(timestamp_lectura AS DATE) AS day,
         CAST(hour(timestamp_lectura) AS INTEGER) AS hour FROM well_readings
)
SELECT h.well_id, h.day, h.hour, i.fecha_calculo AS result_ts, i.qmax
FROM h LEFT JOIN inflow_results i
  ON i.well_id = h.well_id AND i.qmax IS NOT NULL
 AND i.fecha_calculo <= CAST(h.day AS TIMESTAMP) + to_hours(h.hour)
QUALIFY row_number() OVER (PARTITION BY h.well_id, h.day, h.hour
                           ORDER BY i.fecha_calculo DESC NULLS LAST, i.metodo, i.origen) = 1
