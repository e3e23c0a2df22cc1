-- The newest landing row of each unit, location and tag on 2025-09-15.
WITH l AS (
  SELECT *, CAST(moddate AS DATE) + try_cast(modtime AS TIME) AS event_ts FROM scada_landing
  WHERE CAST(moddate AS DATE) = DATE '2025-09-15'
)
SELECT idn, unit_id, location_id, var_id, measure, event_ts FROM l
QUALIFY row_number() OVER (PARTITION BY unit_id, location_id, var_id
                           ORDER BY event_ts DESC NULLS LAST, idn DESC) = 1
