-- Landing rows with event time strictly after 2025-09-20 00:00:00, and the new watermark.
WITH l AS (
  SELECT *, CAST(moddate AS DATE) + try_cast(modtime AS TIME) AS event_ts FROM scada_landing
), o AS (SELECT * FROM l WHERE event_ts > TIMESTAMP '2025-09-20 00:00:00')
SELECT o.*, coalesce((SELECT max(event_ts) FROM o), TIMESTAMP '2025-09-20 00:00:00') AS new_watermark
FROM o
