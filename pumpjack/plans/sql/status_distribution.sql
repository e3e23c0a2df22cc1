-- Wells per link state and per data-quality status.
WITH l AS (@@link_status@@
), d AS (@@dq_well_status@@
)
SELECT 'link' AS dimension, state AS status, count(*) AS wells FROM l GROUP BY state
UNION ALL SELECT 'dq', status, count(*) FROM d GROUP BY status
