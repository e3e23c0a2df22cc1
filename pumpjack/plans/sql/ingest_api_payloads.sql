-- Distinct landing rows of the readable API bodies, first delivery time kept.
WITH p AS (
  SELECT received_at, body FROM api_payloads
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), i AS (
  SELECT received_at, unnest(from_json(body, '[{"unit_idn":"BIGINT","unit_location_idn":"INTEGER","var_idn":"INTEGER","measure":"VARCHAR","moddate":"VARCHAR","modtime":"VARCHAR"}]'), recursive := true)
  FROM p
)
SELECT unit_idn AS unit_id, unit_location_idn AS location_id, var_idn AS var_id, measure,
  CAST(try_cast(substr(moddate, 1, 10) AS DATE) AS TIMESTAMP) AS moddate, modtime,
  min(received_at) AS received_at
FROM i GROUP BY ALL
