-- Streamed hourly facts end equal to the batch hourly facts.
@@hourly_rollup@@
