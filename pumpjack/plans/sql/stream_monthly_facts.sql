-- Streamed monthly facts end equal to the batch monthly facts.
@@monthly_rollup@@
