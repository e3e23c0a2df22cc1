-- Streamed verdicts end equal to the batch verdicts over the whole table.
@@dq_range_check@@
