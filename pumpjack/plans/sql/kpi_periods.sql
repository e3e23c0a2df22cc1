-- Day and month KPI rows side by side.
WITH dk AS (@@daily_kpis@@
), mo AS (@@monthly_rollup@@
), dr AS (@@daily_rollup@@
)
SELECT dk.well_id, 'day' AS period, dk.day AS period_start, dk.uptime_pct, dr.run_hours,
  dr.failures, dk.kwh_bbl, dk.mtbf_hours / 24 AS mtbf_days
FROM dk JOIN dr USING (well_id, day)
UNION ALL
SELECT well_id, 'month', CAST(month || '-01' AS DATE), uptime_pct, run_hours, failures, kwh_bbl,
  CASE WHEN failures > 0 THEN run_hours / failures / 24 END
FROM mo
