-- Production, energy, uptime and failures of each oil field by month, ranked by oil.
WITH d AS (@@daily_rollup@@),
f AS (
  SELECT trim(region) AS region, trim(campo) AS campo, strftime(day, '%Y-%m') AS month,
         count(DISTINCT well_id) AS wells, sum(oil) AS oil, sum(water) AS water, sum(gas) AS gas,
         sum(fluid) AS fluid, sum(energy_kwh) AS energy_kwh, sum(run_hours) AS run_hours,
         CAST(sum(failures) AS BIGINT) AS failures,
         sum(CASE WHEN downtime IS NOT NULL THEN run_hours + downtime END) AS den
  FROM d JOIN well_master USING (well_id) GROUP BY ALL
)
SELECT * EXCLUDE (den), CASE WHEN den > 0 THEN run_hours / den * 100 ELSE 0 END AS uptime_pct,
       CASE WHEN oil > 0 THEN energy_kwh / oil END AS kwh_bbl,
       CASE WHEN failures > 0 THEN run_hours / failures END AS mtbf_hours,
       rank() OVER (PARTITION BY month ORDER BY coalesce(oil, 0) DESC) AS oil_rank
FROM f
