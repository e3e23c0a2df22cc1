-- Monthly facts with the means of their enriched days and the initial reserve.
WITH mo AS (@@monthly_rollup@@
), a AS (@@daily_averages@@
), am AS (
  SELECT well_id, strftime(day, '%Y-%m') AS month, avg(avg_lift_eff_pct) AS avg_lift_eff_pct,
    avg(avg_buoyant_rod_weight) AS avg_buoyant_rod_weight, avg(avg_fluid_level_ft) AS avg_fluid_level_ft,
    avg(avg_pdp_psi) AS avg_pdp_psi, avg(avg_tank_temp_f) AS avg_tank_temp_f,
    avg(avg_motor_power_hp) AS avg_motor_power_hp, avg(avg_fluid_flow_bpd) AS avg_fluid_flow_bpd
  FROM a GROUP BY ALL
), rr AS (
  SELECT well_id, max(reserva_inicial_teorica) AS ri FROM reserve_records
  GROUP BY well_id, fecha_registro
  QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY fecha_registro DESC) = 1
)
SELECT mo.*, am.* EXCLUDE (well_id, month), rr.ri AS remaining_reserves_bbl
FROM mo LEFT JOIN am ON am.well_id = mo.well_id AND am.month = mo.month
LEFT JOIN rr ON rr.well_id = mo.well_id
