-- Seven daily means: hourly means first, merged-reading means where the gate allows.
WITH h AS (@@hourly_rollup@@
), p AS (@@hourly_physics@@
), d AS (@@daily_rollup@@
), r AS (@@_merged_readings@@
), fh AS (
  SELECT h.well_id, h.day, avg(p.lift_eff_pct) AS h1, avg(p.buoyant_rod_weight) AS h2,
    avg(p.fluid_level_ft) AS h3, avg(h.pdp) AS h4, avg(h.tank_temp) AS h5, avg(h.power_hp) AS h6,
    avg(h.fluid_flow) AS h7
  FROM h LEFT JOIN p ON p.well_id = h.well_id AND p.day = h.day AND p.hour = h.hour GROUP BY ALL
), fr AS (
  SELECT well_id, CAST(timestamp_lectura AS DATE) AS day, avg(eficiencia_levantamiento) AS r1,
    avg(rod_weight_buoyant) AS r2, avg(nivel_fluido_dinamico) AS r3,
    avg(presion_descarga_bomba) AS r4, avg(temperatura_tanque_aceite) AS r5,
    avg(potencia_actual_motor) AS r6, avg(fluid_flow_monitor_bpd) AS r7
  FROM r GROUP BY ALL
), j AS (
  SELECT d.well_id, d.day, h1, h2, h3, h4, h5, h6, h7, r1, r2, r3, r4, r5, r6, r7,
    (h1 IS NULL OR h2 IS NULL OR h3 IS NULL) AS gate
  FROM d LEFT JOIN fh ON fh.well_id = d.well_id AND fh.day = d.day
  LEFT JOIN fr ON fr.well_id = d.well_id AND fr.day = d.day
)
SELECT well_id, day,
  coalesce(h1, CASE WHEN gate THEN r1 END) AS avg_lift_eff_pct,
  coalesce(h2, CASE WHEN gate THEN r2 END) AS avg_buoyant_rod_weight,
  coalesce(h3, CASE WHEN gate THEN r3 END) AS avg_fluid_level_ft,
  coalesce(h4, CASE WHEN gate THEN r4 END) AS avg_pdp_psi,
  coalesce(h5, CASE WHEN gate THEN r5 END) AS avg_tank_temp_f,
  coalesce(h6, CASE WHEN gate THEN r6 END) AS avg_motor_power_hp,
  coalesce(h7, CASE WHEN gate THEN r7 END) AS avg_fluid_flow_bpd
FROM j
