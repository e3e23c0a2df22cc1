-- Range verdicts: one per merged reading and rule whose column is non-null.
WITH r AS (@@_merged_readings@@
), rules(rule, min_value, max_value) AS (
  VALUES ('porcentaje_agua', 0.0::DOUBLE, 100.0::DOUBLE),
         ('pump_fill_monitor', 0.0, 100.0),
         ('presion_cabezal', 0.0001, 2000.0),
         ('presion_casing', 0.0001, 2000.0),
         ('nivel_fluido_dinamico', 0.0001, NULL),
         ('rod_weight_buoyant', 0.0001, NULL),
         ('maximum_rod_load', 0.0001, NULL),
         ('minimum_rod_load', 0.0001, NULL),
         ('anchor_vertical_depth', 0.0001, NULL),
         ('produccion_petroleo_diaria', 0.0001, NULL)
), v AS (
  UNPIVOT (SELECT well_id, timestamp_lectura, porcentaje_agua, pump_fill_monitor,
                  presion_cabezal, presion_casing, nivel_fluido_dinamico, rod_weight_buoyant,
                  maximum_rod_load, minimum_rod_load, anchor_vertical_depth,
                  produccion_petroleo_diaria FROM r)
  ON COLUMNS(* EXCLUDE (well_id, timestamp_lectura)) INTO NAME rule VALUE value
)
SELECT v.well_id, v.timestamp_lectura, v.rule, CAST(v.value AS DOUBLE) AS value,
  CAST(k.min_value AS DOUBLE) AS min_value, CAST(k.max_value AS DOUBLE) AS max_value,
  CASE WHEN v.value < k.min_value OR v.value > k.max_value THEN 'FAIL' ELSE 'PASS' END AS verdict
FROM v JOIN rules k USING (rule)
