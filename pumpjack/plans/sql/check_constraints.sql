-- Rows of each table that break its rules.
SELECT 'well_master' AS table_name, 'unique' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE n > 1 AND nombre_pozo IS NOT NULL) AS failed
FROM (SELECT *, count(*) OVER (PARTITION BY nombre_pozo) AS n FROM well_master)
UNION ALL
SELECT 'well_readings' AS table_name, 'unique' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE n > 1 AND well_id IS NOT NULL AND timestamp_lectura IS NOT NULL) AS failed
FROM (SELECT *, count(*) OVER (PARTITION BY well_id, timestamp_lectura) AS n FROM well_readings)
UNION ALL
SELECT 'reserve_records' AS table_name, 'unique' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE n > 1 AND well_id IS NOT NULL AND fecha_registro IS NOT NULL) AS failed
FROM (SELECT *, count(*) OVER (PARTITION BY well_id, fecha_registro) AS n FROM reserve_records)
UNION ALL
SELECT 'inflow_results' AS table_name, 'unique' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE n > 1 AND well_id IS NOT NULL AND fecha_calculo IS NOT NULL AND metodo IS NOT NULL AND origen IS NOT NULL) AS failed
FROM (SELECT *, count(*) OVER (PARTITION BY well_id, fecha_calculo, metodo, origen) AS n FROM inflow_results)
UNION ALL
SELECT 'decline_fits' AS table_name, 'unique' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE n > 1 AND well_id IS NOT NULL AND fecha_analisis IS NOT NULL AND tipo_curva IS NOT NULL) AS failed
FROM (SELECT *, count(*) OVER (PARTITION BY well_id, fecha_analisis, tipo_curva) AS n FROM decline_fits)
UNION ALL
SELECT 'well_master', 'required', count(*), count(*) FILTER (WHERE coalesce(trim(nombre_pozo), '') = '') FROM well_master
UNION ALL
SELECT 'card_strokes', 'required', count(*), count(*) FILTER (WHERE coalesce(trim(estado), '') = '') FROM card_strokes
UNION ALL
SELECT 'expert_reviews', 'required', count(*), count(*) FILTER (WHERE coalesce(trim(experto), '') = '') FROM expert_reviews
UNION ALL
SELECT 'card_strokes', 'allowed', count(*), count(*) FILTER (WHERE estado NOT IN ('PENDIENTE', 'EN_PROCESO', 'COMPLETADO', 'ERROR')) FROM card_strokes
UNION ALL
SELECT 'well_limits', 'allowed', count(*), count(*) FILTER (WHERE min_warning IS NULL OR max_warning IS NULL OR min_warning > max_warning) FROM well_limits
