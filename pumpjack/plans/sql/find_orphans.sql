-- References without a parent and wells without children.
SELECT 'landing_unknown_well' AS kind, unit_id AS id, count(*) AS rows FROM scada_landing
WHERE unit_id IS NOT NULL AND unit_id NOT IN (SELECT well_id FROM well_master) GROUP BY unit_id
UNION ALL
SELECT 'landing_unknown_tag', CAST(var_id AS BIGINT), count(*) FROM scada_landing
WHERE var_id NOT IN (SELECT var_id FROM tag_map) GROUP BY var_id
UNION ALL
SELECT 'reserve_unknown_well', well_id, count(*) FROM reserve_records
WHERE well_id NOT IN (SELECT well_id FROM well_master) GROUP BY well_id
UNION ALL
SELECT 'well_without_readings', well_id, 0 FROM well_master
WHERE well_id NOT IN (SELECT well_id FROM well_readings)
UNION ALL
SELECT 'well_without_reserves', well_id, 0 FROM well_master
WHERE well_id NOT IN (SELECT well_id FROM reserve_records)
