-- The newest result of every kind for each well.
WITH top AS (@@top_diagnosis@@), acc AS (@@diagnosis_accuracy@@), inflow AS (@@inflow_to_snapshot@@),
hours AS (@@inflow_asof_hourly@@), months AS (@@remaining_reserves@@)
SELECT i.well_id, patron_id, accuracy, level AS accuracy_level, qmax, pwf, efficiency_pct,
       (SELECT count(h.qmax) FROM hours h WHERE h.well_id = i.well_id) AS hours_with_qmax,
       month, eur, remaining
FROM inflow i LEFT JOIN top USING (well_id) LEFT JOIN acc USING (well_id)
LEFT JOIN (SELECT * FROM months
           QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY month DESC) = 1) m USING (well_id)
