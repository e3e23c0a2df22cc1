-- Classifier accuracy per well against the newest expert label, graded against 85.
WITH t AS (@@top_diagnosis@@
), l AS (
  SELECT stroke_id, patron_id FROM expert_reviews
  QUALIFY row_number() OVER (PARTITION BY stroke_id ORDER BY updated_at DESC, validacion_id DESC) = 1
), a AS (
  SELECT t.well_id, t.stroke_id,
    CASE WHEN l.patron_id IS NULL THEN t.score * 100
         WHEN l.patron_id = t.patron_id THEN 100.0 ELSE 0.0 END AS accuracy,
    l.patron_id IS NOT NULL AS labelled
  FROM t LEFT JOIN l ON l.stroke_id = t.stroke_id
), v AS (
  SELECT *, round(CAST((accuracy - 85) / 85 * 100 AS DECIMAL(38,10)), 2)::DOUBLE AS variance FROM a
)
SELECT well_id, stroke_id, CAST(accuracy AS DOUBLE) AS accuracy, labelled, variance,
  CAST(CASE WHEN accuracy IS NULL THEN 7 WHEN variance >= 5 THEN 0 WHEN variance >= 0 THEN 1
            WHEN variance >= -10 THEN 3 WHEN variance >= -25 THEN 4 ELSE 5 END AS INTEGER) AS level
FROM v
