-- Checks broken by each outside-service diagnosis, in a fixed order.
WITH d AS (
  SELECT *, count(*) OVER (PARTITION BY diagnostico_id) AS n FROM stroke_diagnoses
), s AS (SELECT DISTINCT stroke_id FROM card_strokes
), c AS (
  SELECT d.diagnostico_id, d.stroke_id, list_filter([
      CASE WHEN d.score IS NULL THEN 'score_required' END,
      CASE WHEN d.score < 0 OR d.score > 1 THEN 'score_range' END,
      CASE WHEN s.stroke_id IS NULL THEN 'stroke_exists' END,
      CASE WHEN d.n > 1 THEN 'diagnosis_unique' END], lambda x: x IS NOT NULL) AS failed
  FROM d LEFT JOIN s ON d.stroke_id = s.stroke_id
)
SELECT diagnostico_id, stroke_id, len(failed) = 0 AS valid, failed FROM c
