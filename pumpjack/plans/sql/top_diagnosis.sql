-- Best-scored diagnosis of each well's newest completed stroke.
WITH s AS (
  SELECT * FROM card_strokes WHERE estado = 'COMPLETADO'
  QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY stroke_ts DESC, stroke_id DESC) = 1
)
SELECT s.well_id, s.stroke_id, s.stroke_ts, d.patron_id, d.score
FROM s JOIN stroke_diagnoses d ON d.stroke_id = s.stroke_id
WHERE d.score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.well_id ORDER BY d.score DESC, d.patron_id) = 1
