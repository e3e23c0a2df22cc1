-- Newest decline fit's recoverable volume minus each month's oil.
WITH mo AS (@@monthly_rollup@@
), f AS (
  SELECT well_id, coalesce(eur_p50, eur_total) AS eur FROM decline_fits
  QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY fecha_analisis DESC, tipo_curva) = 1
)
SELECT mo.well_id, mo.month, f.eur, f.eur - coalesce(mo.oil, 0) AS remaining
FROM mo LEFT JOIN f USING (well_id)
