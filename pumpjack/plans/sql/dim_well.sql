-- Well dimension: trimmed names, ratings and the newest reserve record's values.
WITH rr AS (
  SELECT well_id, max(gravedad_api) AS g, max(reserva_inicial_teorica) AS ri
  FROM reserve_records GROUP BY well_id, fecha_registro
  QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY fecha_registro DESC) = 1
)
SELECT m.well_id, trim(nombre_pozo) AS nombre_pozo, trim(cliente) AS cliente,
  trim(region) AS region, trim(campo) AS campo,
  round(CAST(peso_sarta_aire AS DECIMAL(38,10)) / 1000, 2)::DOUBLE AS rod_weight_klb,
  round(CAST(carga_nominal_unidad AS DECIMAL(38,10)) / 1000, 2)::DOUBLE AS rated_load_klb,
  carga_maxima_fluido_api AS api_load_lb, profundidad_vertical_bomba AS pump_depth_ft,
  profundidad_vertical_yacimiento AS reservoir_depth_ft, diametro_embolo_bomba AS plunger_in,
  longitud_carrera_nominal_unidad_in AS stroke_in, rr.g AS api_gravity, rr.ri AS initial_reserve
FROM well_master m LEFT JOIN rr USING (well_id)
