-- Reserve forms, one record each: the last entry of every field.
WITH last AS (
  SELECT form_no, field, value, translate(value, ' ''', '') AS plain,
         CASE WHEN regexp_full_match(plain, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(plain AS DOUBLE) END AS number
  FROM reserve_forms
  QUALIFY row_number() OVER (PARTITION BY form_no, field ORDER BY line_id DESC) = 1
), wide AS (
  SELECT form_no,
         max(number) FILTER (WHERE field = 'well_id' AND number % 1 = 0 AND number <> 0) AS entered,
         max(number) FILTER (WHERE field = 'gravedad_api') AS gravedad_api,
         max(number) FILTER (WHERE field = 'viscosidad_crudo') AS viscosidad_crudo,
         max(number) FILTER (WHERE field = 'viscosidad_superficie') AS viscosidad_superficie,
         max(number) FILTER (WHERE field = 'presion_burbujeo') AS presion_burbujeo,
         max(number) FILTER (WHERE field = 'presion_estatica_yacimiento') AS presion_estatica_yacimiento,
         max(number) FILTER (WHERE field = 'factor_volumetrico') AS factor_volumetrico,
         max(number) FILTER (WHERE field = 'gravedad_especifica_agua') AS gravedad_especifica_agua,
         max(number) FILTER (WHERE field = 'permeabilidad_vertical') AS permeabilidad_vertical,
         max(number) FILTER (WHERE field = 'radio_equivalente') AS radio_equivalente,
         max(number) FILTER (WHERE field = 'longitud_horizontal') AS longitud_horizontal,
         max(number) FILTER (WHERE field = 'factor_dano') AS factor_dano,
         max(number) FILTER (WHERE field = 'presion_fondo_fluyente_critico') AS presion_fondo_fluyente_critico,
         max(number) FILTER (WHERE field = 'wc_critico') AS wc_critico,
         max(number) FILTER (WHERE field = 'llenado_bomba_minimo') AS llenado_bomba_minimo,
         max(number) FILTER (WHERE field = 'q_esperado') AS q_esperado,
         max(number) FILTER (WHERE field = 'reserva_inicial_teorica') AS reserva_inicial_teorica,
         max(number) FILTER (WHERE field = 'contenido_finos') AS contenido_finos,
         max(value) FILTER (WHERE field = 'otros_pvt') AS otros_pvt
  FROM last GROUP BY form_no
), head AS (
  SELECT form_no, max(well_ref) AS chosen, CAST(max(uploaded_at) AS DATE) AS fecha_registro
  FROM reserve_forms GROUP BY form_no
)
SELECT form_no, coalesce(CAST(entered AS BIGINT), chosen) AS well_id, fecha_registro,
       wide.* EXCLUDE (form_no, entered),
       coalesce(coalesce(CAST(entered AS BIGINT), chosen) IN (SELECT well_id FROM well_master), false) AS accepted
FROM wide JOIN head USING (form_no)
