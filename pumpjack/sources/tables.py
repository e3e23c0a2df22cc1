"""Declared schemas of the raw tables and a reader that applies them.

Declaring the schema skips inference (no extra job per read) and makes every operator's
input types explicit.  Timestamps carry no time zone (``TimestampNTZType``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LONG, INT, SHORT = T.LongType(), T.IntegerType(), T.ShortType()
DOUBLE, STRING, BOOL = T.DoubleType(), T.StringType(), T.BooleanType()
TS, DATE = T.TimestampNTZType(), T.DateType()

_COLUMNS = {
    "scada_landing": [
        ("idn", LONG), ("unit_id", LONG), ("location_id", INT), ("var_id", INT),
        ("measure", STRING), ("moddate", TS), ("modtime", STRING), ("createuser", STRING),
    ],
    "api_payloads": [
        ("received_at", TS), ("source", STRING), ("body", STRING),
    ],
    "well_readings": [
        ("well_id", LONG), ("timestamp_lectura", TS), ("presion_cabezal", DOUBLE),
        ("presion_casing", DOUBLE), ("temperatura_cabezal", DOUBLE),
        ("presion_descarga_bomba", DOUBLE), ("pip", DOUBLE), ("temperatura_tanque_aceite", DOUBLE),
        ("presion_cilindro_hidraulico", DOUBLE), ("produccion_fluido_diaria", DOUBLE),
        ("produccion_petroleo_diaria", DOUBLE), ("produccion_agua_diaria", DOUBLE),
        ("produccion_gas_diaria", DOUBLE), ("porcentaje_agua", DOUBLE),
        ("monitor_llenado_gas", DOUBLE), ("monitor_llenado_liquido", DOUBLE),
        ("fuga_diaria", DOUBLE), ("fluid_flow_monitor_bpd", DOUBLE),
        ("medidor_produccion_fluido", DOUBLE), ("produccion_petroleo_acumulada", DOUBLE),
        ("medidor_produccion_agua", DOUBLE), ("medidor_produccion_gas", DOUBLE),
        ("spm_promedio", DOUBLE), ("spm_solicitado_arriba", DOUBLE),
        ("spm_solicitado_abajo", DOUBLE), ("nivel_fluido_flop", DOUBLE),
        ("pump_fill_monitor", DOUBLE), ("potencia_actual_motor", DOUBLE),
        ("current_amperage", DOUBLE), ("rpm_motor", DOUBLE), ("estado_motor", BOOL),
        ("tiempo_actual_drive", DOUBLE), ("longitud_carrera_nominal_unidad_in", DOUBLE),
        ("carrera_bomba_api", DOUBLE), ("rod_weight_buoyant", DOUBLE),
        ("monitor_carga_bomba", DOUBLE), ("maximum_rod_load", DOUBLE),
        ("minimum_rod_load", DOUBLE), ("carga_caja_engranajes", DOUBLE),
        ("kwh_por_barril", DOUBLE), ("eficiencia_levantamiento", DOUBLE),
        ("porcentaje_operacion_diario", DOUBLE), ("tiempo_parada_poc_diario", DOUBLE),
        ("conteo_poc_diario", INT), ("anchor_vertical_depth", DOUBLE),
        ("inclinacion_vastago", DOUBLE), ("inclinacion_cilindro_x", DOUBLE),
        ("inclinacion_cilindro_y", DOUBLE), ("alerta_inclinacion_grados", DOUBLE),
        ("falla_inclinacion_grados", DOUBLE), ("posicion_lineal", DOUBLE),
        ("contador_emboladas", LONG), ("horas_operacion_acumuladas", DOUBLE),
        ("tiempo_operacion_medidor_acum", DOUBLE), ("energia_medidor_acumulada", DOUBLE),
        ("emboladas_medidor_acumuladas", LONG), ("emboladas_diarias", INT),
        ("llenado_promedio_diario", DOUBLE), ("potencia_medidor_diaria", DOUBLE),
        ("emboladas_arranque_poc", LONG), ("emboladas_espera_poc", LONG),
        ("conteo_poc_medidor_acum", LONG), ("tiempo_parada_poc_medidor_acum", DOUBLE),
        ("spm_promedio_diario_medidor", DOUBLE), ("nivel_fluido_dinamico", DOUBLE),
        ("surface_rod_position", STRING), ("surface_rod_load", STRING),
        ("downhole_pump_position", STRING), ("downhole_pump_load", STRING),
    ],
    "well_master": [
        ("well_id", LONG), ("nombre_pozo", STRING), ("cliente", STRING), ("pais", STRING),
        ("region", STRING), ("campo", STRING), ("api_number", STRING),
        ("coordenadas_pozo", STRING), ("tipo_pozo", STRING), ("intervalo_disparos", STRING),
        ("nombre_yacimiento", STRING), ("tipo_levantamiento", STRING), ("num_software", STRING),
        ("profundidad_completacion", DOUBLE), ("radio_pozo", DOUBLE),
        ("espesor_formacion", DOUBLE), ("permeabilidad_abosluta", DOUBLE),
        ("permeabilidad_horizontal", DOUBLE), ("radio_drenaje", DOUBLE),
        ("presion_inicial_yacimiento", DOUBLE), ("temperatura_yacimiento", DOUBLE),
        ("profundidad_vertical_yacimiento", DOUBLE), ("profundidad_vertical_bomba", DOUBLE),
        ("diametro_embolo_bomba", DOUBLE), ("longitud_carrera_nominal_unidad_in", DOUBLE),
        ("potencia_nominal_motor", DOUBLE), ("corriente_nominal_motor", DOUBLE),
        ("voltaje_nominal", DOUBLE), ("carga_nominal_unidad", DOUBLE),
        ("carga_minima_nominal_sarta", DOUBLE), ("peso_sarta_aire", DOUBLE),
        ("carga_maxima_fluido_api", DOUBLE), ("frecuencia_nominal_motor", DOUBLE),
    ],
    "reserve_records": [
        ("well_id", LONG), ("fecha_registro", DATE), ("gravedad_api", DOUBLE),
        ("viscosidad_crudo", DOUBLE), ("viscosidad_superficie", DOUBLE),
        ("presion_burbujeo", DOUBLE), ("presion_estatica_yacimiento", DOUBLE),
        ("factor_volumetrico", DOUBLE), ("gravedad_especifica_agua", DOUBLE),
        ("permeabilidad_vertical", DOUBLE), ("radio_equivalente", DOUBLE),
        ("longitud_horizontal", DOUBLE), ("factor_dano", DOUBLE),
        ("presion_fondo_fluyente_critico", DOUBLE), ("wc_critico", DOUBLE),
        ("llenado_bomba_minimo", DOUBLE), ("q_esperado", DOUBLE),
        ("reserva_inicial_teorica", DOUBLE), ("contenido_finos", DOUBLE), ("otros_pvt", STRING),
    ],
    "reserve_forms": [
        ("line_id", LONG), ("form_no", LONG), ("uploaded_at", TS), ("well_ref", LONG),
        ("field", STRING), ("value", STRING),
    ],
    "tag_map": [
        ("var_id", INT), ("form_id", INT), ("column_name", STRING), ("value_type", STRING),
        ("description", STRING),
    ],
    "well_limits": [
        ("well_id", LONG), ("variable_name", STRING), ("target_value", DOUBLE),
        ("baseline_value", DOUBLE), ("min_critical", DOUBLE), ("min_warning", DOUBLE),
        ("max_warning", DOUBLE), ("max_critical", DOUBLE), ("tolerancia_variacion_pct", DOUBLE),
    ],
    "card_strokes": [
        ("stroke_id", LONG), ("well_id", LONG), ("stroke_ts", TS), ("estado", STRING),
    ],
    "stroke_diagnoses": [
        ("diagnostico_id", LONG), ("stroke_id", LONG), ("patron_id", SHORT), ("score", DOUBLE),
    ],
    "expert_reviews": [
        ("validacion_id", LONG), ("stroke_id", LONG), ("patron_id", SHORT), ("experto", STRING),
        ("updated_at", TS),
    ],
    "inflow_results": [
        ("well_id", LONG), ("fecha_calculo", TS), ("metodo", STRING), ("origen", STRING),
        ("qmax", DOUBLE), ("ip", DOUBLE), ("pwf_actual", DOUBLE), ("pip_actual", DOUBLE),
        ("punto_operacion_bpd", DOUBLE),
        ("curva_ipr", T.StructType([T.StructField("q", T.ArrayType(DOUBLE)),
                                    T.StructField("pwf", T.ArrayType(DOUBLE))])),
        ("alertas", T.ArrayType(STRING)),
    ],
    "decline_fits": [
        ("well_id", LONG), ("fecha_analisis", TS), ("tipo_curva", STRING), ("qi", DOUBLE),
        ("di", DOUBLE), ("b", DOUBLE), ("r_squared", DOUBLE), ("eur_total", DOUBLE),
        ("eur_p10", DOUBLE), ("eur_p50", DOUBLE), ("eur_p90", DOUBLE),
    ],
}

# Text tags that controllers send about themselves, in their older numbering.
_COLUMNS["identity_landing"] = _COLUMNS["scada_landing"]

SCHEMAS: dict[str, T.StructType] = {
    name: T.StructType([T.StructField(c, t, True) for c, t in cols])
    for name, cols in _COLUMNS.items()
}

RESERVE_FIELDS = dict(_COLUMNS["reserve_records"][2:])
READING_COLUMNS = [c for c, _ in _COLUMNS["well_readings"]]
LANDING_COLUMNS = [c for c, _ in _COLUMNS["scada_landing"]]
READING_TYPES = dict(_COLUMNS["well_readings"])
CARD_COLUMNS = ["surface_rod_position", "surface_rod_load",
                "downhole_pump_position", "downhole_pump_load"]
# Measure columns of a reading: everything except the key.
MEASURE_COLUMNS = READING_COLUMNS[2:]
NUMERIC_MEASURES = [c for c in MEASURE_COLUMNS
                    if isinstance(READING_TYPES[c], (T.DoubleType, T.IntegerType, T.LongType))]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, d).well_readings``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
