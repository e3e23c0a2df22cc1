"""Seed data: grading thresholds, status labels, default targets and quality rules.

These values define the warehouse's business rules.  They are stated here once, in the
order the warehouse's documentation lists them.
"""

from __future__ import annotations

# Grading thresholds in percent variance: metric -> (compare against, direction,
# level 0, level 1, level 3, level 4).  "H" = higher is better, "L" = lower is better.
GRADE_THRESHOLDS = {
    "kpi_mtbf": ("target", "H", 20, 0, -20, -50),
    "kpi_uptime": ("target", "H", 5, 0, -5, -10),
    "kpi_kwh_bbl": ("target", "L", -10, 0, 20, 50),
    "kpi_vol_eff": ("target", "H", 10, 0, -15, -30),
    "well_head_pressure": ("baseline", "H", 10, -5, -15, -30),
    "pump_intake_pressure": ("baseline", "H", 10, -5, -15, -30),
    "casing_head_pressure": ("baseline", "H", 10, -10, -20, -40),
    "pump_fill_monitor": ("target", "H", 10, 0, -10, -30),
    "gas_fill_monitor": ("target", "L", -10, 0, 15, 30),
    "lift_efficiency": ("target", "H", 10, 0, -15, -30),
    "road_load": ("target", "H", 5, -5, -15, -25),
    "hydraulic_load": ("target", "H", 5, -5, -15, -25),
    "carga_unidad": ("target", "L", -10, 0, 10, 25),
    "pump_spm": ("target", "H", 5, -5, -15, -30),
    "tank_fluid_temperature": ("target", "L", -10, 0, 15, 30),
    "daily_downtime": ("target", "L", -20, 0, 30, 60),
    "ai_accuracy": ("target", "H", 5, 0, -10, -25),
}
# Thresholds used for a metric that has no entry above.
UNKNOWN_METRIC_THRESHOLDS = ("target", "H", 10, 0, -10, -20)

# Grade levels: level -> (status, severity, colour).
LEVELS = {
    0: ("Óptimo", "Excelente", "#00CC66"),
    1: ("Normal", "Normal", "#99CC00"),
    3: ("Alerta", "Medio", "#FFBB33"),
    4: ("Crítico", "Alto", "#FF4444"),
    5: ("En Falla", "Crítico", "#CC0000"),
    7: ("Sin Datos", "Sin Datos", "#B0B0B0"),
}

# Band states: state -> (colour, severity).
BAND_STATES = {
    "NORMAL": ("#00C851", 0),
    "WARNING": ("#FFBB33", 1),
    "CRITICAL": ("#FF4444", 3),
    "OFFLINE": ("#616161", -1),
    "UNKNOWN": ("#33B5E5", 0),
}
GREY = "#B0B0B0"
GREEN = "#00C851"

# Per-well default targets, used when neither the well nor the template well 1 sets one.
WELL_DEFAULTS = {
    "spm_target": 1.8,
    "fill_target": 80.0,
    "stroke_target": 360.0,
    "mtbf_target": 2000.0,
    "mtbf_baseline": 1500.0,
    "uptime_target": 95.0,
    "kwh_bbl_target": 10.0,
    "kwh_bbl_baseline": 12.0,
    "lift_eff_target": 85.0,
    "vol_eff_target": 85.0,
    "gas_fill_target": 5.0,
    "tank_temp_target": 120.0,
    "load_low": 85.0,
    "load_high": 115.0,
}

# Fleet-wide constants of the KPI tables.
GLOBAL_DEFAULTS = {
    "rod_load_target": 100.0,
    "downtime_target": 90.0,
    "whp_baseline": 1200.0,
    "accuracy_target": 85.0,
    "uptime_baseline": 90.0,
    "efficiency_baseline": 80.0,
    "efficiency_cap": 150.0,
    "pump_fill_target": 70.0,
    "gas_fill_target": 30.0,
    "spm_target": 3.0,
    "completeness_ok": 0.9,
    # Daily pump displacement constant as stored (0.000971 kept at 4 places).
    "displacement_daily": 0.0010,
}

# Hourly theoretical volume: pi / 4 x D^2 x L x SPM x minutes / 9702.
HOURLY_PI = 3.14159265
HOURLY_VOLUME_DIVISOR = 9702.0
HP_TO_KW = 0.7457
PSI_PER_FT_WATER = 0.433

# Range rules that bind to reading columns: column -> (minimum, maximum); None = no bound.
RANGE_RULES = {
    "porcentaje_agua": (0.0, 100.0),
    "pump_fill_monitor": (0.0, 100.0),
    "presion_cabezal": (0.0001, 2000.0),
    "presion_casing": (0.0001, 2000.0),
    "nivel_fluido_dinamico": (0.0001, None),
    "rod_weight_buoyant": (0.0001, None),
    "maximum_rod_load": (0.0001, None),
    "minimum_rod_load": (0.0001, None),
    "anchor_vertical_depth": (0.0001, None),
    "produccion_petroleo_diaria": (0.0001, None),
}

# Consistency rules: code -> (left field, operator, right field, severity); each must hold.
CONSISTENCY_RULES = {
    "RC-001": ("maximum_rod_load", ">", "minimum_rod_load", "CRITICAL"),
    "RC-002": ("maximum_rod_load", ">", "rod_weight_buoyant", "HIGH"),
    "RC-003": ("presion_cabezal", "<", "presion_fondo_fluyente_critico", "CRITICAL"),
    "RC-004": ("presion_fondo_fluyente_critico", "<", "presion_estatica_yacimiento", "HIGH"),
    "RC-005": ("profundidad_vertical_bomba", "<", "profundidad_vertical_yacimiento", "MEDIUM"),
    "RC-006": ("radio_pozo", "<", "radio_drenaje", "MEDIUM"),
}

# The well whose limits serve as the template for every other well.
TEMPLATE_WELL = 1

# Variable sheet categories -> logical class; any other category is a SENSOR.
CATEGORY_CLASS = {
    "Identificación y Ubicación": "DISEÑO",
    "Completación y Geología": "YACIMIENTO",
    "Presiones y Fluidos": "YACIMIENTO",
    "Equipos (Nominales)": "DISEÑO",
    "Operación y Monitoreo del Equipo": "SENSOR",
    "Sensores y Otros": "SENSOR",
    "Cargas y Carreras": "SENSOR",
    "Tarjetas de Dinamómetro": "SENSOR",
    "Producción y Fluidos (Diarios)": "KPI",
    "Indicadores de Eficiencia y POC": "KPI",
    "Acumuladores y Contadores": "KPI",
    "Propiedades Dinámicas/Calculadas": "YACIMIENTO",
}
DEFAULT_CLASS = "SENSOR"
# Logical class -> (source table, volatility); other classes: ("otros", "MEDIA").
CLASS_SOURCE_VOLATILITY = {
    "SENSOR": ("landing_scada_data", "ALTA"),
    "DISEÑO": ("tbl_pozo_maestra", "BAJA"),
    "KPI": ("dataset_current_values", "MEDIA"),
}
OTHER_SOURCE_VOLATILITY = ("otros", "MEDIA")

# Unit spellings found in the unit sheet -> standard symbol.  Labels only: no value is
# ever converted.
UNIT_ALIASES = {
    "PSI": "psi", "Psi": "psi", "psi": "psi",
    "Pies": "ft", "Pie": "ft", "ft": "ft", "In": "in", "in": "in", "inches": "in",
    "F": "°F",
    "bpd": "bpd", "Barriles/día o BPD": "bpd", "bbl": "bbl", "bl": "bbl", "BLPD": "BLPD",
    "scf/D": "scf/d", "scf": "scf", "mcf": "mcf",
    "SPM": "spm", "RPM": "rpm", "Hz": "Hz",
    "Lb": "lbf",
    "HP": "hp", "Hp": "hp",
    "kwh": "kWh", "kwh/bl": "kWh/bbl", "kwh/bbl": "kWh/bbl",
    "Centipoises": "cP", "cP": "cP",
    "mili Darcy": "mD",
    "A": "A", "AMP": "A", "VAC": "V",
    "%": "%", "Fracion (0-1)": "1",
    "Adimensional": "-", "°API o Adimensional": "°API",
    "mg/L": "mg/L",
    "num": "num", "strokes": "num", "Strokes/D": "strokes/d",
    "By/BN": "1",
    "hh.mm": "h",
    "Grados, min, seg": "°", "Grados?": "°",
}
# Unit cells that name no unit and are dropped.
UNIT_PLACEHOLDERS = ["nan", "", "N/A", "lista", "Segun formato VSD", "Formato Drive"]

# Panel named when a variable's usage mentions it; it wins over every other panel.
TRANSVERSAL_PANEL = "Transversal"

# Quality rule sheet: representativeness "0-100%" is a percent range; anything else
# only requires a positive value.  Latency in seconds when the sheet gives none.
PERCENT_RANGE = (0.0, 100.0)
POSITIVE_MINIMUM = 0.0001
DEFAULT_LATENCY_S = 300
# Form ids whose consistency links are skipped (no valid rule code for them).
CONSISTENCY_EXCLUDED_FORMS = [155]

# Seeded limits: critical bounds as multiples of the warning band.
CRITICAL_MIN_FACTOR = 0.5
CRITICAL_MAX_FACTOR = 1.5

# Name matching: weights of shared words, description similarity and name similarity,
# the score a match must exceed, and the similarity the fuzzy cascade tiers require.
MATCH_WEIGHTS = (0.5, 0.35, 0.15)
MATCH_MIN_SCORE = 0.25
CASCADE_MIN_SIMILARITY = 0.65
