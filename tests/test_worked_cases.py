"""Worked cases on small rows built here: the grading ladder and counter increments."""

import datetime

import pytest
from pyspark.sql import functions as F

from pumpjack.config import GRADE_THRESHOLDS
from pumpjack.functions.grading import grade_level
from pumpjack.operators import landing, linkage
from pumpjack.operators.readings import latest_readings
from pumpjack.operators.rollups import counter_deltas
from pumpjack.sources.tables import READING_COLUMNS, SCHEMAS, Tables


@pytest.mark.parametrize("metric, value, target, variance, level", [
    ("kpi_mtbf", 2500.0, 2000.0, 25.00, 0),
    ("kpi_kwh_bbl", 8.0, 10.0, -20.00, 0),
    ("kpi_kwh_bbl", 15.0, 10.0, 50.00, 4),   # on the boundary of level 4
    ("pump_fill_monitor", None, 70.0, None, 7),
    ("kpi_mtbf", 5.0, 0.0, None, 1),         # a zero reference cannot be graded
])
def test_grading_ladder(spark, metric, value, target, variance, level):
    _, direction, t0, t1, t3, t4 = GRADE_THRESHOLDS[metric]
    df = spark.createDataFrame([(value, target)], "value double, target double")
    var, lvl = grade_level(F.col("value"), F.col("target"), direction, t0, t1, t3, t4)
    row = df.select(var.alias("v"), lvl.alias("l")).first()
    assert row["v"] == variance and row["l"] == level


def readings(spark, hours_and_counters):
    """One reading per hour of 2025-09-10 with every production counter and the failure
    counter set to the given value (made-up values for the test)."""
    counters = {"produccion_petroleo_diaria", "produccion_agua_diaria", "produccion_gas_diaria",
                "produccion_fluido_diaria"}
    rows = []
    for hour, value in hours_and_counters:
        cells = {"well_id": 7, "timestamp_lectura": datetime.datetime(2025, 9, 10, hour, 15)}
        for c in counters:
            cells[c] = None if value is None else float(value)
        cells["conteo_poc_diario"] = value
        rows.append(tuple(cells.get(c) for c in READING_COLUMNS))
    return spark.createDataFrame(rows, SCHEMAS["well_readings"])


@pytest.mark.parametrize("hours, oil, water, failures", [
    ([(0, 2), (1, 5), (3, 9), (4, 1)], [2, 3, 4, 1], [2, 3, 4, 0], [2, 3, 4, 0]),
    ([(6, 4), (7, 6)], [0, 2], [0, 2], [4, 2]),
    ([(0, None), (1, 3), (2, None)], [None, 0, 0], [None, 0, 0], [None, 3, 0]),
])
def test_counter_increments(spark, hours, oil, water, failures):
    got = counter_deltas(readings(spark, hours)).orderBy("hour").collect()
    assert [r["oil_inc"] for r in got] == oil
    assert [r["water_inc"] for r in got] == water
    assert [r["gas_inc"] for r in got] == water
    assert [r["fluid_inc"] for r in got] == water
    assert [r["failures_inc"] for r in got] == failures


def test_sample_well(spark):
    """One well and one reading (made-up values for the test) through the snapshot
    metrics and grades."""
    from pumpjack.operators import grading, limits, snapshot
    from pumpjack.operators.readings import snapshot as build_snapshot

    master = {"well_id": 1, "nombre_pozo": "PZ-TEST", "diametro_embolo_bomba": 2.0,
              "longitud_carrera_nominal_unidad_in": 360.0, "carga_nominal_unidad": 40000.0,
              "profundidad_vertical_bomba": 8491.0, "profundidad_vertical_yacimiento": 10200.0}
    wells = spark.createDataFrame(
        [tuple(master.get(f.name) for f in SCHEMAS["well_master"].fields)], SCHEMAS["well_master"])
    reading = {"well_id": 1, "timestamp_lectura": datetime.datetime(2025, 9, 20, 21, 21, 46),
               "presion_cabezal": 450.0, "presion_casing": 80.0, "pip": 731.0,
               "temperatura_tanque_aceite": 100.0, "produccion_fluido_diaria": 91.0,
               "produccion_petroleo_diaria": 18.0, "produccion_agua_diaria": 73.0,
               "spm_promedio": 2.1, "pump_fill_monitor": 59.0, "monitor_llenado_gas": 0.0,
               "maximum_rod_load": 28451.0, "minimum_rod_load": 14310.0,
               "rod_weight_buoyant": 16383.0, "kwh_por_barril": 9.9,
               "eficiencia_levantamiento": 100.0, "porcentaje_operacion_diario": 99.93,
               "tiempo_parada_poc_diario": 0.0, "conteo_poc_diario": 0,
               "conteo_poc_medidor_acum": 0, "horas_operacion_acumuladas": 252205.0,
               "energia_medidor_acumulada": 5756.0, "estado_motor": True}
    readings = spark.createDataFrame([tuple(reading.get(c) for c in READING_COLUMNS)],
                                     SCHEMAS["well_readings"])
    lim = spark.createDataFrame([(1, "kwh_por_barril", 2.0, None, None, None, None, None, None)],
                                SCHEMAS["well_limits"])
    snap = build_snapshot(wells, readings)
    metrics = snapshot.snapshot_metrics(snap, wells).first()
    assert (metrics["pwf"], metrics["rod_load_pct"], metrics["water_cut_pct"], metrics["shift"]) \
        == (1471.00, 71.13, 80.22, "TARDE")
    targets = limits.resolve_targets(wells, lim)
    graded = {r["metric"]: (r["variance"], r["level"]) for r in grading.grade_snapshot_kpis(
        snap, targets, snapshot.snapshot_metrics(snap, wells)).collect()}
    assert graded["kpi_mtbf"] == (12510.25, 0)
    assert graded["kpi_uptime"] == (5.19, 0)
    assert graded["kpi_kwh_bbl"] == (395.00, 5)
    assert graded["kpi_vol_eff"] == (17.65, 0)
    assert graded["pump_fill_monitor"] == (-26.25, 4)
    assert graded["pump_spm"] == (16.67, 0)
    assert graded["well_head_pressure"] == (-62.50, 5)


def test_numbers_in_measures(spark):
    texts = ["12", " 1,5 ", "-.5", "2.e3", "NaN", "Infinity", "7d", "1f", "N/A", "", None]
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, measure string")
    found = [row[0] for row in rows.orderBy("k").select(landing.measure_number(F.col("measure"))).collect()]
    assert found == [12.0, 1.5, -0.5, 2000.0] + [None] * 7


def test_cascade_finds_catalog_names_that_hold_the_name(spark):
    names = spark.createDataFrame([(1, "spm"), (2, " ")], "name_id long, name string")
    catalog = spark.createDataFrame([("1", "spm_promedio", "Strokes"), ("2", "pip", "Intake")],
                                    "tag string, column_name string, cat_name string")
    found = {row["name_id"]: row["column_name"] for row in linkage.match_cascade(names, catalog).collect()}
    assert found == {1: "spm_promedio", 2: None}


def test_pivot_groups_numbers_by_reading_only(spark):
    landed = spark.sql("SELECT 1L AS unit_id, int(id % 3) AS var_id, string(id) AS measure, '10:00:00' AS modtime, "
                       "timestamp_ntz '2025-09-01 00:00:00' AS moddate FROM range(9)")
    tags = spark.sql("SELECT * FROM VALUES (0, 'pip'), (1, 'spm_promedio'), (2, 'surface_rod_load') "
                     "AS t(var_id, column_name)")
    found = landing.pivot_tags(landed, tags, spark.sql("SELECT 1L AS well_id"))
    row = found.first()
    assert (row["pip"], row["spm_promedio"], row["surface_rod_load"]) == (6.0, 7.0, "8")
    # Spark's own pivot of numbers first keeps a group for every tag of every reading.
    assert "pivotfirst" not in found._jdf.queryExecution().analyzed().toString()


def test_newest_readings_need_no_shuffle_of_all_readings(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        tables = Tables(spark, sf001)
        plan = latest_readings(tables.well_readings, tables.well_master)._jdf.queryExecution()
        assert "SortMergeJoin" not in plan.executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
