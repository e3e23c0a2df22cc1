"""Edge cases on rows built here (all values made up for the tests)."""

import datetime

from pyspark.sql import functions as F

from pumpjack.functions.cards import card_max, parse_card
from pumpjack.operators import landing, models, quality
from pumpjack.operators.readings import newest_reserve
from pumpjack.operators.snapshot import link_status
from pumpjack.sources.tables import READING_COLUMNS, SCHEMAS

AS_OF = "2025-09-29 00:00:00"
T0 = datetime.datetime(2025, 9, 29)


def test_link_state_boundaries_and_silent_well(spark):
    snap = spark.createDataFrame(
        [(1, T0 - datetime.timedelta(minutes=30)), (2, T0 - datetime.timedelta(minutes=60)),
         (3, T0 - datetime.timedelta(minutes=60, seconds=1)), (4, None)],
        "well_id long, last_ts timestamp_ntz")
    got = {r["well_id"]: r["state"] for r in link_status(snap, AS_OF).collect()}
    # Exactly 30 and 60 minutes are not over the thresholds; a silent well stays ONLINE.
    assert got == {1: "ONLINE", 2: "DELAYED", 3: "OFFLINE", 4: "ONLINE"}


def test_blank_and_junk_cards(spark):
    df = spark.createDataFrame([("[0, 1.5, 3]",), ("",), ("   ",), ("[abc, --, ]",), (None,),
                                ("[-2, 4.25,x]",)], "card string")
    got = [(r["a"], r["m"]) for r in df.select(parse_card(F.col("card")).alias("a"),
                                               card_max(F.col("card")).alias("m")).collect()]
    assert got == [([0.0, 1.5, 3.0], 3.0), (None, None), (None, None), (None, None),
                   (None, None), ([-2.0, 4.25], 4.25)]


def test_values_on_a_limit_pass(spark):
    cells = {"well_id": 1, "timestamp_lectura": T0, "porcentaje_agua": 100.0,
             "pump_fill_monitor": 0.0, "presion_cabezal": 2000.0, "presion_casing": 0.0}
    r = spark.createDataFrame([tuple(cells.get(c) for c in READING_COLUMNS)], SCHEMAS["well_readings"])
    got = {x["rule"]: x["verdict"] for x in quality.range_verdicts(r).collect()}
    assert got == {"porcentaje_agua": "PASS", "pump_fill_monitor": "PASS",
                   "presion_cabezal": "PASS", "presion_casing": "FAIL"}


def test_result_exactly_on_the_hour_counts(spark):
    hours = spark.createDataFrame([(1, datetime.date(2025, 9, 10), 5), (1, datetime.date(2025, 9, 10), 6)],
                                  "well_id long, day date, hour int")
    results = spark.createDataFrame(
        [(1, datetime.datetime(2025, 9, 10, 6, 0), "VOGEL", "AUTO", 300.0),
         (1, datetime.datetime(2025, 9, 10, 4, 30), "VOGEL", "AUTO", 200.0),
         (1, datetime.datetime(2025, 9, 10, 4, 30), "DARCY", "AUTO", 250.0)],
        "well_id long, fecha_calculo timestamp_ntz, metodo string, origen string, qmax double")
    got = {r["hour"]: r["qmax"] for r in models.inflow_asof_hourly(hours, results).collect()}
    # Hour 5 takes the 04:30 result with the smaller method name; hour 6 the one at 06:00.
    assert got == {5: 250.0, 6: 300.0}


def test_tied_scores_pick_smaller_pattern(spark):
    strokes = spark.createDataFrame(
        [(10, 1, T0, "COMPLETADO"), (11, 1, T0 + datetime.timedelta(hours=1), "completado "),
         (12, 1, T0 - datetime.timedelta(hours=1), "COMPLETADO")],
        "stroke_id long, well_id long, stroke_ts timestamp_ntz, estado string")
    diagnoses = spark.createDataFrame(
        [(1, 10, 7, 0.8), (2, 10, 3, 0.8), (3, 10, 1, None), (4, 11, 2, 0.99)],
        "diagnostico_id long, stroke_id long, patron_id short, score double")
    row = models.top_diagnosis(strokes, diagnoses).first()
    assert (row["stroke_id"], row["patron_id"], row["score"]) == (10, 3, 0.8)


def test_newest_of_two_reserve_records(spark):
    cells = [{"well_id": 1, "fecha_registro": datetime.date(2025, 1, 1), "gravedad_api": 20.0},
             {"well_id": 1, "fecha_registro": datetime.date(2025, 6, 1), "gravedad_api": 30.0},
             {"well_id": 1, "fecha_registro": datetime.date(2025, 6, 1), "gravedad_api": None,
              "reserva_inicial_teorica": 5.0}]
    df = spark.createDataFrame([tuple(c.get(f.name) for f in SCHEMAS["reserve_records"].fields)
                                for c in cells], SCHEMAS["reserve_records"])
    row = newest_reserve(df).first()
    assert (row["gravedad_api"], row["reserva_inicial_teorica"]) == (30.0, 5.0)


def test_pivot_drops_unknown_tag_and_well_and_nulls_bad_measures(spark):
    tag_map = spark.createDataFrame([(14706, 79, "presion_cabezal", "dec", "Presion Cabezal"),
                                     (17266, 186, "conteo_poc_diario", "int", "Conteo"),
                                     (19877, 93, "estado_motor", "boolean", "Estado")],
                                    SCHEMAS["tag_map"])
    wells = spark.createDataFrame([(1,)], "well_id long")
    day = datetime.datetime(2025, 9, 10)
    rows = [(1, 1, 2, 14706, " 12,5 ", day, "08:00:00", "u"), (2, 1, 2, 17266, "N/A", day, "08:00:00", "u"),
            (3, 1, 2, 19877, "1", day, "08:00:00", "u"), (4, 1, 2, 99999, "5", day, "08:00:00", "u"),
            (5, 9, 2, 14706, "7", day, "08:00:00", "u"), (6, 1, 2, 17266, "2.5", day, "09:00:00", "u")]
    got = landing.pivot_tags(spark.createDataFrame(rows, SCHEMAS["scada_landing"]), tag_map, wells)
    out = {r["timestamp_lectura"].hour: r for r in got.collect()}
    assert set(out) == {8, 9}
    assert out[8]["presion_cabezal"] == 12.5 and out[8]["conteo_poc_diario"] is None
    assert out[8]["estado_motor"] is True
    assert out[9]["conteo_poc_diario"] is None and out[9]["presion_cabezal"] is None
