"""Readers and matchers on small inputs built here, odd rows included."""

import re

from pyspark.sql import types as T

from pumpjack.operators import linkage
from pumpjack.sources.catalog import read_sheet, read_sql_dumps


def test_sheet_with_bom_padding_latin1_and_bad_line(spark, tmp_path):
    folder = tmp_path / "sheet"
    folder.mkdir()
    text = ("﻿ID;Nombre;Unidad\n"
            "1;Presión cabezal;psi\n"
            ";;\n"
            "   ;  ;\n"
            "2;Temperatura tanque;°F\n"
            "3;only two\n"
            "4;Año;\n")
    (folder / "units.csv").write_bytes(text.encode("latin-1", errors="ignore"))
    rows = read_sheet(spark, str(folder), encoding="ISO-8859-1").orderBy("row_no").collect()
    assert [r["ID"] for r in rows] == ["1", "2", "4"]
    assert rows[0]["Nombre"] == "Presión cabezal"
    assert rows[1]["Unidad"] == "°F"
    assert rows[2]["Unidad"] is None


def test_sheet_utf8_bom_header(spark, tmp_path):
    folder = tmp_path / "sheet8"
    folder.mkdir()
    (folder / "v.csv").write_text("﻿ID;Nombre\n7;Señal\n", encoding="utf-8")
    df = read_sheet(spark, str(folder))
    assert df.columns == ["ID", "Nombre", "row_no"]
    assert df.first()["Nombre"] == "Señal"


def test_sql_dump_quotes_commas_nulls_and_routing(spark, tmp_path):
    folder = tmp_path / "dumps"
    folder.mkdir()
    (folder / "things_202601010000.sql").write_text(
        "-- made-up rows for the test\n"
        "INSERT INTO stage.things (id, label, amount) VALUES\n"
        "(1, 'it''s, fine', 2.5),\n"
        "(2, NULL, NULL),\n"
        "(3, '  padded  ', -1);\n")
    (folder / "other_1.sql").write_text("INSERT INTO x VALUES\n(9, 'no', 1);\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.StringType()),
                           T.StructField("amount", T.DoubleType())])
    rows = {r["id"]: r for r in read_sql_dumps(spark, str(folder), "things", schema).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["label"] == "it's, fine" and rows[1]["amount"] == 2.5
    assert rows[2]["label"] is None and rows[2]["amount"] is None
    assert rows[3]["amount"] == -1.0


def test_matchers_keep_unmatched_and_empty_names(spark):
    names = spark.createDataFrame(
        [(1, "Presion Cabezal"), (2, ""), (3, None), (4, "zzzz qqqq")], "name_id long, name string")
    catalog = spark.createDataFrame(
        [("presion_cabezal", "Presion Cabezal", "14706"), ("presion_casing", "Presion Casing", "18372")],
        "column_name string, description string, tag string")
    weighted = {r["name_id"]: r for r in linkage.match_weighted(
        names, catalog.selectExpr("column_name AS cat_name", "description")).collect()}
    assert weighted[1]["match"] == "presion_cabezal"
    assert weighted[1]["alternate_1"] == "presion_casing"
    assert weighted[2]["match"] is None and weighted[3]["match"] is None
    assert weighted[4]["match"] is None
    cascade = {r["name_id"]: r for r in linkage.match_cascade(
        names, catalog.selectExpr("tag", "column_name", "description AS cat_name")).collect()}
    assert cascade[1]["tier"] == "exact_name" and cascade[1]["column_name"] == "presion_cabezal"
    assert cascade[4]["tier"] is None
    assert len(cascade) == 4


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matchers_equal_a_comparison_of_all_pairs(spark):
    # Names and entries made up for the test, some alike by words, some by letters, some by neither.
    entries = [("P1", "pump pressure", "pressure at the pump"), ("P2", "casing pressure", "gas in the casing"),
               ("T1", "tank temperature", "oil in the tank"), ("S", "spm", "strokes"), ("X9", "a", "b"), ("", "", "")]
    names = ["pump presure", "temperature", "PRESSURE AT THE PUMP", " spm ", "stroke", "x9", "zzzzzzzzzzzzzzzzzzzzzzzz", "", "p", "ta"]
    table = spark.createDataFrame([*enumerate(names), (99, None)], "name_id long, name string")
    catalog = spark.createDataFrame(entries, "tag string, column_name string, cat_name string")

    def similarity(a, b):
        longest = max(len(a), len(b))
        return 1 - edits(a.lower(), b.lower()) / longest if longest else 0.0

    def weighted(name):
        scores = []
        for _, entry, text in entries:
            own, other = (set(re.findall("[a-z0-9]+", x.lower())) for x in (name, entry))
            shared = len(own & other) / max(len(own), len(other), 1)
            score = round(0.5 * shared + 0.35 * similarity(name, text) + 0.15 * similarity(name, entry), 6)
            if score > 0.25:
                scores.append((-score, entry))
        return [entry for _, entry in sorted(scores)[:3]] + [None] * (3 - len(scores))

    found = linkage.match_weighted(table, catalog.selectExpr("column_name AS cat_name", "cat_name AS description"), 2)
    found = {row.name_id: [row.match, row.alternate_1, row.alternate_2] for row in found.collect()}
    assert found == {**{k: weighted(name) for k, name in enumerate(names)}, 99: [None] * 3}

    def cascade(name):
        key, hits = name.strip().lower(), []
        for rank, (tier, field, kind) in enumerate(linkage.CASCADE_TIERS):
            for entry in entries:
                value = entry[("tag", "column_name", "cat_name").index(field)]
                text = value.strip().lower()
                if {"exact": text == key, "contains": bool(key) and key in text, "similar": similarity(key, text) >= 0.65}[kind]:
                    hits.append((rank, -similarity(key, value), entry[1], entry[0], tier))
        return min(hits)[-1:1:-1] if hits else (None, None, None)

    found = {row.name_id: (row.tier, row.tag, row.column_name) for row in linkage.match_cascade(table, catalog, 2).collect()}
    assert found == {**{k: cascade(name) for k, name in enumerate(names)}, 99: (None, None, None)}
