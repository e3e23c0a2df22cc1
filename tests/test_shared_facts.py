"""Jobs read the readings at most twice, whatever they build from them; versions; blocks."""

import pytest
from pyspark.sql import functions as F

from pumpjack.operators import linkage
from pumpjack.plans import context, ingest, quality, reporting, serving
from pumpjack.sources.sinks import published
from tests.conftest import data_dir


@pytest.mark.parametrize("job", [serving.kpi_wide, serving.dashboard, reporting.monthly_refresh,
                                 reporting.daily_averages])
def test_readings_are_scanned_at_most_twice(spark, monkeypatch, job):
    plans = []

    def scans(df):
        return df._jdf.queryExecution().executedPlan().toString().count("well_readings.parquet")

    write = context.write_new
    monkeypatch.setattr(context, "write_new", lambda df, name: (plans.append(scans(df)), write(df, name))[1])
    result = job(spark, data_dir("sf0.001"))
    assert 0 < sum(plans) + scans(result) <= 2


def test_small_blocks_give_the_same_matches(spark):
    # Names made up for the test.
    catalog = spark.createDataFrame(
        [(f"t{k}", f"presion_{k % 7}_{k}", f"Presion del pozo {k}", f"presion bomba {k}") for k in range(40)],
        "tag string, column_name string, cat_name string, description string")
    names = spark.createDataFrame([(1, "presion 3"), (2, "T17"), (3, None), (4, "presion 3"), (5, "zzz")],
                                  "name_id int, name string")
    for match in (linkage.match_weighted, linkage.match_cascade):
        whole, blocks = (match(names, catalog, block_rows=n).orderBy("name_id").collect()
                         for n in (1000, 3))
        assert whole == blocks and len(whole) == 5


def test_reserve_history_is_the_same_after_a_rerun(spark, tmp_path):
    base, out = data_dir("odd"), str(tmp_path)
    states = []
    for _ in range(2):
        forms = ingest.load_reserve_forms(spark, base, out)
        states.append(published(spark, f"{out}/reserve_records").toPandas()
                      .sort_values(["well_id", "fecha_registro"]).reset_index(drop=True))
    assert states[0].equals(states[1])
    known = forms.where("accepted").select("well_id", "fecha_registro").distinct()
    assert known.join(published(spark, f"{out}/reserve_records"), known.columns, "left_anti").count() == 0


def test_failing_rows_are_quarantined(spark, tmp_path):
    found = quality.check_constraints(spark, data_dir("odd"), str(tmp_path)).where(
        "table_name = 'well_readings'").first()
    rows = published(spark, f"{tmp_path}/well_readings")
    assert rows.count() == found["checked"]
    assert rows.where(F.col("state") == "quarantine").count() == found["failed"] > 0
