"""Properties: input order and file layout do not change results; reruns change nothing."""

import os
import shutil

import pyarrow.parquet as pq

from pumpjack.plans import pipeline, quality, reporting, snapshots
from tests.compare import assert_frames_close
from tests.conftest import data_dir

TABLES = ["well_readings", "well_master", "reserve_records", "well_limits", "tag_map",
          "scada_landing"]


def reordered_copy(base: str, folder: str) -> str:
    """The tables with the readings in reverse row order, split over three files."""
    os.makedirs(folder)
    for name in TABLES:
        if name != "well_readings":
            shutil.copy(os.path.join(base, f"{name}.parquet"), folder)
    table = pq.read_table(os.path.join(base, "well_readings.parquet"))
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    out = os.path.join(folder, "well_readings.parquet")
    os.makedirs(out)
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i}.parquet"))
    return folder


def test_order_and_layout_do_not_matter(spark, tmp_path):
    base = data_dir("odd")
    other = reordered_copy(base, str(tmp_path / "reordered"))
    for job, key in [(reporting.hourly_rollup, ["well_id", "day", "hour"]),
                     (reporting.daily_rollup, ["well_id", "day"]),
                     (reporting.counter_deltas, ["well_id", "day", "hour"]),
                     (snapshots.well_snapshot, ["well_id"]),
                     (quality.dq_range_check, ["well_id", "timestamp_lectura", "rule"])]:
        assert_frames_close(job(spark, other), job(spark, base), key)


def test_rebuild_rerun_changes_nothing(spark, tmp_path):
    base, out = data_dir("odd"), str(tmp_path / "wh")
    first = {r["table_name"]: r["rows"] for r in
             pipeline.full_reporting_rebuild(spark, base, out).collect()}
    again = {r["table_name"]: r["rows"] for r in
             pipeline.full_reporting_rebuild(spark, base, out).collect()}
    assert first == again
