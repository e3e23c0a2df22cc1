"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["scada_landing", "identity_landing", "api_payloads", "well_readings", "well_master", "reserve_records",
          "tag_map", "well_limits", "card_strokes", "stroke_diagnoses", "expert_reviews",
          "inflow_results", "decline_fits", "reserve_forms"]


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _eq(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_eq(x, y, tol) for x, y in zip(a, b)))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def assert_same(spark_df, sql: str, base_dir: str, key: list[str], tol: float = 1e-6,
                max_report: int = 5, ignore: list[str] | None = None):
    got = spark_df.toPandas()
    want = duck(sql, base_dir)
    for col in ignore or []:
        got, want = got.drop(columns=[col]), want.drop(columns=[col])
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = want.sort_values(key, na_position="first").reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i in range(len(got)):
            if not _eq(got.at[i, col], want.at[i, col], tol):
                bad.append((col, [got.at[i, k] for k in key], got.at[i, col], want.at[i, col]))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:max_report]}"


def assert_frames_close(got_df, want_df, key: list[str], tol: float = 1e-6):
    """Two Spark frames hold the same rows, doubles equal within ``tol``."""
    got = got_df.toPandas()
    want = want_df.select(*got.columns).toPandas()
    assert len(got) == len(want), f"rows: {len(got)} vs {len(want)}"
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = want.sort_values(key, na_position="first").reset_index(drop=True)
    bad = [(c, i) for c in got.columns for i in range(len(got))
           if not _eq(got.at[i, c], want.at[i, c], tol)]
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
