"""Runnable jobs.

Each job takes a Spark session and the folder that holds the raw tables (one Parquet
file per table) and returns a DataFrame.  Jobs only wire tables to operators and fix
the reporting parameters; the work itself lives in ``pumpjack.operators``.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
# ``@@name@@`` in a SQL file stands for the whole text of ``name.sql``, so one statement
# can build on another (the grades of the alert list are those of the KPI grades).
_INCLUDE = re.compile(r"@@([a-z_0-9]+)@@")


def reference_sql(name: str) -> str | None:
    """DuckDB SQL that states what the job ``name`` returns, when one exists.

    The SQL reads the raw tables as views named after them; tests run it next to the
    Spark job and compare the results.
    """
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    return _INCLUDE.sub(lambda m: "\n" + reference_sql(m.group(1)) + "\n", text)


def all_reference_sql() -> dict[str, str]:
    out = {}
    for fn in sorted(os.listdir(SQL_DIR)):
        if fn.endswith(".sql") and not fn.startswith("_"):
            out[fn[:-4]] = reference_sql(fn[:-4])
    return out
