"""Event time of landing rows: a midnight date plus an ``HH:MM:SS`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_ts(moddate: Column, modtime: Column) -> Column:
    """``date(moddate) + modtime``; NULL when the time text is not ``HH:MM:SS`` or names
    no valid time of day.

    The timestamp is assembled from integer parts (``substring_index`` and a cast, no
    regex split or interval arithmetic), which keeps this per-row expression about as
    cheap as reading the column.
    """
    ok = modtime.rlike(r"^\d{1,2}:\d{2}:\d{2}$")
    hours = F.substring_index(modtime, ":", 1).try_cast("int")
    minutes = F.substring_index(F.substring_index(modtime, ":", 2), ":", -1).try_cast("int")
    seconds = F.substring_index(modtime, ":", -1).try_cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(F.year(moddate), F.month(moddate), F.dayofmonth(moddate),
                                  hours, minutes, seconds)
    return F.when(ok, ts)
