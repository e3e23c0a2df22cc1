"""Landing: raw controller tag rows, from saved API payloads to typed readings.

Landing rows are one tag value as text: ``(unit_id, location_id, var_id, measure,
moddate, modtime)``.  The event time is the date of ``moddate`` plus the ``HH:MM:SS`` of
``modtime``.  Everything here is built from column expressions and aggregates; the only
lookup tables (the tag catalog and the well list) are joined by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpjack.functions.joins import attach_row, bounded_broadcast
from pumpjack.functions.ordering import serial_of, time_serial_key
from pumpjack.functions.timefn import event_ts
from pumpjack.sources.tables import MEASURE_COLUMNS, READING_TYPES

LANDING_KEY = ["unit_id", "location_id", "var_id", "measure", "moddate", "modtime"]

# Declared shape of one object of an API response body.
PAYLOAD_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("unit_idn", T.LongType()),
    T.StructField("unit_location_idn", T.IntegerType()),
    T.StructField("var_idn", T.IntegerType()),
    T.StructField("measure", T.StringType()),
    T.StructField("moddate", T.StringType()),
    T.StructField("modtime", T.StringType()),
]))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``items``: the body parsed with the declared schema, NULL when the body is
    not a JSON array (invalid or truncated text, or a lone object)."""
    is_array = F.ltrim(F.col("body")).startswith("[")
    return payloads.withColumn(
        "items", F.when(is_array, F.from_json("body", PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})))


def payload_rows(parsed: DataFrame) -> DataFrame:
    """Landing-shaped rows of readable bodies, one per distinct tag row.

    A row repeated inside a body or across redelivered responses is kept once, with the
    ``received_at`` of its first delivery.  Partial aggregation drops repeats before the
    shuffle.
    """
    rows = parsed.where(F.col("items").isNotNull()).select(
        "received_at", F.inline("items"))
    moddate = F.try_to_date(F.substring("moddate", 1, 10), "yyyy-MM-dd").cast("timestamp_ntz")
    rows = rows.select(
        F.col("unit_idn").alias("unit_id"), F.col("unit_location_idn").alias("location_id"),
        F.col("var_idn").alias("var_id"), "measure", moddate.alias("moddate"), "modtime",
        "received_at")
    return rows.groupBy(*LANDING_KEY).agg(F.min("received_at").alias("received_at"))


def unreadable_payloads(parsed: DataFrame) -> DataFrame:
    """Bodies that are not a JSON array, with their raw text, for quarantine."""
    return parsed.where(F.col("items").isNull()).select(
        "received_at", "source", "body", F.lit("not a JSON array").alias("reason"))


def with_event_ts(landing: DataFrame) -> DataFrame:
    return landing.withColumn("event_ts", event_ts(F.col("moddate"), F.col("modtime")))


def extract_after(landing: DataFrame, watermark: str) -> DataFrame:
    """Rows whose event time is strictly after ``watermark``, with ``event_ts`` and the
    new watermark (largest event time returned, else the old one) on every row.

    ``moddate`` is the event date at midnight, so rows of earlier dates are skipped by a
    filter that reaches the Parquet scan before the event time is computed.
    """
    wm = F.to_timestamp_ntz(F.lit(watermark))
    rows = (landing.where(F.col("moddate") >= F.date_trunc("day", wm).cast("timestamp_ntz"))
            .transform(with_event_ts).where(F.col("event_ts") > wm))
    top = rows.agg(F.coalesce(F.max("event_ts"), wm).alias("new_watermark"))
    return attach_row(rows, top)


def latest_per_tag(landing: DataFrame, day: str) -> DataFrame:
    """For one event date, the newest row of each (unit, location, tag): latest event
    time (a NULL time loses), then larger ``idn``.

    Time and ``idn`` are packed into one decimal key, so the pick is a hash aggregate
    with partial aggregation (no sort of the day's rows and no text in the shuffle);
    the winning ``idn`` of each tag then fetches its row through a join by ``idn``.
    """
    d = F.to_date(F.lit(day)).cast("timestamp_ntz")
    next_d = F.date_add(F.to_date(F.lit(day)), 1).cast("timestamp_ntz")
    rows = (landing.where((F.col("moddate") >= d) & (F.col("moddate") < next_d))
            .transform(with_event_ts))
    best = (rows.groupBy("unit_id", "location_id", "var_id")
            .agg(F.max(time_serial_key(F.col("event_ts"), F.col("idn"))).alias("k"))
            .select(serial_of(F.col("k")).alias("idn")))
    return rows.join(best, "idn", "left_semi").select(
        "idn", "unit_id", "location_id", "var_id", "measure", "event_ts")


def measure_number(measure: Column) -> Column:
    """Measure text as a number: blanks trimmed, a decimal comma read as a point,
    unreadable text (``N/A``, empty, junk) NULL.  Only plain and exponent notation counts:
    ``NaN``, ``Infinity`` and suffixed numbers like ``7d`` are junk."""
    text = F.regexp_replace(F.trim(measure), ",", ".")
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                  text.try_cast("double"))


TEXT_COLUMNS = [c for c in MEASURE_COLUMNS if isinstance(READING_TYPES[c], T.StringType)]
NUMBER_COLUMNS = [c for c in MEASURE_COLUMNS if c not in TEXT_COLUMNS]
WHOLE_COLUMNS = [c for c in NUMBER_COLUMNS
                 if isinstance(READING_TYPES[c], (T.IntegerType, T.LongType))]


def readable(column_name: Column, measure: Column) -> Column:
    """Whether ``measure`` gives the reading column ``column_name`` a value: text that isn't
    blank, or a number, which has to be whole for counters."""
    number = measure_number(measure)
    whole = ~column_name.isin(WHOLE_COLUMNS) | (number == F.floor(number))
    return F.coalesce(F.when(column_name.isin(TEXT_COLUMNS), F.trim(measure) != "")
                      .otherwise(number.isNotNull() & whole), F.lit(False))


def pivot_tags(landing: DataFrame, tag_map: DataFrame, wells: DataFrame,
               bucket: str | None = None) -> DataFrame:
    """Pivot landing rows to one reading per well and event time (or time ``bucket``,
    e.g. ``'minute'``).  Unknown wells and unmapped tags are dropped; repeated values of
    a tag in a bucket take the largest (``on`` if any for the motor state).

    Each measure is parsed once.  Numeric tags are placed by one hash aggregate with a buffer for
    every reading, not for every tag of it, so partial aggregation takes little memory and leaves
    few rows to shuffle.  The tag's place is a number found once, in the small catalog.
    Text tags (dynamometer cards, a few percent of rows) are pivoted on their own, since
    the largest text cannot use hash aggregation, and joined back by key.
    """
    place = F.array_position(F.array(*map(F.lit, NUMBER_COLUMNS)), F.col("column_name"))
    tags = bounded_broadcast(tag_map.select("var_id", "column_name", place.alias("place")))
    known = bounded_broadcast(wells.select(F.col("well_id").alias("unit_id")).distinct())
    rows = (landing.join(known, "unit_id", "left_semi").join(tags, "var_id")
            .transform(with_event_ts).where(F.col("event_ts").isNotNull()))
    ts = F.date_trunc(bucket, "event_ts").cast("timestamp_ntz") if bucket else F.col("event_ts")
    keys = ["well_id", "timestamp_lectura"]
    rows = rows.select(F.col("unit_id").alias("well_id"), ts.alias("timestamp_lectura"),
                       "column_name", "place", "measure")
    name = F.col("column_name")
    number = measure_number(F.col("measure"))
    # Counters only take whole numbers; anything else is unreadable for them.
    number = F.when(~name.isin(WHOLE_COLUMNS) | (number == F.floor(number)), number)
    numbers = (rows.where(~name.isin(TEXT_COLUMNS)).select(*keys, "place", number.alias("num"))
               .groupBy(*keys).agg(*[F.max(F.when(F.col("place") == k, F.col("num"))).alias(c)
                                     for k, c in enumerate(NUMBER_COLUMNS, 1)]))
    texts = (rows.where(name.isin(TEXT_COLUMNS))
             .select(*keys, "column_name",
                     F.when(F.trim("measure") != "", F.col("measure")).alias("txt"))
             .groupBy(*keys).pivot("column_name", TEXT_COLUMNS).agg(F.max("txt")))
    wide = numbers.join(texts, keys, "full_outer")
    out = []
    for c in MEASURE_COLUMNS:
        t = READING_TYPES[c]
        if isinstance(t, T.BooleanType):
            out.append(F.col(c).cast("boolean").alias(c))
        elif isinstance(t, (T.IntegerType, T.LongType)):
            out.append(F.col(c).try_cast(t).alias(c))
        else:
            out.append(F.col(c))
    return wide.select(*keys, *out)


def discover_wells(landing: DataFrame, name_tag: int) -> DataFrame:
    """Legacy well list: one row per non-null landing unit, named by the largest text that its
    name tag ever reported, as it stands (NULL when it never reported one)."""
    return (landing.where(F.col("unit_id").isNotNull()).groupBy(F.col("unit_id").alias("well_id"))
            .agg(F.max(F.when(F.col("var_id") == name_tag, F.col("measure"))).alias("nombre_pozo")))


def changed_names(found: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``found`` that are new or have another name than in ``known``.  A well without
    a name keeps the one it had."""
    before = known.select("well_id", F.col("nombre_pozo").alias("_before"), F.lit(True).alias("_known"))
    new_name = F.col("nombre_pozo").isNotNull() & ~F.col("nombre_pozo").eqNullSafe(F.col("_before"))
    return (found.join(before, "well_id", "left").where(F.col("_known").isNull() | new_name)
            .select(*found.columns))
