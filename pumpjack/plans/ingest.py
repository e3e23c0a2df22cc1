"""Ingest jobs: API payloads into landing, incremental extracts, the newest value per tag,
the tag-to-reading pivot, readings upserts and reporting backfills."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpjack.operators import forms, landing, rollups
from pumpjack.operators.readings import merge_readings
from pumpjack.plans.context import Warehouse
from pumpjack.plans.params import (AS_OF, BACKFILL_END, BACKFILL_START, TAG_DAY, UPSERT_BATCH_START,
                                   UPSERT_TARGET_END, WATERMARK)
from pumpjack.session import run_dir
from pumpjack.sources.sinks import merge_rows, publish, published, table_exists, write_new
from pumpjack.sources.store import Store, Written, upsert
from pumpjack.sources.tables import LANDING_COLUMNS, RESERVE_FIELDS

# Default controller tag of the well name, in the older numbering of the identity tags.
WELL_NAME_TAG = 306


def ingest_api_payloads(spark: SparkSession, base_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Explode saved API responses into landing rows.

    Bodies are parsed once with a declared schema.  The new distinct rows join the table
    ``landing`` of the store in ``out_dir`` and are returned; unreadable bodies go to its table
    ``quarantine`` with their raw text.  Responses that earlier runs took in are known by a digest
    and skipped, and new ones are compared only with the stored rows of their own event dates, so
    a rerun adds nothing.  All of a run's tables count at once or not at all.
    """
    store = Store(spark, out_dir or run_dir(spark, "landing"))
    taken = take_payloads(store, Warehouse(spark, base_dir).t.api_payloads)
    store.commit(added=taken)
    return store.read_written(taken["landing"])


def take_payloads(store: Store, payloads: DataFrame) -> dict[str, Written]:
    """Write the landing rows, unreadable bodies and digests of the responses that the store
    doesn't hold yet.  They count once they are committed."""
    digest = F.sha2(F.to_json(F.struct("received_at", "source", "body")), 256)
    payloads = payloads.withColumn("digest", digest)
    known = store.read("taken")
    if known is not None:
        payloads = payloads.join(known.select("digest"), "digest", "left_anti")
    parsed = landing.parse_payloads(payloads)
    day = F.coalesce(F.to_date("moddate").cast("string"), F.lit("undated"))
    rows = store.write(landing.payload_rows(parsed), day)
    earlier = store.read("landing", rows.parts)
    if earlier is not None:
        earlier = earlier.select([F.col(c).alias(f"_{c}") for c in landing.LANDING_KEY])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in landing.LANDING_KEY]
        rows = store.write(store.read_written(rows).join(earlier, same, "left_anti"), day)
    received = F.coalesce(F.to_date("received_at").cast("string"), F.lit("undated"))
    return {"landing": rows,
            "quarantine": store.write(landing.unreadable_payloads(parsed), received),
            "taken": store.write(payloads.select("digest", "received_at").distinct(), received)}


def incremental_landing_extract(spark: SparkSession, base_dir: str, watermark: str | None = None,
                                state_dir: str | None = None) -> DataFrame:
    """Landing rows with event time strictly after the watermark.

    The watermark is the argument, else the one saved by the previous run in
    ``state_dir``, else the default.  The new watermark is saved to ``state_dir`` for the
    next run; the rows themselves are returned, so a rerun with the same watermark
    returns the same rows.
    """
    state_dir = state_dir or run_dir(spark, "extract_state")
    saved = f"{state_dir}/watermark"
    if watermark is None and table_exists(spark, saved):
        # One row, written by the previous run.
        watermark = str(spark.read.parquet(saved).first()["new_watermark"])
    rows = landing.extract_after(Warehouse(spark, base_dir).t.scada_landing,
                                 watermark or WATERMARK)
    out = write_new(rows.select(*LANDING_COLUMNS, "event_ts", "new_watermark"), "extract")
    (out.agg(F.max("new_watermark").alias("new_watermark"))
     .select(F.coalesce("new_watermark", F.to_timestamp_ntz(F.lit(watermark or WATERMARK)))
             .alias("new_watermark"))
     .write.mode("overwrite").parquet(saved))
    return out


def latest_tag_values(spark: SparkSession, base_dir: str, day: str = TAG_DAY) -> DataFrame:
    """The newest landing value of each unit, location and tag on one day."""
    return landing.latest_per_tag(Warehouse(spark, base_dir).t.scada_landing, day)


def pivot_tags(spark: SparkSession, base_dir: str, bucket: str | None = None) -> DataFrame:
    """Typed readings from landing tag rows: one row per known well and event time."""
    w = Warehouse(spark, base_dir)
    return landing.pivot_tags(w.t.scada_landing, w.t.tag_map, w.wells, bucket)


def discover_wells(spark: SparkSession, base_dir: str, name_tag: int = WELL_NAME_TAG,
                   out_dir: str | None = None, seen_at: str = AS_OF) -> DataFrame:
    """Legacy: the well list derived from all landing units, named by their name tag.

    The list is kept as the table ``wells`` of the store in ``out_dir``: new wells are added, and
    those whose name changed are renamed.  Its table ``names`` records every name with the time
    ``seen_at`` of the run that first found it.  A rerun changes nothing.  A well that landing no
    longer holds stays in the list with the name it had, but isn't returned.
    """
    store = Store(spark, out_dir or run_dir(spark, "wells"))
    t = Warehouse(spark, base_dir).t
    columns = ["unit_id", "var_id", "measure"]
    found = write_new(landing.discover_wells(t.scada_landing.select(*columns).union(
        t.identity_landing.select(*columns)), name_tag), "wells")
    known = store.read("wells")
    changed = found if known is None else write_new(landing.changed_names(found, known), "renamed-wells")
    if known is None or not changed.isEmpty():
        names = store.write(changed.withColumn("seen_at", F.to_timestamp_ntz(F.lit(seen_at))), F.lit("all"))
        merged = changed if known is None else merge_rows(known, changed, ["well_id"], ["nombre_pozo"])
        store.commit(replaced={"wells": store.write(merged, F.lit("all"))}, added={"names": names})
    return found


UPSERT_COLUMNS = ["well_id", "timestamp_lectura", "pip", "presion_cabezal", "estado_motor",
                  "produccion_petroleo_diaria"]


def upsert_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    target_end: str = UPSERT_TARGET_END,
                    batch_start: str = UPSERT_BATCH_START) -> DataFrame:
    """Merge a batch of readings into the table ``readings`` of the store in ``out_dir``, by well and
    timestamp.

    A new store starts with the merged readings before ``target_end``.  The batch holds those from
    ``batch_start`` on with the pump intake pressure raised by one (a correction feed).  Matched
    keys take the batch's pressure, wellhead pressure and motor state, even when NULL.  Only the
    days in the batch are rewritten, to new files; a rerun changes nothing.
    """
    store = Store(spark, out_dir or run_dir(spark, "readings"))
    merged = merge_readings(Warehouse(spark, base_dir).readings.select(*UPSERT_COLUMNS))
    ts, day = F.col("timestamp_lectura"), F.to_date("timestamp_lectura")
    if store.read("readings") is None:
        target = merged.where(ts < F.to_timestamp_ntz(F.lit(target_end)))
        store.commit(replaced={"readings": store.write(target, day)})
    batch = write_new(merged.where(ts >= F.to_timestamp_ntz(F.lit(batch_start)))
                      .withColumn("pip", F.col("pip") + 1), "readings-batch")
    upsert(store, "readings", batch, ["well_id", "timestamp_lectura"],
           ["pip", "presion_cabezal", "estado_motor"], day)
    return store.read("readings")


def backfill_reporting_range(spark: SparkSession, base_dir: str, start: str = BACKFILL_START,
                             end: str = BACKFILL_END, out_dir: str | None = None) -> DataFrame:
    """Recompute hourly, daily and monthly facts for the inclusive dates ``start`` to
    ``end`` and replace only those periods in the store of facts in ``out_dir``.

    Days and months that have no readings any more lose their facts, and the three tables change
    in one step.  Months are always rebuilt whole: every month the range touches is recomputed
    from all of its days, so a partial range never leaves partial month totals.  Readings are
    filtered by time before merging, so the scan reads only the months involved.
    Returns the replaced periods with their row counts; a period without rows isn't listed.
    """
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    if first > last:
        raise ValueError(f"backfill start {start} is after end {end}")
    store = Store(spark, out_dir or run_dir(spark, "facts"))
    days = [str(first + timedelta(k)) for k in range((last - first).days + 1)]
    months = sorted({day[:7] for day in days})
    from_ts = F.to_timestamp_ntz(F.lit(f"{months[0]}-01"))
    until_ts = F.add_months(F.to_date(F.lit(f"{months[-1]}-01")), 1).cast("timestamp_ntz")
    ts = F.col("timestamp_lectura")
    r = merge_readings(Warehouse(spark, base_dir).readings.where((ts >= from_ts) & (ts < until_ts)))
    in_range = F.col("day").between(F.lit(first), F.lit(last))
    daily = rollups.daily_rollup(r)
    written = {"hourly": store.write(rollups.hourly_rollup(r).where(in_range), "day"),
               "daily": store.write(daily.where(in_range), "day"),
               "monthly": store.write(rollups.monthly_rollup(daily), "month")}
    store.commit(replaced=written, emptied={"hourly": days, "daily": days, "monthly": months})
    counts = [store.read_written(rows).groupBy(F.col("month" if grain == "monthly" else "day").cast("string").alias("period"))
              .count().select(F.lit(grain).alias("grain"), "period", F.col("count").alias("rows"))
              for grain, rows in written.items()]
    return reduce(DataFrame.unionByName, counts)


def load_reserve_forms(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hand-typed reserve forms, one record each, and whether their well is known.

    Accepted records replace or join those of the reserve history of the same well and date
    in ``<out_dir>/reserve_records``, which starts from the stored history; the others go to
    ``<out_dir>/quarantine``.  Both are written as new versions, the same ones on a rerun.
    """
    out_dir = out_dir or run_dir(spark, "reserves")
    w = Warehouse(spark, base_dir)
    loaded = write_new(forms.reserve_forms(w.t.reserve_forms, w.wells, RESERVE_FIELDS), "reserve-forms")
    history = published(spark, f"{out_dir}/reserve_records")
    merged = merge_rows(w.t.reserve_records if history is None else history,
                        forms.newest_forms(loaded), ["well_id", "fecha_registro"], list(RESERVE_FIELDS))
    publish(merged, f"{out_dir}/reserve_records")
    publish(loaded.where("not accepted"), f"{out_dir}/quarantine")
    return loaded.drop("uploaded_at")
