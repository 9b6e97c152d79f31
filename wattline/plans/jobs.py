"""Scheduled jobs that store their results.

Plain Parquet has no in-place update, so every keyed store (insert-if-absent,
upsert) writes the new table to a new location given by the caller, never over
the path being read.  Full rewrites use overwrite mode, so a rerun replaces
rather than duplicates.  When no location is given, results are staged under
the session's shared checkpoint folder.  Each job returns what it stored, read
back from storage, which also cuts the lineage for anything downstream.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.operators import alerts as al
from wattline.operators import archive, billing, curation, energy, quality, status
from wattline.operators.keyed import apply_defaults, insert_if_absent, upsert
from wattline.schemas import ALERT_EVENT_SCHEMA, SCHEMAS
from wattline.session import work_path
from wattline.sources.tables import (
    load_tables,
    present_columns,
    read_table,
    table_path,
    write_by_day,
    write_clustered,
    write_table,
)


def _out(spark: SparkSession, path: str | None, name: str) -> str:
    return path or work_path(spark, name)


def _typed(df: DataFrame, table: str) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]])


def read_daily_energy(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily energy table (``channel_id, day, kwh``)."""
    return _typed(spark.read.parquet(path), "daily_energy")


def nightly_daily_energy(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Compute time-weighted kWh per channel and day and store the table.

    The table is partitioned by day and fully rewritten, so a rerun replaces
    it; one row per (channel, day).
    """
    path = _out(spark, out, "daily_energy")
    readings = load_tables(spark, base, ["readings"])["readings"]
    daily = energy.as_daily_table(energy.daily_energy_integral(readings))
    write_by_day(daily, path)
    return read_daily_energy(spark, path)


def daily_energy_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store daily energy with the times at which each day was first stored and last revised.

    The runs of :func:`nightly_daily_energy` are replayed from the arrival of
    the readings.  Fully rewritten, so a rerun replaces the table.
    """
    path = _out(spark, out, "daily_energy_history")
    readings = load_tables(spark, base, ["readings"])["readings"]
    write_by_day(energy.daily_energy_history(readings), path)
    return _typed(spark.read.parquet(path), "daily_energy_history")


def curate_readings(spark: SparkSession, base: str, out: str | None = None, set_aside: str | None = None,
                    lowest_a: float = 0.0, highest_a: float = 1000.0) -> DataFrame:
    """Store the readings that bills and reports can trust, and the others with a reason.

    Trusted readings go to ``out`` as a readings table, those left out to
    ``set_aside``; together they are exactly the given readings.  Both are
    rewritten, so a rerun gives the same tables, and a run on the trusted readings
    sets none aside.
    """
    path = _out(spark, out, "readings_trusted")
    readings = load_tables(spark, base, ["readings"])["readings"]
    trusted = curation.trusted_readings(readings, lowest_a, highest_a)
    write_by_day(trusted.withColumn("day", F.to_date("ts")), path, "ts")
    left_out = curation.set_aside_readings(readings, spark.read.parquet(path), lowest_a, highest_a)
    left_out.write.mode("overwrite").parquet(_out(spark, set_aside, "readings_set_aside"))
    return read_readings_table(spark, path)


def archive_readings(spark: SparkSession, base: str, cutoff, out: str | None = None,
                     kept: str | None = None) -> DataFrame:
    """Store half-hour summaries of the readings before ``cutoff``, and all other readings.

    Summaries go to ``out``; readings from the cut-off on, and older ones of no
    channel, go to ``kept`` unchanged.  The given readings are not touched and
    both tables are rewritten, so a rerun gives the same tables.
    """
    path = _out(spark, out, "readings_archive")
    readings = load_tables(spark, base, ["readings"])["readings"]
    summaries = archive.half_hour_summaries(readings, cutoff)
    write_by_day(summaries.withColumn("day", F.to_date("slot_start")), path)
    rest = readings.where(~archive.is_archived(cutoff))
    write_by_day(rest.withColumn("day", F.to_date("ts")), _out(spark, kept, "readings_kept"), "ts")
    return _typed(spark.read.parquet(path), "readings_archive")


def daily_energy_mean_rollup(spark: SparkSession, base: str, existing: str | None = None,
                             out: str | None = None) -> DataFrame:
    """Mean-power daily roll-up stored insert-if-absent by (channel, day).

    Days already in ``existing`` keep their stored value; new days are added.
    The result goes to ``out``, never over ``existing``.
    """
    path = _out(spark, out, "daily_energy_mean")
    readings = load_tables(spark, base, ["readings"])["readings"]
    new = energy.as_daily_table(energy.daily_energy_mean(readings))
    target = (read_daily_energy(spark, existing) if existing
              else spark.createDataFrame([], SCHEMAS["daily_energy"]))
    insert_if_absent(target, new, ["channel_id", "day"]).write.mode("overwrite").parquet(path)
    return read_daily_energy(spark, path)


def register_invoice_allocations(spark: SparkSession, base: str, existing: str | None = None,
                                 out: str | None = None,
                                 daily: DataFrame | None = None) -> DataFrame:
    """Split registered bills among areas and store the allocations.

    Stored insert-if-absent on (invoice, area): an allocation already stored
    is never changed by a rerun.  ``daily`` may pass a stored daily energy
    table (exact form) instead of recomputing it from the readings.
    """
    path = _out(spark, out, "allocations")
    t = load_tables(spark, base, ["invoices", "channels", "devices", "panels"])
    if daily is None:
        daily = energy.daily_energy_integral(load_tables(spark, base, ["readings"])["readings"])
    alloc = billing.allocate_invoices(t["invoices"], daily, t["channels"], t["devices"],
                                      t["panels"])
    new = _typed(alloc, "allocations")
    target = (_typed(spark.read.parquet(existing), "allocations") if existing
              else spark.createDataFrame([], SCHEMAS["allocations"]))
    insert_if_absent(target, new, ["invoice_id", "area_id"], nulls_match=True).write.mode("overwrite").parquet(path)
    return _typed(spark.read.parquet(path), "allocations")


def raise_alerts_batch(spark: SparkSession, base: str, alerts_out: str | None = None) -> DataFrame:
    """Apply the three alert rules to stored readings and append the alerts.

    One run appends each alert once; appending again is the caller's choice.
    Returns the alert table read back.
    """
    path = _out(spark, alerts_out, "raised_alerts")
    readings = load_tables(spark, base, ["readings"])["readings"]
    raised = al.generate_alerts(readings)
    raised.select([F.col(f.name).cast(f.dataType) for f in ALERT_EVENT_SCHEMA]) \
        .write.mode("append").parquet(path)
    return spark.read.schema(ALERT_EVENT_SCHEMA).parquet(path)


def resolve_handled_alerts(spark: SparkSession, base: str, out: str | None = None,
                           unmatched: str | None = None) -> DataFrame:
    """Mark the alerts listed in ``handled_alerts`` as resolved.

    All other alerts and columns keep their values.  A repeated id acts once and
    a NULL id not at all, so a rerun changes nothing.  The alerts go to ``out``;
    listed ids that no alert has go to ``unmatched``, each once.
    """
    path = _out(spark, out, "alerts")
    alerts = load_tables(spark, base, ["alerts"])["alerts"]
    handled = (spark.read.schema("alert_id long").parquet(table_path(base, "handled_alerts"))
               .where(F.col("alert_id").isNotNull()).distinct())
    handled.join(alerts, "alert_id", "left_anti").write.mode("overwrite").parquet(
        _out(spark, unmatched, "unmatched_alert_ids"))
    marked = alerts.join(handled.withColumn("_handled", F.lit(True)), "alert_id", "left")
    (marked.withColumn("resolved", F.coalesce("_handled", "resolved")).select(alerts.columns)
     .write.mode("overwrite").parquet(path))
    return _typed(spark.read.parquet(path), "alerts")


def refresh_device_status(spark: SparkSession, base: str, as_of, existing: str | None = None,
                          out: str | None = None) -> DataFrame:
    """Refresh the device status table from readings at ``as_of``.

    Upsert on device: a device's old row is replaced by the newer one, new
    devices are added; rerunning at the same ``as_of`` changes nothing.
    """
    path = _out(spark, out, "device_status")
    t = load_tables(spark, base, ["readings", "channels", "devices"])
    snap = status.device_status_snapshot(t["readings"], t["channels"], t["devices"], as_of)
    incoming = apply_defaults(snap, "device_status", as_of)
    target = (_typed(spark.read.parquet(existing), "device_status") if existing
              else spark.createDataFrame([], SCHEMAS["device_status"]))
    upsert(target, incoming, ["device_id"], "updated_at").write.mode("overwrite").parquet(path)
    return _typed(spark.read.parquet(path), "device_status")


def check_stored_results(spark: SparkSession, base: str, daily_energy: str | None = None,
                         allocations: str | None = None, device_status: str | None = None) -> DataFrame:
    """Faults in the stored tables of the nightly, billing and status jobs.

    Takes the paths of stored tables; one that is not given is first stored by its job.
    """
    daily = (read_daily_energy(spark, daily_energy) if daily_energy else nightly_daily_energy(spark, base))
    stored = {
        "daily_energy": daily,
        "allocations": (_typed(spark.read.parquet(allocations), "allocations") if allocations
                        else register_invoice_allocations(spark, base, daily=energy.from_daily_table(daily))),
        "device_status": (_typed(spark.read.parquet(device_status), "device_status") if device_status
                          else refresh_device_status(spark, base, dt.datetime.now())),
    }
    return quality.check_stored_results(stored, load_tables(spark, base, ["channels", "devices", "areas", "invoices"]))


def ingest_readings(spark: SparkSession, raw: str, channels: DataFrame, out: str,
                    quarantine: str, as_of=None) -> DataFrame:
    """Load raw reading files into the readings table.

    Files are read under the fixed schema.  Columns that no file has are filled
    with their defaults; a column of another type, or one with a default that
    only some files have, fails the load before anything is stored.  Power
    is filled where omitted; rows with a NULL channel or one with no channel
    row go to ``quarantine``, every other row to ``out``, partitioned by the
    date of ``ts``.  Rows are not deduplicated: resends are legal.  Both
    outputs are rewritten, so a rerun on the same input gives the same tables.
    """
    schema = SCHEMAS["readings"]
    present = present_columns(spark, raw, "readings")
    loaded = spark.read.schema(StructType([schema[c] for c in present])).parquet(raw)
    rows = energy.derive_power(apply_defaults(loaded, "readings", as_of))
    # Joined straight to the channel ids, whose size Spark knows from their files.
    ids = channels.select("channel_id").where(F.col("channel_id").isNotNull())
    known = rows.join(ids, "channel_id", "left_semi").select(schema.fieldNames())
    write_by_day(known.withColumn("day", F.to_date("ts")), out, "ts")
    rejected = rows.join(ids, "channel_id", "left_anti").select(schema.fieldNames())
    rejected.write.mode("overwrite").parquet(quarantine)
    return read_readings_table(spark, out)


def read_readings_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored readings table (day-partitioned or not) under its schema."""
    return _typed(spark.read.parquet(path), "readings")


def monthly_billing_close(spark: SparkSession, base: str, out_dir: str | None = None,
                          existing_allocations: str | None = None) -> DataFrame:
    """Month-end run: store daily energy, allocations, reconciliation and the
    estimated cost of site-months that have energy but no bill.

    Daily energy is computed once, stored, and read back for every later
    step, so the expensive readings pass is never repeated and a lost
    executor only recomputes from the stored table.  Allocations in
    ``existing_allocations``, an earlier close's table, keep their stored values.
    Returns one row per site and month with energy or a bill: metered kWh, bill
    (if any), allocated amount, estimated cost and whether the month was billed.
    """
    root = out_dir or work_path(spark, "billing_close")
    daily_path = os.path.join(root, "daily_energy")
    nightly_daily_energy(spark, base, daily_path)
    daily = energy.from_daily_table(read_daily_energy(spark, daily_path))
    t = load_tables(spark, base, ["invoices", "tariffs", "channels", "devices", "panels",
                                  "sites"])
    alloc = register_invoice_allocations(spark, base, existing_allocations, os.path.join(root, "allocations"),
                                         daily=daily)
    recon = billing.invoice_reconciliation(t["invoices"], t["sites"], daily, t["channels"],
                                           t["devices"], t["panels"])
    write_table(recon, os.path.join(root, "reconciliation"))
    cost = billing.estimate_cost(daily, t["tariffs"], t["channels"], t["devices"], t["panels"])
    month_cost = cost.groupBy("site_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("kwh").alias("metered"), F.sum("cost_exact").alias("_c"),
        F.count(F.lit(1)).alias("_d"), F.count("cost_exact").alias("_p"))
    inv = t["invoices"].select("invoice_id", "site_id", "month", "total_amount", "billed_kwh")
    billed = alloc.groupBy("invoice_id").agg(F.sum("amount").alias("allocated"))
    summary = (month_cost.join(inv, ["site_id", "month"], "full_outer")
               .join(billed, "invoice_id", "left")
               .select("site_id", "month",
                       F.col("metered").cast("double").alias("metered_kwh"),
                       "invoice_id", F.col("total_amount").cast("double").alias("total_amount"),
                       "billed_kwh", "allocated",
                       F.when(F.col("_d") == F.col("_p"), F.round("_c", 2))
                       .cast("double").alias("estimated_cost"),
                       F.col("invoice_id").isNotNull().alias("billed")))
    summary_path = os.path.join(root, "summary")
    write_table(summary, summary_path)
    return spark.read.parquet(summary_path)


def write_clustered_readings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store readings laid out by day and sorted by channel and time; return
    them read back with their ``day`` column."""
    path = _out(spark, out, "readings_clustered")
    write_clustered(read_table(spark, table_path(base, "readings"), "readings"), path)
    back = spark.read.parquet(path)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["readings"]],
                       F.col("day").cast("date"))
