"""Entry points that read a folder of tables and run one query.

Each function takes a session and the folder holding ``<table>.parquet``
tables, reads only the tables the query needs under their fixed schemas, and
returns the result DataFrame without collecting it.  Time-dependent queries
take ``as_of``; when omitted they use the session's current local time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import alerts as al
from wattline.operators import billing, energy, forecast, lateness, quality, rollups, status, topology
from wattline.functions.timefn import date_literal
from wattline.operators.keyed import time_grid
from wattline.plans import reports
from wattline.sources.tables import load_tables, read_table, table_path

DIMS = ("sites", "areas", "panels", "devices", "channels")


def _t(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    return load_tables(spark, base, names)


def _now(spark: SparkSession, as_of):
    if as_of is not None:
        return as_of
    return spark.range(1).select(F.localtimestamp()).first()[0]


def daily_energy_table(spark: SparkSession, base: str, daily: str | None = None) -> DataFrame:
    """Exact daily kWh per channel (time-weighted rule).

    With ``daily`` (the path of a stored daily energy table, as written by the
    nightly job) the stored values are read; otherwise they are computed from
    the readings.
    """
    if daily:
        return energy.from_daily_table(spark.read.parquet(daily))
    return energy.daily_energy_integral(_t(spark, base, "readings")["readings"])


# ------------------------------------------------------------- derivations ----

def derive_power(spark: SparkSession, base: str) -> DataFrame:
    r = _t(spark, base, "readings")["readings"]
    return energy.derive_power(r).select("reading_id", "channel_id", "ts", "current_a",
                                         "voltage_v", "power_w")


def daily_energy_mean(spark: SparkSession, base: str) -> DataFrame:
    r = _t(spark, base, "readings")["readings"]
    return energy.as_daily_table(energy.daily_energy_mean(r))


def daily_energy_integral(spark: SparkSession, base: str) -> DataFrame:
    return energy.as_daily_table(daily_energy_table(spark, base))


def allocate_invoices(spark: SparkSession, base: str, daily: str | None = None) -> DataFrame:
    t = _t(spark, base, "invoices", "channels", "devices", "panels")
    alloc = billing.allocate_invoices(t["invoices"], daily_energy_table(spark, base, daily),
                                      t["channels"], t["devices"], t["panels"])
    return alloc.select("invoice_id", "area_id", *[F.col(c).cast("double").alias(c)
                                                   for c in ("kwh", "share_pct", "amount")])


def allocation_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Each area's part of each bill when it was registered and now."""
    t = _t(spark, base, "invoices", "readings", "channels", "devices", "panels")
    return billing.allocation_revisions(t["invoices"], t["readings"], t["channels"], t["devices"], t["panels"])


def allocation_report(spark: SparkSession, base: str, daily: str | None = None) -> DataFrame:
    t = _t(spark, base, "invoices", "channels", "devices", "panels", "areas", "sites")
    alloc = billing.allocate_invoices(t["invoices"], daily_energy_table(spark, base, daily),
                                      t["channels"], t["devices"], t["panels"])
    return billing.allocation_report(alloc, t["invoices"], t["areas"], t["sites"])


def monthly_area_bill(spark: SparkSession, base: str, daily: str | None = None) -> DataFrame:
    """Readings to what each named area owes on each month's bill."""
    return allocation_report(spark, base, daily=daily)


def estimate_cost(spark: SparkSession, base: str, period=None,
                  daily: str | None = None) -> DataFrame:
    t = _t(spark, base, "tariffs", "channels", "devices", "panels")
    out = billing.estimate_cost(daily_energy_table(spark, base, daily), t["tariffs"],
                                t["channels"], t["devices"], t["panels"], period)
    return out.select("site_id", "day", *[F.col(c).cast("double").alias(c)
                                          for c in ("kwh", "price_per_kwh", "cost")])


def cost_vs_invoice(spark: SparkSession, base: str, daily: str | None = None) -> DataFrame:
    t = _t(spark, base, "invoices", "tariffs", "channels", "devices", "panels")
    return billing.cost_vs_invoice(t["invoices"], daily_energy_table(spark, base, daily),
                                   t["tariffs"], t["channels"], t["devices"], t["panels"])


def invoice_reconciliation(spark: SparkSession, base: str, daily: str | None = None) -> DataFrame:
    t = _t(spark, base, "invoices", "sites", "channels", "devices", "panels")
    return billing.invoice_reconciliation(t["invoices"], t["sites"],
                                          daily_energy_table(spark, base, daily), t["channels"],
                                          t["devices"], t["panels"])


def goal_progress(spark: SparkSession, base: str, as_of=None,
                  daily: str | None = None) -> DataFrame:
    t = _t(spark, base, "goals", "channels", "devices", "panels")
    return billing.goal_progress(t["goals"], daily_energy_table(spark, base, daily),
                                 t["channels"], t["devices"], t["panels"], _now(spark, as_of))


def panel_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    return topology.panel_hierarchy(_t(spark, base, "panels")["panels"])


def panel_tree_energy(spark: SparkSession, base: str, daily: str | None = None) -> DataFrame:
    t = _t(spark, base, "panels", "channels", "devices")
    return rollups.panel_tree_energy(daily_energy_table(spark, base, daily), t["channels"],
                                     t["devices"], t["panels"])


def site_peak_demand(spark: SparkSession, base: str, interval_minutes: int = 15) -> DataFrame:
    """Each site's highest interval demand (kW) per day."""
    t = _t(spark, base, "readings", "channels", "devices", "panels")
    return energy.site_peak_demand(t["readings"], t["channels"], t["devices"], t["panels"],
                                   interval_minutes)


def area_cost_by_month(spark: SparkSession, base: str, daily: str | None = None) -> DataFrame:
    """Each named area's monthly energy priced at the tariffs in force."""
    t = _t(spark, base, "tariffs", "channels", "devices", "panels", "areas")
    return billing.area_cost_by_month(daily_energy_table(spark, base, daily), t["tariffs"],
                                      t["channels"], t["devices"], t["panels"], t["areas"])


def panel_net_energy(spark: SparkSession, base: str, daily: str | None = None) -> DataFrame:
    """Daily kWh of each metered panel less that of the panels it feeds."""
    t = _t(spark, base, "panels", "channels", "devices")
    return rollups.panel_net_energy(daily_energy_table(spark, base, daily), t["channels"],
                                    t["devices"], t["panels"])


def forecast_site_energy(spark: SparkSession, base: str, first_day, last_day) -> DataFrame:
    """Each site's expected kWh per day of a period, from the readings before it."""
    t = _t(spark, base, "readings", "channels", "devices", "panels")
    return forecast.forecast_site_energy(t["readings"], t["channels"], t["devices"], t["panels"], first_day, last_day)


def unusual_energy_days(spark: SparkSession, base: str, daily: str | None = None) -> DataFrame:
    """Days on which a panel's energy was far from usual for that weekday."""
    t = _t(spark, base, "panels", "channels", "devices")
    return rollups.unusual_energy_days(daily_energy_table(spark, base, daily), t["channels"], t["devices"], t["panels"])


def detect_overcurrent(spark: SparkSession, base: str) -> DataFrame:
    return al.detect_overcurrent(_t(spark, base, "readings")["readings"])


def detect_off_hours(spark: SparkSession, base: str) -> DataFrame:
    return al.detect_off_hours(_t(spark, base, "readings")["readings"])


def detect_sudden_drop(spark: SparkSession, base: str) -> DataFrame:
    return al.detect_sudden_drop(_t(spark, base, "readings")["readings"])


def generate_alerts(spark: SparkSession, base: str) -> DataFrame:
    return al.generate_alerts(_t(spark, base, "readings")["readings"])


def alert_incidents(spark: SparkSession, base: str) -> DataFrame:
    """The alerts of all rules, folded into incidents."""
    return al.alert_incidents(generate_alerts(spark, base))


def device_status_snapshot(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    t = _t(spark, base, "readings", "channels", "devices")
    return status.device_status_snapshot(t["readings"], t["channels"], t["devices"],
                                         _now(spark, as_of))


# ----------------------------------------------------------------- reports ----

def daily_energy_by_area(spark: SparkSession, base: str, period=None,
                         daily: str | None = None) -> DataFrame:
    t = _t(spark, base, *DIMS)
    return reports.daily_energy_by_area(daily_energy_table(spark, base, daily), t["channels"],
                                        t["devices"], t["panels"], t["areas"], period)


def weekly_energy_by_site(spark: SparkSession, base: str, daily: str | None = None) -> DataFrame:
    t = _t(spark, base, *DIMS)
    return reports.weekly_energy_by_site(daily_energy_table(spark, base, daily), t["channels"],
                                         t["devices"], t["panels"], t["sites"])


def peak_power_by_channel(spark: SparkSession, base: str, period=None) -> DataFrame:
    t = _t(spark, base, "readings", *DIMS)
    return reports.peak_power_by_channel(t["readings"], t["channels"], t["devices"],
                                         t["panels"], t["areas"], period)


def current_by_area_phase(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base, "readings", *DIMS)
    return reports.current_by_area_phase(t["readings"], t["channels"], t["devices"],
                                         t["panels"], t["areas"])


def off_hours_energy(spark: SparkSession, base: str, period=None) -> DataFrame:
    t = _t(spark, base, "readings", *DIMS)
    return reports.off_hours_energy(t["readings"], t["channels"], t["devices"], t["panels"],
                                    t["areas"], period)


def load_heatmap(spark: SparkSession, base: str, period=None, k: int = 20) -> DataFrame:
    return reports.load_heatmap(_t(spark, base, "readings")["readings"], period, k)


def peak_current_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return reports.peak_current_by_channel(_t(spark, base, "readings")["readings"])


def avg_current_by_panel(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base, "readings", "channels", "devices", "panels")
    return reports.avg_current_by_panel(t["readings"], t["channels"], t["devices"], t["panels"])


def open_alerts(spark: SparkSession, base: str) -> DataFrame:
    return reports.open_alerts(_t(spark, base, "alerts")["alerts"])


def open_alerts_by_area(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base, "alerts", *DIMS)
    return reports.open_alerts_by_area(t["alerts"], t["channels"], t["devices"], t["panels"],
                                       t["areas"])


def alert_summary(spark: SparkSession, base: str, period=None) -> DataFrame:
    t = _t(spark, base, "alerts", *DIMS)
    return reports.alert_summary(t["alerts"], t["channels"], t["devices"], t["panels"],
                                 t["areas"], period)


def device_liveness(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    t = _t(spark, base, "readings", *DIMS)
    return reports.device_liveness(t["readings"], t["channels"], t["devices"], t["panels"],
                                   t["areas"], _now(spark, as_of))


def phase_unbalance(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Three-phase current unbalance per device and day, worst first."""
    t = _t(spark, base, "readings", "channels")
    return reports.phase_unbalance(t["readings"], t["channels"], period)


def power_factor_by_channel(spark: SparkSession, base: str, period=None) -> DataFrame:
    """Power factor per channel and day, and readings below 0.92."""
    return reports.power_factor_by_channel(_t(spark, base, "readings")["readings"], period)


def stale_devices(spark: SparkSession, base: str, as_of=None, minutes: int = 60) -> DataFrame:
    t = _t(spark, base, "readings", "channels", "devices")
    return reports.stale_devices(t["readings"], t["channels"], t["devices"],
                                 _now(spark, as_of), minutes)


def device_outages(spark: SparkSession, base: str, as_of=None, late_minutes: int = 10,
                   offline_minutes: int = 60) -> DataFrame:
    """Each device's stretches of silence that made it late or offline."""
    t = _t(spark, base, "readings", "channels")
    return status.device_outages(t["readings"], t["channels"], _now(spark, as_of),
                                 late_minutes, offline_minutes)


# ----------------------------------------------------------------- quality ----

ALL_TABLES = ("sites", "areas", "panels", "devices", "channels", "readings", "alerts",
              "invoices", "tariffs", "goals")


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_not_null(_t(spark, base, *ALL_TABLES))


def check_domain(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Phases and device statuses outside their codes; statuses are those at ``as_of``."""
    return quality.check_domain(_t(spark, base, "channels")["channels"], device_status_snapshot(spark, base, as_of))


def check_alert_codes(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_alert_codes(_t(spark, base, "alerts")["alerts"])


def duplicate_readings(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_readings(_t(spark, base, "readings")["readings"])


def stream_delay_losses(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base, "readings", "channels")
    return lateness.stream_delay_losses(t["readings"], t["channels"])


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_unique(_t(spark, base, "invoices", "tariffs"))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_foreign_keys(_t(spark, base, *ALL_TABLES))


# ------------------------------------------------------------------ spines ----

def time_grid_of_channels(spark: SparkSession, base: str, start, stop,
                          step_minutes: int = 30) -> DataFrame:
    """Every channel at every tick of ``[start, stop]``."""
    ch = _t(spark, base, "channels")["channels"].select("channel_id")
    return time_grid(ch, start, stop, step_minutes)


def reading_coverage_by_day(spark: SparkSession, base: str, first_day, last_day,
                            slot_minutes: int = 30) -> DataFrame:
    """Per channel and day of ``[first_day, last_day]``: half-hour slots that
    received at least one reading.

    Readings are reduced to distinct (channel, day, slot) map-side before any
    shuffle; the spine (channels x days) is generated per channel row.
    """
    t = _t(spark, base, "readings", "channels")
    slots = (24 * 60) // slot_minutes
    slot = ((F.hour("ts") * 60 + F.minute("ts")) / slot_minutes).cast("int")
    seen = (t["readings"].where(F.col("channel_id").isNotNull())
            .select("channel_id", F.to_date("ts").alias("day"), slot.alias("_slot"))
            .groupBy("channel_id", "day").agg(F.count_distinct("_slot").alias("_c")))
    spine = t["channels"].select(
        "channel_id",
        F.explode(F.sequence(date_literal(first_day), date_literal(last_day))).alias("day"))
    out = spine.join(seen, ["channel_id", "day"], "left")
    covered = F.coalesce(F.col("_c"), F.lit(0)).cast("int")
    return out.select("channel_id", "day", F.lit(slots).cast("int").alias("slots"),
                      covered.alias("covered"),
                      (F.lit(slots) - covered).cast("int").alias("missing"))


def read_readings(spark: SparkSession, base: str) -> DataFrame:
    """The readings table under its declared schema."""
    return read_table(spark, table_path(base, "readings"), "readings")


def check_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    """Row ids held by more than one row, in every table."""
    return quality.check_primary_keys(_t(spark, base, *ALL_TABLES))


def tariff_coverage_gaps(spark: SparkSession, base: str, daily: str | None = None) -> DataFrame:
    """Site-days with metered energy but no tariff in force, which pricing and
    bill estimates would leave unpriced.  ``site_id, day, kwh``, by site and day."""
    priced = estimate_cost(spark, base, daily=daily)
    return (priced.where(F.col("price_per_kwh").isNull()).select("site_id", "day", "kwh")
            .orderBy("site_id", "day"))
