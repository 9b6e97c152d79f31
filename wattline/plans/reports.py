"""The reporting queries: energy, current, alerts and device liveness.

Plan shape, for every report over readings: filter (pushed to the Parquet
scan), reduce to one row per channel with a map-side partial aggregate
(carrying sums and counts, never a mean of means), then join that small result
to the channel -> device -> panel -> area chain and aggregate by name.  The
reading table is shuffled only as partial aggregates, so a busy channel never
becomes one huge task, and the dimension join sees one row per channel.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.codes import severity_rank, status_at
from wattline.functions.numeric import dec, round_half_away, round_ratio, to_double
from wattline.functions.power import effective_power_exact
from wattline.functions.timefn import (
    date_period,
    elapsed_micros,
    is_off_hours,
    micros_to_minutes,
    ts_literal,
    ts_period,
    weekday_sunday0,
)
from wattline.operators.topology import channel_areas, channel_panels, channel_sites

# ---------------------------------------------------------------- energy ----


def daily_energy_by_area(daily: DataFrame, channels: DataFrame, devices: DataFrame,
                         panels: DataFrame, areas: DataFrame, period=None) -> DataFrame:
    """Daily kWh per area name: the sum of rounded channel-days, rounded to 2.

    Areas sharing a name merge (names compare exactly).  Sorted by day, area.
    """
    links = channel_areas(channels, devices, panels, areas).select("channel_id", "area")
    out = (daily.where(date_period("day", period)).join(links, "channel_id")
           .groupBy("day", "area").agg(F.sum("kwh_dec").alias("_k")))
    return out.select("day", "area", to_double(F.round("_k", 2)).alias("kwh")).orderBy(
        F.col("day").asc_nulls_last(), F.col("area").asc_nulls_last())


def weekly_energy_by_site(daily: DataFrame, channels: DataFrame, devices: DataFrame,
                          panels: DataFrame, sites: DataFrame) -> DataFrame:
    """Weekly kWh per site name, weeks starting Monday, over all days.

    Floors sharing a building name merge.  Sorted by site, week.
    """
    links = channel_sites(channels, devices, panels, sites).select("channel_id", "site")
    out = (daily.join(links, "channel_id")
           .groupBy("site", F.trunc("day", "week").alias("week"))
           .agg(F.sum("kwh_dec").alias("_k")))
    return out.select("site", "week", to_double(F.round("_k", 2)).alias("kwh")).orderBy(
        F.col("site").asc_nulls_last(), F.col("week").asc_nulls_last())


def off_hours_energy(readings: DataFrame, channels: DataFrame, devices: DataFrame,
                     panels: DataFrame, areas: DataFrame, period=None, open_hour: int = 6,
                     close_hour: int = 22, sample_hours: float = 0.5) -> DataFrame:
    """Off-hours readings per area name: count, mean current and energy.

    Energy assumes each reading stands for ``sample_hours`` of load:
    sum(power) x sample_hours / 1000, NULL power skipped.  Sorted by kWh
    descending, NULL first.
    """
    p = effective_power_exact()
    cur = dec("current_a")
    per_channel = (readings.where(ts_period("ts", period)
                                  & is_off_hours("ts", open_hour, close_hour))
                   .groupBy("channel_id")
                   .agg(F.count(F.lit(1)).alias("_rows"), F.sum(cur).alias("_cs"),
                        F.count(cur).alias("_cn"), F.sum(p).alias("_ps")))
    links = channel_areas(channels, devices, panels, areas).select("channel_id", "area")
    per_area = (per_channel.join(links, "channel_id").groupBy("area")
                .agg(F.sum("_rows").alias("_rows"), F.sum("_cs").alias("_cs"),
                     F.sum("_cn").alias("_cn"), F.sum("_ps").alias("_ps")))
    watt_hours = F.col("_ps") * F.lit(Decimal(str(sample_hours)))
    return per_area.select(
        "area", F.col("_rows").cast("bigint").alias("readings"),
        to_double(round_ratio("_cs", F.col("_cn").cast("decimal(38,0)"), 2)).alias("avg_a"),
        to_double(round_ratio(watt_hours, F.lit(Decimal(1000)), 3)).alias("kwh"),
    ).orderBy(F.col("kwh").desc_nulls_first())


def load_heatmap(readings: DataFrame, period=None, k: int = 20) -> DataFrame:
    """The ``k`` hour-by-weekday cells with the highest mean power.

    Weekday is 0 for Sunday.  No joins: rows of any channel count.  NULL means
    rank last; ties break by hour, then weekday.  A top-k, so Spark keeps only
    ``k`` rows per task before the final merge.
    """
    p = effective_power_exact()
    cells = (readings.where(ts_period("ts", period))
             .groupBy(F.hour("ts").cast("int").alias("hour"), weekday_sunday0("ts").alias("dow"))
             .agg(F.sum(p).alias("_s"), F.count(p).alias("_n")))
    avg = round_ratio("_s", F.col("_n").cast("decimal(38,0)"), 1)
    return (cells.select("hour", "dow", to_double(avg).alias("avg_w"))
            .orderBy(F.col("avg_w").desc_nulls_last(), "hour", "dow").limit(k))


# --------------------------------------------------------------- current ----


def peak_power_by_channel(readings: DataFrame, channels: DataFrame, devices: DataFrame,
                          panels: DataFrame, areas: DataFrame, period=None) -> DataFrame:
    """Peak and mean effective power and row count per channel description and
    area name, peak first (NULL first)."""
    p = effective_power_exact()
    per_channel = (readings.where(ts_period("ts", period)).groupBy("channel_id")
                   .agg(F.max(p).alias("_mx"), F.sum(p).alias("_s"), F.count(p).alias("_n"),
                        F.count(F.lit(1)).alias("_rows")))
    links = channel_areas(channels, devices, panels, areas).select("channel_id", "channel", "area")
    grouped = (per_channel.join(links, "channel_id").groupBy("channel", "area")
               .agg(F.max("_mx").alias("_mx"), F.sum("_s").alias("_s"),
                    F.sum("_n").alias("_n"), F.sum("_rows").alias("_rows")))
    return grouped.select(
        "channel", "area",
        to_double(round_half_away("_mx", 1)).alias("peak_w"),
        to_double(round_ratio("_s", F.col("_n").cast("decimal(38,0)"), 1)).alias("avg_w"),
        F.col("_rows").cast("bigint").alias("readings"),
    ).orderBy(F.col("peak_w").desc_nulls_first())


def current_by_area_phase(readings: DataFrame, channels: DataFrame, devices: DataFrame,
                          panels: DataFrame, areas: DataFrame) -> DataFrame:
    """Mean and peak current per area name and phase (as stored), over all time."""
    cur = dec("current_a")
    per_channel = readings.groupBy("channel_id").agg(
        F.sum(cur).alias("_s"), F.count(cur).alias("_n"), F.max(cur).alias("_mx"))
    links = channel_areas(channels, devices, panels, areas).select("channel_id", "area", "phase")
    grouped = (per_channel.join(links, "channel_id").groupBy("area", "phase")
               .agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"), F.max("_mx").alias("_mx")))
    return grouped.select(
        "area", "phase",
        to_double(round_ratio("_s", F.col("_n").cast("decimal(38,0)"), 2)).alias("avg_a"),
        to_double(round_half_away("_mx", 2)).alias("peak_a"),
    ).orderBy(F.col("area").asc_nulls_last(), F.col("phase").asc_nulls_last())


def phase_unbalance(readings: DataFrame, channels: DataFrame, period=None) -> DataFrame:
    """Three-phase current unbalance per device and day, worst first.

    A phase's current is the mean current of the readings of the device's
    channels on that phase (A, B or C) that day.  The unbalance is the largest
    deviation of a phase from the mean of the three, as a percentage of that
    mean, computed from phase means held to 0.1 mA and rounded once to one
    place.  Only device-days with current on all three phases appear; the
    unbalance is NULL when all three are zero.  ``a_amps``, ``b_amps`` and
    ``c_amps`` are the phase means rounded to 2 places.

    Readings are reduced to one row per (channel, day) map-side before the
    channel join, so no device or channel is ever one large group.
    """
    cur = dec("current_a")
    per_channel = (readings.where(ts_period("ts", period))
                   .groupBy("channel_id", F.to_date("ts").alias("day"))
                   .agg(F.sum(cur).alias("_s"), F.count(cur).alias("_n")))
    links = (channels.where(F.col("phase").isin("A", "B", "C") & F.col("device_id").isNotNull())
             .select("channel_id", "device_id", "phase"))
    sums = []
    for ph in ("A", "B", "C"):
        on_phase = F.col("phase") == F.lit(ph)
        sums += [F.sum(F.when(on_phase, F.col("_s"))).alias(f"_s{ph}"),
                 F.sum(F.when(on_phase, F.col("_n"))).alias(f"_n{ph}")]
    grouped = (per_channel.join(links, "channel_id").groupBy("device_id", "day").agg(*sums)
               .where((F.col("_nA") > 0) & (F.col("_nB") > 0) & (F.col("_nC") > 0)))
    means = {ph: round_ratio(F.col(f"_s{ph}"), F.col(f"_n{ph}").cast("decimal(38,0)"), 4)
             for ph in ("A", "B", "C")}
    total = means["A"] + means["B"] + means["C"]
    worst = F.greatest(*[F.abs(F.lit(3) * m - total) for m in means.values()])
    return grouped.select(
        "device_id", "day",
        *[to_double(round_ratio(F.col(f"_s{ph}"), F.col(f"_n{ph}").cast("decimal(38,0)"), 2))
          .alias(f"{ph.lower()}_amps") for ph in ("A", "B", "C")],
        to_double(round_ratio(F.lit(100) * worst, total, 1)).alias("unbalance_pct"),
    ).orderBy(F.col("unbalance_pct").desc_nulls_last(), "device_id", "day")


def power_factor_by_channel(readings: DataFrame, period=None,
                            limit: Decimal | str = Decimal("0.92")) -> DataFrame:
    """Power factor per channel and day: real power over apparent power.

    Only readings that store power, current and voltage count (a power filled
    in as current x voltage says nothing about the power factor).  ``pf`` is
    the summed stored power over the summed current x voltage, rounded to 3
    places (NULL when the apparent power is zero); ``low_pf_readings`` counts
    readings whose own power is strictly below ``limit`` times their current x
    voltage.  All comparisons are on exact decimals.  No joins, so readings of
    unknown channels stay; one map-side reduced row per (channel, day).
    """
    real = F.col("power_w").try_cast("decimal(18,4)")
    apparent = (F.col("current_a").try_cast("decimal(12,4)")
                * F.col("voltage_v").try_cast("decimal(10,4)"))
    measured = real.isNotNull() & apparent.isNotNull()
    grouped = (readings.where(ts_period("ts", period) & measured)
               .groupBy("channel_id", F.to_date("ts").alias("day"))
               .agg(F.sum(real).alias("_p"), F.sum(apparent).alias("_s"),
                    F.count(F.lit(1)).alias("readings"),
                    F.count_if(real < F.lit(Decimal(str(limit))) * apparent)
                    .alias("low_pf_readings")))
    return grouped.select(
        "channel_id", "day", to_double(round_ratio("_p", "_s", 3)).alias("pf"),
        "readings", "low_pf_readings")


def peak_current_by_channel(readings: DataFrame) -> DataFrame:
    """Unrounded peak current per channel id (NULL and unknown ids included),
    highest first, NULL first.  No joins."""
    return (readings.groupBy("channel_id").agg(F.max("current_a").alias("peak_a"))
            .orderBy(F.col("peak_a").desc_nulls_first()))


def avg_current_by_panel(readings: DataFrame, channels: DataFrame, devices: DataFrame,
                         panels: DataFrame) -> DataFrame:
    """Mean current per panel name (same names merge), highest first, NULL first."""
    cur = dec("current_a")
    per_channel = readings.groupBy("channel_id").agg(F.sum(cur).alias("_s"),
                                                     F.count(cur).alias("_n"))
    links = channel_panels(channels, devices, panels).select("channel_id", "panel")
    grouped = (per_channel.join(links, "channel_id").groupBy("panel")
               .agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n")))
    return grouped.select(
        "panel", to_double(round_ratio("_s", F.col("_n").cast("decimal(38,0)"), 2)).alias("avg_a")
    ).orderBy(F.col("avg_a").desc_nulls_first())


# ---------------------------------------------------------------- alerts ----


def _alert_order(df: DataFrame) -> DataFrame:
    return df.orderBy(severity_rank("severity"), F.col("ts").desc_nulls_first())


def open_alerts(alerts: DataFrame) -> DataFrame:
    """Unresolved alerts (a NULL flag is not open), critical first, then
    warnings, then the rest; newest first within a level.  No joins, so alerts
    of unknown channels stay."""
    out = alerts.where(F.col("resolved") == F.lit(False)).select(
        "ts", "alert_type", "severity", "channel_id", "message")
    return _alert_order(out)


def open_alerts_by_area(alerts: DataFrame, channels: DataFrame, devices: DataFrame,
                        panels: DataFrame, areas: DataFrame) -> DataFrame:
    """Unresolved alerts that reach an area, with channel description and area."""
    links = channel_areas(channels, devices, panels, areas).select("channel_id", "channel", "area")
    out = (alerts.where(F.col("resolved") == F.lit(False)).join(links, "channel_id")
           .select("ts", "alert_type", "severity", "channel", "area", "value", "threshold",
                   "message"))
    return _alert_order(out)


def alert_summary(alerts: DataFrame, channels: DataFrame, devices: DataFrame, panels: DataFrame,
                  areas: DataFrame, period=None) -> DataFrame:
    """All and pending alerts per area name, type and severity (as stored).

    Pending means ``resolved = false``; NULL is not pending.  Occurrences
    descending.
    """
    per_channel = (alerts.where(ts_period("ts", period))
                   .groupBy("channel_id", "alert_type", "severity")
                   .agg(F.count(F.lit(1)).alias("_o"),
                        F.count_if(F.col("resolved") == F.lit(False)).alias("_p")))
    links = channel_areas(channels, devices, panels, areas).select("channel_id", "area")
    grouped = (per_channel.join(links, "channel_id").groupBy("area", "alert_type", "severity")
               .agg(F.sum("_o").cast("bigint").alias("occurrences"),
                    F.sum("_p").cast("bigint").alias("pending")))
    return grouped.orderBy(F.col("occurrences").desc_nulls_first())


# --------------------------------------------------------------- devices ----


def _channel_last_ts(readings: DataFrame) -> DataFrame:
    return readings.groupBy("channel_id").agg(F.max("ts").alias("_last"))


def device_liveness(readings: DataFrame, channels: DataFrame, devices: DataFrame,
                    panels: DataFrame, areas: DataFrame, as_of: _dt.datetime | str,
                    late_minutes: int = 10, offline_minutes: int = 60) -> DataFrame:
    """Per device, panel and area name: last reading, minutes of silence, status.

    Minutes are rounded half away from zero (negative when the last reading
    is after ``as_of``); the status compares unrounded time.  Devices that never
    reported are absent.  Sorted by minutes descending.
    """
    links = channel_areas(channels, devices, panels, areas).select(
        "channel_id", "device", "panel", "area")
    grouped = (_channel_last_ts(readings).join(links, "channel_id")
               .groupBy("device", "panel", "area").agg(F.max("_last").alias("last_ts")))
    now = ts_literal(as_of)
    return grouped.select(
        "device", "panel", "area", "last_ts",
        micros_to_minutes(elapsed_micros(now, F.col("last_ts"))).alias("silent_minutes"),
        status_at(F.col("last_ts"), as_of, late_minutes, offline_minutes).alias("status"),
    ).orderBy(F.col("silent_minutes").desc_nulls_first())


def stale_devices(readings: DataFrame, channels: DataFrame, devices: DataFrame,
                  as_of: _dt.datetime | str, minutes: int = 60) -> DataFrame:
    """Device names last heard strictly more than ``minutes`` before ``as_of``,
    oldest first.  Same names merge; devices without readings are absent."""
    links = channels.select("channel_id", "device_id").join(
        devices.select("device_id", "device"), "device_id")
    grouped = (_channel_last_ts(readings).join(links, "channel_id").groupBy("device")
               .agg(F.max("_last").alias("last_ts")))
    limit = ts_literal(as_of) - F.make_dt_interval(mins=F.lit(minutes))
    return grouped.where(F.col("last_ts") < limit).orderBy(F.col("last_ts").asc_nulls_last())
