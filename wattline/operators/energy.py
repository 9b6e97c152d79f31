"""Energy from readings: filled power and kWh per channel and day.

Two daily formulas exist and are kept apart:

* :func:`daily_energy_integral` is the production rule.  Each reading's
  effective power holds until the channel's next reading; the whole interval
  counts on the day the reading was taken; the last reading and NULL power add
  nothing.  A long outage is therefore charged at the last known power.
* :func:`daily_energy_mean` is the simple roll-up: mean power x 24 h, however
  few samples the day has.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numeric import round_ratio, to_double
from wattline.functions.power import effective_power, effective_power_exact
from wattline.functions.timefn import elapsed_micros
from wattline.operators.arrivals import energy_changes
from wattline.operators.sequence import DAY, with_neighbours
from wattline.operators.topology import channel_panels

# W x microseconds per kWh.
_WUS_PER_KWH = Decimal(1000) * Decimal(3600) * Decimal(1_000_000)


def derive_power(readings: DataFrame) -> DataFrame:
    """Fill ``power_w`` with current x voltage where it was omitted.

    A stored power is kept even when it differs from current x voltage.  No
    row is added or removed, and every other column is unchanged.
    """
    return readings.withColumn("power_w", effective_power())


def daily_energy_mean(readings: DataFrame) -> DataFrame:
    """kWh per channel and day as mean effective power x 24 / 1000.

    Rounded to 3 places; NULL when the day has no power at all.  Readings with
    a NULL channel are ignored.  The mean is a decimal sum over a count, so the
    map-side partial aggregate keeps a busy channel from landing in one task.
    """
    p = effective_power_exact()
    agg = (readings.where(F.col("channel_id").isNotNull())
           .groupBy("channel_id", F.to_date("ts").alias("day"))
           .agg(F.sum(p).alias("_sum"), F.count(p).alias("_n")))
    kwh = round_ratio(F.col("_sum") * F.lit(Decimal(24)),
                      F.col("_n").cast("decimal(38,0)") * F.lit(Decimal(1000)), 3)
    return agg.select("channel_id", "day", kwh.alias("kwh_dec"))


def daily_energy_integral(readings: DataFrame, slices_per_day: int = 4) -> DataFrame:
    """kWh per channel and day, integrating power over time to the next reading.

    Readings are ordered by (ts, reading_id) within a channel.  Readings that
    share a ts give zero-length intervals to all but the last in that order.
    An interval crossing midnight counts wholly on its starting day.  The sum
    of power x microseconds is exact and is rounded once to 3 places.
    Returns ``channel_id, day, kwh_dec`` (``decimal(38,3)``).  ``slices_per_day``
    sets how finely a channel's day is split between tasks.
    """
    r = readings.select("channel_id", "ts", "reading_id",
                        effective_power_exact().alias("_p"))
    seq = with_neighbours(r, next_cols=["ts"], slices_per_day=slices_per_day)
    span = elapsed_micros(F.col("next_ts"), F.col("ts"))
    wus = F.coalesce(F.col("_p") * span, F.lit(Decimal(0)))
    daily = seq.groupBy("channel_id", DAY).agg(F.sum(wus).alias("_wus"))
    kwh = round_ratio(F.col("_wus"), F.lit(_WUS_PER_KWH), 3, scale=6)
    return daily.select("channel_id", F.col(DAY).alias("day"), kwh.alias("kwh_dec"))


def kwh_of(watt_micros) -> Column:
    """Watt-microseconds as kWh, rounded once to 3 places."""
    return round_ratio(watt_micros, F.lit(_WUS_PER_KWH), 3, scale=6)


def daily_energy_history(readings: DataFrame) -> DataFrame:
    """When each channel-day was first stored by a nightly run, and how later runs revised it.

    A run takes place every midnight and sees the readings that arrived before it
    (``created_at``, or ``ts`` where that is NULL).  It stores days that are new or
    whose kWh, by the rule of :func:`daily_energy_integral`, changed.  Returns
    ``channel_id, day, first_kwh, created_at, kwh, revised_at, revisions``:
    value and time of the first run that stored the day, its final value, and time
    and number of later runs that changed it.  All runs come from one pass over the
    readings.
    """
    first_run = F.unix_date(F.to_date(F.coalesce("created_at", "ts"))) + 1
    by_run = Window.partitionBy("channel_id", "day").orderBy("seen")
    runs = (energy_changes(readings, first_run)
            .select("channel_id", "day", "seen", kwh_of(F.sum("wus").over(by_run)).alias("kwh_dec")))
    changed = F.lag("kwh_dec").over(by_run) != F.col("kwh_dec")
    stored = (runs.withColumn("_revised", F.when(changed, F.col("seen")))
              .groupBy("channel_id", "day")
              .agg(F.min_by("kwh_dec", "seen").alias("first"), F.min("seen").alias("created"),
                   F.max_by("kwh_dec", "seen").alias("last"), F.max("_revised").alias("revised"),
                   F.count("_revised").alias("revisions")))

    def midnight(run: str) -> Column:
        return F.date_from_unix_date(F.col(run).cast("int")).cast("timestamp_ntz")
    return stored.select("channel_id", "day", to_double("first").alias("first_kwh"), midnight("created").alias("created_at"),
                         to_double("last").alias("kwh"), midnight("revised").alias("revised_at"), "revisions")


def as_daily_table(daily: DataFrame) -> DataFrame:
    """The stored/public form: ``channel_id, day, kwh`` with kwh a double."""
    return daily.select("channel_id", "day", to_double("kwh_dec").alias("kwh"))


def from_daily_table(daily: DataFrame) -> DataFrame:
    """Back from the stored form to exact decimals (kWh has 3 decimals)."""
    return daily.select("channel_id", "day",
                        F.col("kwh").cast("decimal(38,3)").alias("kwh_dec"))


def interval_start(ts, minutes: int) -> Column:
    """Start of the ``minutes``-long clock interval holding ``ts`` (intervals
    start at midnight; ``minutes`` must divide a day)."""
    if minutes <= 0 or 1440 % minutes:
        raise ValueError("interval minutes must divide 1440")
    t = F.col(ts) if isinstance(ts, str) else ts
    of_day = F.hour(t) * 60 + F.minute(t)
    start_min = (F.floor(of_day / F.lit(minutes)) * F.lit(minutes)).cast("int")
    return F.to_date(t).cast("timestamp_ntz") + F.make_dt_interval(mins=start_min)


def site_peak_demand(readings: DataFrame, channels: DataFrame, devices: DataFrame,
                     panels: DataFrame, interval_minutes: int = 15) -> DataFrame:
    """Each site's highest interval demand per day, in kW.

    A channel's demand in an interval is the mean effective power of its
    readings there (rounded to 0.1 mW); a site's demand is the sum over the
    channels whose panel has that site.  The day's peak is the highest site
    demand of its intervals, rounded to 3 places of kW; ``peak_start`` is the
    first interval reaching it.  Days on which no channel of the site
    reported power give no row.

    Readings are first reduced to one row per (channel, interval) with a
    map-side partial sum and count, then joined to the channel's site, then
    summed per (site, interval), so a busy channel or site is spread over its
    intervals.  Returns ``site_id, day, peak_kw, peak_start``.
    """
    p = effective_power_exact()
    per_channel = (readings.where(F.col("channel_id").isNotNull())
                   .groupBy("channel_id", interval_start("ts", interval_minutes).alias("slot"))
                   .agg(F.sum(p).alias("_s"), F.count(p).alias("_n"))
                   .where(F.col("_n") > 0)
                   .select("channel_id", "slot",
                           round_ratio(F.col("_s"), F.col("_n").cast("decimal(20,0)"), 4)
                           .alias("_w")))
    sites = (channel_panels(channels, devices, panels).where(F.col("site_id").isNotNull())
             .select("channel_id", "site_id"))
    per_site = (per_channel.join(sites, "channel_id")
                .groupBy("site_id", "slot").agg(F.sum("_w").alias("_d")))
    # One exact key orders by demand (in 0.1 mW), then by the earlier interval
    # of the day, so the day's aggregate stays a hash aggregate.
    minute_of_day = F.hour("slot") * 60 + F.minute("slot")
    first_of_peak = ((F.col("_d") * F.lit(Decimal(10) ** 8)).cast("decimal(38,0)")
                     + (F.lit(9999) - minute_of_day)).cast("decimal(38,0)")
    peaks = (per_site.groupBy("site_id", F.to_date("slot").alias("day"))
             .agg(F.max("_d").alias("_peak"), F.max_by("slot", first_of_peak).alias("peak_start")))
    return peaks.select(
        "site_id", "day",
        to_double(round_ratio(F.col("_peak"), F.lit(Decimal(1000)), 3)).alias("peak_kw"),
        "peak_start")
