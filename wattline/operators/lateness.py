"""How late readings arrive, and what a stream with a given allowed delay would lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.timefn import epoch_micros

_MINUTE = 60_000_000                  # in microseconds

#: Allowed delays whose losses are counted, in minutes, by column.
DELAYS = {"late_10min": 10, "late_1h": 60, "late_1d": 1440}


def with_lateness(readings: DataFrame) -> DataFrame:
    """Add ``late_us``: how far a reading's time lies behind the latest one that arrived before it.

    Readings arrive by ``created_at`` (``ts`` where that is NULL), then
    ``reading_id``.  The order runs over all channels, so it is cut into minutes
    of arrival: each is ordered on its own, and the latest time before it comes
    from a summary with one row per minute.
    """
    rows = (readings.withColumn("_at", epoch_micros(F.coalesce("created_at", "ts"))).withColumn("_us", epoch_micros("ts"))
            .withColumn("_minute", F.floor(F.col("_at") / F.lit(_MINUTE))))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("_minute").agg(F.max("_us").alias("_latest"))
              .select("_minute", F.max("_latest").over(earlier.orderBy("_minute")).alias("_before")))
    in_minute = F.max("_us").over(earlier.partitionBy("_minute").orderBy("_at", "reading_id"))
    latest = F.greatest("_before", "_in_minute")          # skips NULL
    return (rows.withColumn("_in_minute", in_minute).join(before, "_minute")
            .withColumn("late_us", F.greatest(F.coalesce(latest - F.col("_us"), F.lit(0)), F.lit(0)))
            .select(*readings.columns, "late_us"))


def stream_delay_losses(readings: DataFrame, channels: DataFrame, ahead_minutes: int = 10) -> DataFrame:
    """Per device, the readings that streams with common allowed delays would lose.

    Returns ``device_id, readings, ahead, late_10min, late_1h, late_1d, worst_s``.
    ``ahead`` counts readings whose time is more than ``ahead_minutes`` after their
    arrival: such a clock makes the readings of others late.  A stream that allows
    the greatest ``worst_s`` loses nothing.  Readings of no known device share one row.
    """
    ahead = epoch_micros("ts") - epoch_micros("created_at") > ahead_minutes * _MINUTE
    per_channel = with_lateness(readings).groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(ahead).alias("ahead"),
        *[F.count_if(F.col("late_us") > minutes * _MINUTE).alias(name) for name, minutes in DELAYS.items()],
        F.max("late_us").alias("worst"))
    return (per_channel.join(channels.select("channel_id", "device_id"), "channel_id", "left")
            .groupBy("device_id")
            .agg(*[F.sum(c).alias(c) for c in ("readings", "ahead", *DELAYS)], (F.max("worst") / F.lit(1e6)).alias("worst_s")))
