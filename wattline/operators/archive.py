"""Half-hour summaries that stand in for old readings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.power import effective_power_exact
from wattline.functions.timefn import elapsed_micros, ts_literal
from wattline.operators.energy import interval_start
from wattline.operators.sequence import with_neighbours

_WUS_PER_KWH = 3.6e12                # W x microseconds


def is_archived(cutoff):
    """Readings before the cut-off whose channel is known; the others stay as they are."""
    return F.coalesce((F.col("ts") < ts_literal(cutoff)) & F.col("channel_id").isNotNull(), F.lit(False))


def half_hour_summaries(readings: DataFrame, cutoff) -> DataFrame:
    """One row per channel and half hour with readings before ``cutoff``.

    Has the number of readings, and number, sum and maximum of the currents and of
    the effective powers (NULL without values), so means and peaks of longer times
    follow from it.  ``kwh`` holds each reading's power until the channel's next one,
    also where that comes after the cut-off, so a later cut-off never changes a
    slot.  Of the readings after the cut-off, only each channel's first time is used.
    """
    power = effective_power_exact()
    old = readings.where(is_archived(cutoff)).select(
        "channel_id", "ts", "reading_id", "current_a", power.alias("_p"))
    following = (readings.where((F.col("ts") >= ts_literal(cutoff)) & F.col("channel_id").isNotNull())
                 .groupBy("channel_id").agg(F.min("ts").alias("ts"))
                 .withColumn("reading_id", F.lit(0).cast("bigint")))
    rows = with_neighbours(old.unionByName(following, allowMissingColumns=True), next_cols=["ts"])
    amps = F.col("current_a").try_cast("decimal(24,6)")
    held = F.coalesce(F.col("_p") * elapsed_micros("next_ts", "ts"), F.lit(Decimal(0)))
    return (rows.where(F.col("ts") < ts_literal(cutoff))
            .groupBy("channel_id", interval_start("ts", 30).alias("slot_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("current_a").alias("current_count"), F.sum(amps).cast("double").alias("sum_a"),
                 F.max("current_a").alias("max_a"),
                 F.count("_p").alias("power_count"), F.sum("_p").cast("double").alias("sum_w"),
                 F.max("_p").cast("double").alias("max_w"),
                 (F.sum(held).cast("double") / _WUS_PER_KWH).alias("kwh")))
