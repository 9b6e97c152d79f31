"""Device outages on arriving readings.

A device's readings come from all its channels, so each arriving reading is
first given its device by a join with the channel table.  The state holds
each device's last settled reading and a buffer of newer ones; a reading settles once the event-time watermark (latest ts seen minus
the allowed delay) has passed it, since every reading that can still arrive
sorts after it.  Each settled reading closes the silence since the one before
it, and a silence strictly longer than ``late_minutes`` is written as an
outage, the same rows the batch ``device_outages`` gives for outages that have
ended.  An outage still open is written once the device reports again.
Readings later than the delay are dropped by the watermark.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from wattline.functions.codes import STATUS_LATE, STATUS_OFFLINE
from wattline.functions.timefn import micros_to_minutes
from wattline.streaming.common import (
    READING_STATE,
    event_time,
    finish,
    meter_group,
    micros_ntz,
    ntz_micros,
    read_landing,
    settle,
    start_stateful,
)

_OUT = "device_id long, from_us long, to_us long"
OUTAGE_COLUMNS = ["device_id", "silent_from", "resumed_at", "silent_minutes", "worst_status"]


def outage_state_function(late_minutes: int):
    """The state function for ``applyInPandasWithState``, for one group of devices."""
    late_us = late_minutes * 60_000_000

    def step(key, frames, state):
        if key[0] is None or pd.isna(key[0]):
            # Readings of no known device only move event time forward.
            for _ in frames:
                pass
            return
        rows, now = settle(frames, state)
        ts = rows["ts_us"]
        now = now[ts[now] - ts[now - 1] > late_us]
        if len(now):
            yield pd.DataFrame({"device_id": rows["meter"][now], "from_us": ts[now - 1], "to_us": ts[now]})

    return step


def device_outage_stream(src: DataFrame, channels: DataFrame, delay: str,
                         late_minutes: int = 10, offline_minutes: int = 60) -> DataFrame:
    """Ended outages over a readings stream with an allowed delay."""
    # A left join keeps readings of no known channel up to the state, so their
    # event time still counts: an inner join would filter them below the
    # watermark.
    timed = src.withColumn("_et", event_time("ts")).withWatermark("_et", delay)
    keyed = (timed.join(channels.select("channel_id", "device_id"), "channel_id", "left")
             .select(meter_group("device_id").alias("_group"), F.col("device_id").alias("meter"), "reading_id",
                     ntz_micros("ts").alias("ts_us"), F.lit(0.0).alias("value"), "_et"))
    raw = keyed.groupBy("_group").applyInPandasWithState(
        outage_state_function(late_minutes), _OUT, READING_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    span = F.col("to_us") - F.col("from_us")
    return raw.select(
        "device_id",
        micros_ntz("from_us").alias("silent_from"),
        micros_ntz("to_us").alias("resumed_at"),
        micros_to_minutes(span.cast("decimal(20,0)")).alias("silent_minutes"),
        F.when(span > F.lit(offline_minutes * 60_000_000), F.lit(STATUS_OFFLINE))
        .otherwise(F.lit(STATUS_LATE)).alias("worst_status"))


def stream_device_outages(spark: SparkSession, landing: str, channels: DataFrame, out: str,
                          checkpoint: str, delay: str = "3 days", late_minutes: int = 10,
                          offline_minutes: int = 60, max_files: int | None = None,
                          available_now: bool = True):
    """Append each device outage to ``out`` once the device reports again."""
    df = device_outage_stream(read_landing(spark, landing, max_files), channels, delay,
                              late_minutes, offline_minutes)
    q = (df.select(OUTAGE_COLUMNS).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q
    query = start_stateful(spark, q, out)
    if available_now:
        finish(query)
    return query
