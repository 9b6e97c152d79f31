"""Device status kept current as readings arrive.

A streaming aggregate keeps, per channel, the latest reading by (ts,
reading_id) in Spark's state store; a late reading never replaces a newer
one.  Each micro-batch stores one row per device with readings.  Two copies
take turns (``copy=0`` and ``copy=1``): a batch replaces the older one, so the
table never grows with the number of batches, a retried batch writes the same
rows, and readers always find a whole table.  Status is classified when the
table is read: a device goes offline because nothing arrives, so no arriving
row could trigger that change.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.power import effective_power_exact
from wattline.operators.status import classify_devices, latest_by_device
from wattline.streaming.common import finish, read_landing


def stream_device_status(spark: SparkSession, landing: str, channels: DataFrame, table: str,
                         checkpoint: str, max_files: int | None = None, available_now: bool = True):
    src = read_landing(spark, landing, max_files).where(F.col("channel_id").isNotNull())
    latest = src.groupBy("channel_id").agg(
        F.max(F.struct("ts", "reading_id", effective_power_exact().alias("p"))).alias("_l"))

    def store(batch: DataFrame, batch_id: int) -> None:
        per_channel = batch.select("channel_id", F.col("_l.ts").alias("last_ts"), F.col("_l.p").alias("power"))
        (latest_by_device(per_channel, channels)
         .withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("copy", F.lit(batch_id % 2))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("copy").parquet(table))

    # Complete output: devices get their power from all their channels, not only those just heard.
    w = (latest.writeStream.outputMode("complete").foreachBatch(store)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    query = w.start()
    if available_now:
        finish(query)
    return query


def stored_device_status(spark: SparkSession, table: str) -> DataFrame:
    """The newer copy of the table: ``device_id, last_ts, power``, one row per device."""
    copies = spark.read.parquet(table)
    newest = copies.agg(F.max("batch_id")).first()[0]
    return copies.where(F.col("batch_id") == F.lit(newest)).select("device_id", "last_ts", "power")


def current_device_status(spark: SparkSession, table: str, devices: DataFrame,
                          as_of: _dt.datetime | str) -> DataFrame:
    """One row per device of ``devices``, classified at ``as_of``."""
    return classify_devices(stored_device_status(spark, table), devices, as_of)
