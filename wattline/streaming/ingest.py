"""Streaming ingest: the batch load's checks and fills on arriving files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.power import effective_power
from wattline.schemas import SCHEMAS
from wattline.streaming.common import finish, read_landing


def stream_ingest_readings(spark: SparkSession, landing: str, channels: DataFrame, table: str,
                           quarantine: str, checkpoint: str, max_files: int | None = None,
                           available_now: bool = True):
    """Ingest reading files as they land.

    Power is filled where omitted.  Readings of known channels go to ``table``
    (partitioned by the date of ``ts``), those of NULL or unknown channels to
    ``quarantine``.  One query does both: each micro-batch is checked once and
    owns a folder on either side, which a retry replaces as a whole.  So a
    reading lands on exactly one side, also when channels are added between
    restarts.  Late rows are stored whenever they come.  ``checkpoint`` belongs
    to the two tables: with a new one, start new tables too.
    """
    cols = SCHEMAS["readings"].fieldNames()
    ids = (channels.select("channel_id").where(F.col("channel_id").isNotNull()).distinct()
           .withColumn("_known", F.lit(True)))

    def store(batch: DataFrame, batch_id: int) -> None:
        checked = (batch.withColumn("power_w", effective_power())
                   .join(ids, "channel_id", "left").persist())
        known = checked.where("_known").select(cols).withColumn("day", F.to_date("ts"))
        _replace(known, table, batch_id, "day")
        _replace(checked.where("_known IS NULL").select(cols), quarantine, batch_id)
        checked.unpersist()

    w = (read_landing(spark, landing, max_files).writeStream.foreachBatch(store)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    query = w.start()
    if available_now:
        finish(query)
    return query


def _replace(rows: DataFrame, table: str, batch_id: int, *partitions: str) -> None:
    """Write the rows of one micro-batch in place of any earlier attempt's."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partitions).parquet(os.path.join(table, f"batch_id={batch_id}")))
