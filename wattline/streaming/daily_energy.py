"""Daily energy kept current as readings arrive, late ones included.

Each micro-batch (run with ``availableNow`` over the files that landed since
the last run) does three idempotent steps:

1. stores its readings in the reading store, partitioned by (day, batch_id)
   and overwriting only its own partitions;
2. finds the affected days: each new reading's day and, per channel, the
   previous day with readings, whose last interval a new reading may shorten;
3. recomputes the time-weighted kWh of every channel on the affected days and
   overwrites just those day partitions of the daily energy table.  A day's last
   interval ends at the channel's next reading, so of later days only each
   channel's first reading is used.

Previous and next readings are looked up in each channel's first readings of the
few days around the new ones, taken from the store in one pass.  Only for channels
silent that long are other days read, so one very late reading does not cost all
days since.

A retried batch repeats the same writes, and untouched days keep their rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators.energy import as_daily_table, daily_energy_integral
from wattline.schemas import SCHEMAS
from wattline.sources.tables import write_by_day
from wattline.streaming.common import finish, read_landing


def _around(days: set[_dt.date], reach: int) -> set[_dt.date]:
    """The given days and those up to ``reach`` days after them, or before if it is negative."""
    step = 1 if reach > 0 else -1
    return days | {d + _dt.timedelta(days=step * k) for d in days for k in range(1, abs(reach) + 1)}


def _dates(days: DataFrame) -> set[_dt.date]:
    # At most one row for each calendar day.
    return {r["day"] for r in days.where(F.col("day").isNotNull()).distinct().collect()}


def _first_readings(stored: DataFrame, days: set[_dt.date], batch_id: int) -> DataFrame:
    """Time of each channel's first reading on each of ``days``, and whether the batch has readings of that day."""
    return (stored.where(F.col("day").isin(days)).groupBy("channel_id", "day")
            .agg(F.min("ts").alias("ts"), F.bool_or(F.col("batch_id") == batch_id).alias("is_new")))


def _previous_days(stored: DataFrame, firsts: DataFrame, covered: set[_dt.date], reach: int) -> set[_dt.date]:
    """The last day with readings before each new (channel, day); ``firsts`` holds the days ``covered``."""
    by_day = Window.partitionBy("channel_id").orderBy("day")
    found = firsts.withColumn("other", F.lag("day").over(by_day)).where("is_new")
    close = F.coalesce(F.date_diff("day", "other") <= reach, F.lit(False))
    # One row for each previous day, and one without a day for channels silent that long.
    last_of = {r["previous"]: r["last"] for r in
               found.groupBy(F.when(close, F.col("other")).alias("previous")).agg(F.max("day").alias("last")).collect()}
    last = last_of.pop(None, None)
    previous = set(last_of)
    if last is not None:
        silent = found.where(~close).select("channel_id", F.col("day").alias("own"))
        before = (F.col("day") < F.lit(last - _dt.timedelta(days=reach))) & ~F.col("day").isin(covered)
        older = (stored.where(before).select("channel_id", "day").distinct()
                 .unionByName(firsts.select("channel_id", "day"))
                 .join(silent, "channel_id").where("day < own")
                 .groupBy("channel_id", "own").agg(F.max("day").alias("day")))
        previous |= _dates(older.select("day"))
    return previous


def _next_readings(stored: DataFrame, firsts: DataFrame, covered: set[_dt.date], days: set[_dt.date],
                   reach: int) -> DataFrame:
    """Times (channel_id, ts) that hold the first reading after each channel's part of ``days``."""
    by_day = Window.partitionBy("channel_id").orderBy("day")
    found = (firsts.select("channel_id", "day", F.lead("day").over(by_day).alias("next_day"),
                           F.lead("ts").over(by_day).alias("next_ts"))
             .where(F.col("day").isin(days)))
    following = found.where(~F.col("next_day").isin(days)).select("channel_id", F.col("next_ts").alias("ts"))
    silent = (found.where(F.coalesce(F.date_diff("next_day", "day") > reach, F.lit(True)))
              .select("channel_id", F.col("day").alias("own")))
    first = silent.agg(F.min("own")).first()[0]
    if first is not None:
        after = (F.col("day") > F.lit(first + _dt.timedelta(days=reach))) & ~F.col("day").isin(covered)
        later = (stored.where(after).groupBy("channel_id", "day").agg(F.min("ts").alias("ts"))
                 .join(silent, "channel_id").where("day > own")
                 .groupBy("channel_id", "own").agg(F.min("ts").alias("ts")))
        following = following.unionByName(later.select("channel_id", "ts"))
    return following


def refresh_days(spark: SparkSession, batch: DataFrame, batch_id: int, store: str,
                 table: str, lookback_days: int = 7) -> None:
    cols = SCHEMAS["readings"].fieldNames()
    # The days are noted while the readings are stored, so the batch is read once.
    arrived = Observation()
    (batch.select(cols).withColumn("day", F.to_date("ts")).withColumn("batch_id", F.lit(batch_id))
     .observe(arrived, F.collect_set(F.when(F.col("channel_id").isNotNull(), F.col("day"))).alias("days"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(store))
    days = set(arrived.get["days"])
    if not days:
        return
    stored = spark.read.schema(SCHEMAS["readings"]).parquet(store).where(F.col("channel_id").isNotNull())
    # One row for each channel and day, so what is kept is small beside the readings.
    near = _around(days, -lookback_days) | _around(days, lookback_days)
    kept = [_first_readings(stored, near, batch_id).persist()]
    try:
        days |= _previous_days(stored, kept[0], near, lookback_days)
        far = _around(days, lookback_days) - near
        if far:
            kept.append(_first_readings(stored, far, batch_id).persist())
        # A next reading only ends the interval before it: it has no power of its own here,
        # and where the same reading is among the day's own rows it adds an interval of length 0.
        ends = (_next_readings(stored, reduce(DataFrame.unionByName, kept), near | far, days, lookback_days)
                .withColumn("reading_id", F.lit(0).cast("long")))
        readings = stored.where(F.col("day").isin(days)).select(cols).unionByName(ends, allowMissingColumns=True)
        daily = as_daily_table(daily_energy_integral(readings))
        write_by_day(daily.where(F.col("day").isin(days)).select("channel_id", "kwh", "day"),
                     table, replace="dynamic")
    finally:
        for firsts in kept:
            firsts.unpersist()


def incremental_daily_energy(spark: SparkSession, landing: str, store: str, table: str,
                             checkpoint: str, max_files: int | None = None,
                             available_now: bool = True, lookback_days: int = 7):
    src = read_landing(spark, landing, max_files)
    w = (src.writeStream.foreachBatch(
        lambda df, bid: refresh_days(spark, df, bid, store, table, lookback_days))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    query = w.start()
    if available_now:
        finish(query)
    return query
