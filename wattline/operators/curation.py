"""Trusted readings: unusable ones set aside, repeats of one reading counted once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.timefn import epoch_micros

REASON_INVALID = "invalid"
REASON_CURRENT = "current out of range"
REASON_REPEATED = "repeated"

#: What makes two rows the same reading; NULL equals NULL.
SAME = ("channel_id", "ts", "current_a", "voltage_v", "power_w", "valid")


def unusable(lowest_a: float = 0.0, highest_a: float = 1000.0) -> Column:
    """Why a reading cannot be trusted by itself, or NULL.

    Its device marked it invalid, or it has a current outside the given limits
    (both limits are allowed values).  Missing values are no reason.
    """
    outside = F.col("current_a").isNotNull() & ~F.col("current_a").between(lowest_a, highest_a)
    return F.when(~F.coalesce("valid", F.lit(True)), REASON_INVALID).when(outside, REASON_CURRENT)


def _arrival_order() -> Column:
    """(reading_id, created_at) as one number; a missing time comes first."""
    created = F.coalesce(epoch_micros("created_at") + 1, F.lit(0)).cast("decimal(17,0)")
    return (F.col("reading_id").cast("decimal(19,0)") * F.lit(Decimal(10) ** 17) + created).cast("decimal(38,0)")


def trusted_readings(readings: DataFrame, lowest_a: float = 0.0, highest_a: float = 1000.0) -> DataFrame:
    """Usable readings, each once, with ``copies``: how often it was sent.

    Of rows that agree in every column of ``SAME`` the one with the smallest
    ``reading_id`` stays.  A plain aggregate, combined before the shuffle, so a
    device that sends one reading over and over costs one row per task.
    """
    usable = readings.where(unusable(lowest_a, highest_a).isNull())
    return usable.groupBy(*SAME).agg(
        F.min("reading_id").alias("reading_id"), F.min_by("created_at", _arrival_order()).alias("created_at"),
        F.count(F.lit(1)).alias("copies"))


def set_aside_readings(readings: DataFrame, trusted: DataFrame, lowest_a: float = 0.0,
                       highest_a: float = 1000.0) -> DataFrame:
    """The readings that :func:`trusted_readings` leaves out, whole, with their ``reason``.

    Together with ``trusted`` they are exactly the given readings, also when whole rows repeat.
    """
    columns = readings.columns
    reason = unusable(lowest_a, highest_a)
    alone = readings.withColumn("reason", reason).where("reason IS NOT NULL")
    kept = trusted.where("copies > 1").select(
        *[F.col(c).alias(f"_{c}") for c in SAME], F.col("reading_id").alias("_id"), F.col("created_at").alias("_created"))
    same = F.lit(True)
    for c in SAME:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    is_kept = (F.col("reading_id") == F.col("_id")) & F.col("created_at").eqNullSafe(F.col("_created"))
    # Equal rows are counted, so that one of them can stay and the others go.
    repeated = (readings.where(reason.isNull()).join(kept, same)
                .groupBy(*columns, is_kept.alias("_kept")).agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_n", F.col("_n") - F.col("_kept").cast("int")).where("_n > 0")
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))))
    return alone.select(*columns, "reason").unionByName(
        repeated.select(*columns, F.lit(REASON_REPEATED).alias("reason")))
