"""Each reading's neighbours in its channel, ordered by (ts, reading_id).

Time-weighted energy needs the next reading's time and the sudden-drop rule
needs the previous reading's current.  A window partitioned by channel alone
would put a busy meter (one channel can hold a large share of all readings)
into a single task.  Instead the window is partitioned by (channel, day):

1. A small per-(channel, day) summary keeps each day's first and last reading.
   Its window over days is partitioned by channel but holds one row per day,
   so its size is bounded by the time span, not by the reading rate.
2. For every (channel, day), a "ghost" copy of the previous non-empty day's
   last reading and of the next non-empty day's first reading is added to that
   day's rows.
3. ``lag`` and ``lead`` over (channel, day) now see across day boundaries; the
   ghosts are dropped afterwards.

Each day is cut into equal time slices, six hours by default, bridged by ghosts
exactly like day boundaries.  So a task's share of a channel is six hours of its
readings however busy the channel is, and the split never changes the result.
Shorter slices would give a meter that reports twice an hour almost as many ghosts
and summary rows as readings.

The summary is a hash aggregate (first and last are the min and max of one
exact ordering key, ``ts`` in microseconds x 10^19 + ``reading_id``), combined
map-side, so the extra scan it needs is cheap.  The big shuffle is the single
exchange on (channel_id, day, slice).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.timefn import epoch_micros

DAY = "_day"
SLICE = "_slice"
_SHIFT = Decimal(10) ** 19
_EPOCH = "1970-01-01 00:00:00"


def order_key(ts: str = "ts", tie: str = "reading_id") -> Column:
    """(ts, reading_id) as one exact decimal, so max picks the last reading."""
    us = epoch_micros(ts).cast("decimal(38,0)")
    return (us * F.lit(_SHIFT) + F.col(tie).cast("decimal(38,0)")).cast("decimal(38,0)")


def _key_ts(key: Column) -> Column:
    us = (key - key % F.lit(_SHIFT)) / F.lit(_SHIFT)
    secs = (us / F.lit(Decimal(1_000_000))).cast("decimal(24,6)")
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=secs)


def _key_tie(key: Column) -> Column:
    return (key % F.lit(_SHIFT)).cast("bigint")


def _slice_of(ts: str, slices_per_day: int) -> Column:
    second_of_day = (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("bigint")
    return F.floor(second_of_day * slices_per_day / F.lit(86400)).cast("int")


def with_neighbours(readings: DataFrame, prev_cols: Sequence[str] = (),
                    next_cols: Sequence[str] = (), key: str = "channel_id",
                    ts: str = "ts", tie: str = "reading_id",
                    slices_per_day: int = 4) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` columns from the neighbouring readings.

    Rows with a NULL ``key`` are dropped.  A first reading has NULL ``prev_*``
    and a last reading NULL ``next_*``.  Adds ``_day`` (the date of ``ts``).
    ``ts`` and ``tie`` must be non-NULL, and ``tie`` non-negative.  Each task
    handles one of ``slices_per_day`` parts of a key's day (see the module notes).
    """
    prev_cols, next_cols = list(prev_cols), list(next_cols)
    base = readings.where(F.col(key).isNotNull()).withColumn(DAY, F.to_date(F.col(ts)))
    base = base.withColumn(SLICE, _slice_of(ts, slices_per_day))
    extra_prev = [c for c in prev_cols if c not in (ts, tie)]
    extra_next = [c for c in next_cols if c not in (ts, tie)]

    k = order_key(ts, tie)
    aggs = []
    if next_cols:
        # The next day's first reading only needs its time: it sorts after every
        # row of the day it is added to, whatever its reading id.
        aggs.append(F.min(F.col(ts)).alias("_fts"))
        aggs += [F.min_by(F.col(c), k).alias(f"_f_{c}") for c in extra_next]
    if prev_cols:
        aggs.append(F.max(k).alias("_lk"))
        aggs += [F.max_by(F.col(c), k).alias(f"_l_{c}") for c in extra_prev]
    ends = base.groupBy(key, DAY, SLICE).agg(*aggs)

    by_day = Window.partitionBy(key).orderBy(DAY, SLICE)
    linked = [F.col(key), F.col(DAY), F.col(SLICE)]
    if prev_cols:
        linked += [F.lag("_lk").over(by_day).alias("_pk")]
        linked += [F.lag(f"_l_{c}").over(by_day).alias(f"_p_{c}") for c in extra_prev]
    if next_cols:
        linked += [F.lead("_fts").over(by_day).alias("_nts")]
        linked += [F.lead(f"_f_{c}").over(by_day).alias(f"_n_{c}") for c in extra_next]
    links = ends.select(*linked)

    def none(c: str) -> Column:
        return F.lit(None).cast(base.schema[c].dataType).alias(c)

    ghosts_of_day = []
    if prev_cols:
        ghosts_of_day.append(F.struct(
            F.lit(-1).alias("_ghost"), _key_ts(F.col("_pk")).alias("_t"),
            _key_tie(F.col("_pk")).alias("_i"),
            *[F.col(f"_p_{c}").alias(c) for c in extra_prev],
            *[none(c) for c in extra_next if c not in extra_prev]))
    if next_cols:
        ghosts_of_day.append(F.struct(
            F.lit(1).alias("_ghost"), F.col("_nts").alias("_t"),
            F.lit(-1).cast("bigint").alias("_i"),
            *[none(c) for c in extra_prev if c not in extra_next],
            *[F.col(f"_n_{c}").alias(c) for c in extra_next]))
    if not ghosts_of_day:
        return base.drop(SLICE)
    others = [c for c in extra_prev] + [c for c in extra_next if c not in extra_prev]
    ghosts = (links.select(key, DAY, SLICE, F.explode(F.array(*ghosts_of_day)).alias("_g"))
              .where(F.col("_g._t").isNotNull())
              .select(key, DAY, SLICE, F.col("_g._t").alias(ts), F.col("_g._i").alias(tie),
                      *[F.col(f"_g.{c}").alias(c) for c in others],
                      F.col("_g._ghost").alias("_ghost")))
    for c in base.columns:
        if c not in ghosts.columns:
            ghosts = ghosts.withColumn(c, F.lit(None).cast(base.schema[c].dataType))
    rows = base.withColumn("_ghost", F.lit(0)).unionByName(ghosts.select(*base.columns, "_ghost"))

    w = Window.partitionBy(key, DAY, SLICE).orderBy(F.col(ts), F.col(tie), F.col("_ghost"))
    out = rows
    for c in prev_cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    for c in next_cols:
        out = out.withColumn(f"next_{c}", F.lead(c).over(w))
    return out.where(F.col("_ghost") == 0).drop("_ghost", SLICE)
