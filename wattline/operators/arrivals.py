"""Daily energy as it looked at earlier times, from the order in which readings arrived.

A reading's power holds until the next reading *known at the time*.  When a
late reading arrives it ends the interval of the known reading before it and
begins one that lasts to the known reading after it.  So every reading changes
its own day and that of its predecessor once, and adding up these changes in
order of arrival gives the energy of every day at every time.  All versions of
a day thus come from one pass over the readings, not from one run per version.

``seen`` numbers the versions: a reading is known from version ``seen`` on.
The known neighbours of a reading are the nearest earlier one with the same or a
smaller number and the nearest later one with a smaller number.  They are looked
for within a slice of the channel's day.  A summary with one row per channel,
slice and version tells which readings outside a slice it needs to see, so a
busy channel is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.power import effective_power_exact
from wattline.functions.timefn import epoch_micros

_DAY_US = 86_400_000_000
_ROW = "channel_id long, slot long, at long, reading_id long, seen long, p decimal(18,4)"
_BRIDGES = _ROW + ", inside boolean"


def known_before(seen: np.ndarray, first: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each row the nearest earlier one of its run with a smaller number, or -1.

    ``first`` marks where runs begin; with ``or_equal`` an equal number counts too.
    Rows that are passed over lend their own answer, so long runs of late rows
    are crossed in few steps.
    """
    found = np.arange(len(seen)) - 1
    found[first] = -1
    rows = np.flatnonzero(found >= 0)
    while len(rows):
        before, own = seen[found[rows]], seen[rows]
        rows = rows[before > own if or_equal else before >= own]
        found[rows] = found[found[rows]]
        rows = rows[found[rows] >= 0]
    return found


def _bridges(ends: pd.DataFrame) -> pd.DataFrame:
    """Readings of other slices that each slice of one channel needs, from its summary."""
    out = []
    for end, early in (("last", True), ("first", False)):
        rows = ends.sort_values(["slot", f"{end}_at", f"{end}_id"], ascending=early)
        slots, seen = rows["slot"].to_numpy(), rows["seen"].tolist()
        borders = (np.flatnonzero(np.diff(slots)) + 1).tolist()
        look = bisect_right if early else bisect_left
        numbers: list[int] = []               # rising, the nearest reading last
        places: list[int] = []
        needed: list[int] = []                # places of readings, and of the slices that need them
        needing: list[int] = []
        for a, b in zip([0, *borders], [*borders, len(rows)], strict=True):
            for k in {look(numbers, v) - 1 for v in seen[a:b]} - {-1}:
                needed.append(places[k])
                needing.append(a)
            for i in range(a, b):
                while numbers and numbers[-1] >= seen[i]:
                    numbers.pop()
                    places.pop()
                numbers.append(seen[i])
                places.append(i)
        found = rows.iloc[needed]
        out.append(pd.DataFrame({
            "channel_id": found["channel_id"], "slot": slots[needing], "at": found[f"{end}_at"],
            "reading_id": found[f"{end}_id"], "seen": found["seen"], "p": found[f"{end}_p"], "inside": False}))
    return pd.concat(out)


def _whole_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches so that no slice of a channel is cut."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        borders = np.flatnonzero(_begins_slice(held)[1:])
        if len(borders):
            yield held.slice(0, borders[-1] + 1)
            held = held.slice(borders[-1] + 1)
    if held:
        yield held


def _begins_slice(rows: pa.Table) -> np.ndarray:
    channel, slot = rows["channel_id"].to_numpy(), rows["slot"].to_numpy()
    begins = np.ones(len(slot), bool)
    begins[1:] = (channel[1:] != channel[:-1]) | (slot[1:] != slot[:-1])
    return begins


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_slices(batches):
        seen, at, inside = (rows[c].to_numpy() for c in ("seen", "at", "inside"))
        first = _begins_slice(rows)
        before = known_before(seen, first, True)
        last = np.append(first[1:], True)
        after = len(seen) - 1 - known_before(seen[::-1], last[::-1], False)[::-1]
        own = np.flatnonzero(inside)
        before, after = before[own], after[own]
        has_before, has_after = before >= 0, after < len(seen)
        previous = pa.array(np.where(has_before, before, 0), mask=~has_before)
        yield from pa.table({
            "channel_id": rows["channel_id"].take(own), "at": rows["at"].take(own), "seen": rows["seen"].take(own),
            "p": rows["p"].take(own), "prev_at": rows["at"].take(previous), "prev_p": rows["p"].take(previous),
            "next_at": pa.array(at[np.where(has_after, after, 0)], mask=~has_after),
        }).combine_chunks().to_batches()


def energy_changes(readings: DataFrame, seen: Column, slices_per_day: int = 4) -> DataFrame:
    """What each version adds to each channel-day: ``channel_id, day, seen, wus``.

    ``seen`` gives the version (a whole number) from which a reading is known.  ``wus`` is
    energy in watt-microseconds; its sum over the versions up to one is the day's
    energy in that version.  A day has a row in each version in which one of its
    readings, or the one after them, arrived.  Readings with a NULL channel are left out.
    """
    at = epoch_micros("ts")
    slot = F.floor(at / F.lit(_DAY_US // slices_per_day))
    rows = readings.where(F.col("channel_id").isNotNull()).select(
        "channel_id", slot.cast("long").alias("slot"), at.alias("at"), "reading_id", seen.cast("long").alias("seen"),
        effective_power_exact().alias("p"))
    order = (F.col("at").cast("decimal(38,0)") * F.lit(Decimal(10) ** 19)
             + F.col("reading_id")).cast("decimal(38,0)")
    ends = rows.groupBy("channel_id", "slot", "seen").agg(
        F.min("at").alias("first_at"), F.min_by("reading_id", order).alias("first_id"), F.min_by("p", order).alias("first_p"),
        F.max("at").alias("last_at"), F.max_by("reading_id", order).alias("last_id"), F.max_by("p", order).alias("last_p"))
    # One row per slice and version, so a channel's share is bounded by the time span.
    ghosts = ends.groupBy("channel_id").applyInPandas(_bridges, _BRIDGES)
    linked = (rows.withColumn("inside", F.lit(True)).unionByName(ghosts).repartition("channel_id", "slot")
              .sortWithinPartitions("channel_id", "slot", "at", "reading_id")
              .mapInArrow(_neighbours, "channel_id long, at long, seen long, p decimal(18,4), "
                                       "prev_at long, prev_p decimal(18,4), next_at long"))

    def day(micros: str) -> Column:
        return F.date_from_unix_date(F.floor(F.col(micros) / F.lit(_DAY_US)).cast("int"))
    # Until now the previous reading held to the next one, or was the last and counted nothing.
    shorter = F.col("at") - F.coalesce("next_at", "prev_at")
    changes = F.array(
        F.struct(day("at").alias("day"), (F.col("p") * (F.col("next_at") - F.col("at")).cast("decimal(19,0)")).alias("wus")),
        F.struct(day("prev_at").alias("day"), (F.col("prev_p") * shorter.cast("decimal(19,0)")).alias("wus")))
    return (linked.select("channel_id", "seen", F.explode(changes).alias("c")).where("c.day IS NOT NULL")
            .groupBy("channel_id", F.col("c.day").alias("day"), "seen")
            .agg(F.sum(F.coalesce("c.wus", F.lit(0).cast("decimal(38,4)"))).alias("wus")))
