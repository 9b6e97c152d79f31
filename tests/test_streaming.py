"""Streams over made-up reading files equal their batch twins across a restart."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tables import frame, reading
from wattline.operators import energy
from wattline.schemas import SCHEMAS
from wattline.streaming import daily_energy as stream_daily
from wattline.streaming import ingest as stream_ingest

COLS = SCHEMAS["readings"].fieldNames()
ARROW = pa.schema([("reading_id", pa.int64()), ("ts", pa.timestamp("us")),
                   ("channel_id", pa.int64()), ("current_a", pa.float64()),
                   ("voltage_v", pa.float64()), ("power_w", pa.float64()),
                   ("valid", pa.bool_()), ("created_at", pa.timestamp("us"))])


def _batches():
    """Made-up readings in three arrival batches; the third holds a late one."""
    b1 = [reading(1, "2026-03-01 10:00:00", 1, 30.0, 220.0),
          reading(2, "2026-03-01 10:30:00", 1, 5.0, 220.0),
          reading(3, "2026-03-01 10:00:00", 2, 20.0, 220.0, 4000.0)]
    b2 = [reading(4, "2026-03-02 09:00:00", 1, 20.0, 220.0),
          reading(5, "2026-03-02 23:30:00", 1, 12.0, 220.0),
          reading(6, "2026-03-02 10:00:00", None, 45.0, 220.0),
          reading(7, "2026-03-02 11:00:00", 99, 1.0, 220.0)]
    # Late: falls between readings 2 and 4, on day 1.
    b3 = [reading(8, "2026-03-01 20:00:00", 1, 100.0, 220.0),
          reading(9, "2026-03-03 01:00:00", 1, 20.0, 220.0),
          # Channel 2's previous reading is two days earlier.
          reading(10, "2026-03-03 02:00:00", 2, 5.0, 220.0, 1000.0)]
    return [b1, b2, b3]


def _write(rows, path, mtime):
    table = pa.Table.from_pylist([{c: r[c] for c in COLS} for r in rows], schema=ARROW)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def _sentinels(last: dt.datetime, delay_days: int):
    # Made-up readings with no channel, only to move event time past the data.
    return [[reading(-k, (last + dt.timedelta(days=k * (delay_days + 1))).isoformat(), None)]
            for k in (1, 2)]


def _run(batches, start):
    landing = tempfile.mkdtemp(prefix="wl-landing-")
    base = 1_700_000_000
    half = 2
    for i, rows in enumerate(batches[:half]):
        _write(rows, os.path.join(landing, f"part-{i:03d}.parquet"), base + i)
    start(landing)
    for i, rows in enumerate(batches[half:], start=half):
        _write(rows, os.path.join(landing, f"part-{i:03d}.parquet"), base + i)
    start(landing)


def _all_rows():
    return [r for b in _batches() for r in b]


@pytest.mark.parametrize("lookback_days", [0, 7])
def test_incremental_daily_energy_revises_late_days(spark, lookback_days):
    # With no look-back, channel 2's earlier day is found in older partitions.
    root = tempfile.mkdtemp(prefix="wl-daily-")
    table = os.path.join(root, "daily")
    _run(_batches(), lambda landing: stream_daily.incremental_daily_energy(
        spark, landing, os.path.join(root, "store"), table, os.path.join(root, "ckpt"),
        max_files=1, lookback_days=lookback_days))
    got = sorted((r.channel_id, str(r.day), r.kwh) for r in spark.read.parquet(table).collect())
    batch = energy.as_daily_table(energy.daily_energy_integral(frame(spark, "readings",
                                                                     _all_rows())))
    want = sorted((r.channel_id, str(r.day), r.kwh) for r in batch.collect())
    assert got == want


def test_late_reading_rewrites_only_its_own_and_the_previous_day(spark):
    # Channel 1 is silent for weeks on both sides of its late reading; channel 2 reports daily.
    march = [reading(i, f"2026-03-{i:02d} 12:00:00", 2, 5.0, 220.0) for i in range(1, 29)]
    first = [reading(101, "2026-03-02 08:00:00", 1, 10.0, 220.0), reading(102, "2026-03-27 08:00:00", 1, 10.0, 220.0)]
    late = [reading(103, "2026-03-14 08:00:00", 1, 30.0, 220.0)]
    root = tempfile.mkdtemp(prefix="wl-daily-")
    table, store = os.path.join(root, "daily"), os.path.join(root, "store")
    stream_daily.refresh_days(spark, frame(spark, "readings", march + first), 0, store, table, 3)
    before = {d: sorted(os.listdir(os.path.join(table, d))) for d in os.listdir(table) if d.startswith("day=")}
    stream_daily.refresh_days(spark, frame(spark, "readings", late), 1, store, table, 3)
    changed = {d for d in os.listdir(table) if d.startswith("day=")
               and sorted(os.listdir(os.path.join(table, d))) != before.get(d)}
    assert changed == {"day=2026-03-02", "day=2026-03-14"}
    got = sorted((r.channel_id, str(r.day), r.kwh) for r in spark.read.parquet(table).collect())
    batch = energy.as_daily_table(energy.daily_energy_integral(frame(spark, "readings", march + first + late)))
    assert got == sorted((r.channel_id, str(r.day), r.kwh) for r in batch.collect())


def test_daily_energy_reads_a_batch_once(spark):
    rows = _all_rows()
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    batch = frame(spark, "readings", rows)
    root = tempfile.mkdtemp(prefix="wl-daily-")
    stream_daily.refresh_days(spark, batch.mapInArrow(counted, batch.schema), 0, os.path.join(root, "store"),
                              os.path.join(root, "daily"))
    assert read.value == len(rows)


def test_daily_energy_of_odd_batches(spark):
    # Made-up rows: a day without any channel, a reading without a time, one sent twice, and a channel silent for weeks.
    timeless = {**reading(5, "2026-03-02 10:00:00", 1, 5.0, 220.0), "ts": None}
    sent_twice = [reading(6, "2026-03-03 10:00:00", 1, 5.0, 220.0)] * 2
    batches = [[reading(1, "2026-02-01 10:00:00", 2, 5.0, 220.0), reading(2, "2026-02-01 11:00:00", 1, 7.0, 220.0),
                reading(3, "2026-02-03 11:00:00", 1, 7.0, 220.0)],
               [reading(4, "2026-03-02 10:00:00", None, 5.0, 220.0)],
               [timeless, *sent_twice, reading(7, "2026-03-04 10:00:00", 2, 5.0, 220.0)],
               [reading(8, "2026-02-20 10:00:00", 1, 9.0, 220.0)]]
    root = tempfile.mkdtemp(prefix="wl-daily-")
    table, store = os.path.join(root, "daily"), os.path.join(root, "store")
    for i, rows in enumerate(batches):
        stream_daily.refresh_days(spark, frame(spark, "readings", rows), i, store, table, 3)
        stored = frame(spark, "readings", [r for b in batches[:i + 1] for r in b if r["ts"] is not None])
        want = energy.as_daily_table(energy.daily_energy_integral(stored)).collect()
        assert sorted((r.channel_id, str(r.day), r.kwh) for r in spark.read.parquet(table).collect()) == sorted(
            (r.channel_id, str(r.day), r.kwh) for r in want)


def test_stream_ingest_quarantines_unknown_channels(spark):
    root = tempfile.mkdtemp(prefix="wl-ingest-")
    channels = frame(spark, "channels", [{"channel_id": 1}, {"channel_id": 2}])
    table, quarantine = os.path.join(root, "readings"), os.path.join(root, "quarantine")
    _run(_batches(), lambda landing: stream_ingest.stream_ingest_readings(
        spark, landing, channels, table, quarantine, os.path.join(root, "ckpt"), max_files=1))
    stored = {r.reading_id: r.power_w for r in spark.read.parquet(table).collect()}
    rejected = sorted(r.reading_id for r in spark.read.parquet(quarantine).collect())
    assert sorted(stored) == [1, 2, 3, 4, 5, 8, 9, 10]
    assert stored[1] == 6600.0 and stored[3] == 4000.0
    assert rejected == [6, 7]


def test_channel_added_between_restarts_loses_no_reading(spark):
    root = tempfile.mkdtemp(prefix="wl-ingest-")
    table, quarantine = os.path.join(root, "readings"), os.path.join(root, "quarantine")
    # The second run knows channel 2, whose first reading came before.
    known = iter([[{"channel_id": 1}], [{"channel_id": 1}, {"channel_id": 2}]])
    _run(_batches(), lambda landing: stream_ingest.stream_ingest_readings(
        spark, landing, frame(spark, "channels", next(known)), table, quarantine,
        os.path.join(root, "ckpt")))
    stored = sorted(r.reading_id for r in spark.read.parquet(table).collect())
    rejected = sorted(r.reading_id for r in spark.read.parquet(quarantine).collect())
    assert stored == [1, 2, 4, 5, 8, 9, 10] and rejected == [3, 6, 7]
