"""Sources, sinks and stored jobs on small made-up tables."""

import datetime as dt
from decimal import Decimal
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tables import frame, reading
from wattline.plans import jobs
from wattline.sources.tables import append_rows, load_rows, read_table, write_clustered


def _folder(spark, **tables):
    base = tempfile.mkdtemp(prefix="wl-tables-")
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_read_table_fills_missing_columns_and_rejects_other_types(spark):
    root = tempfile.mkdtemp(prefix="wl-read-")
    ok = os.path.join(root, "ok")
    os.makedirs(ok)
    pq.write_table(pa.table({"reading_id": pa.array([1], pa.int64()),
                             "ts": pa.array([dt.datetime(2026, 3, 1)], pa.timestamp("us"))}),
                   os.path.join(ok, "a.parquet"))
    row = read_table(spark, ok, "readings").collect()[0]
    assert row.reading_id == 1 and row.current_a is None and row.valid is None
    bad = os.path.join(root, "bad")
    os.makedirs(bad)
    pq.write_table(pa.table({"reading_id": pa.array(["x"], pa.string())}),
                   os.path.join(bad, "a.parquet"))
    with pytest.raises(Exception):
        read_table(spark, bad, "readings").collect()


def test_load_rows_fills_defaults(spark):
    df = load_rows(spark, "alerts", [(1, dt.datetime(2026, 3, 1), None)],
                   ["alert_id", "ts", "message"], as_of=dt.datetime(2026, 4, 1))
    row = df.collect()[0]
    assert row.resolved is False and row.created_at == dt.datetime(2026, 4, 1)
    assert row.message is None and df.columns[0] == "alert_id"


def test_write_clustered_partitions_by_day_and_sorts(spark):
    rows = [reading(i, f"2026-03-0{1 + i % 2} {i % 24:02d}:00:00", 3 - i % 3, 1.0, 220.0)
            for i in range(1, 40)]
    out = os.path.join(tempfile.mkdtemp(prefix="wl-layout-"), "readings")
    write_clustered(frame(spark, "readings", rows), out)
    days = sorted(d for d in os.listdir(out) if d.startswith("day="))
    assert days == ["day=2026-03-01", "day=2026-03-02"]
    for day in ("day=2026-03-01", "day=2026-03-02"):
        for f in os.listdir(os.path.join(out, day)):
            if f.endswith(".parquet"):
                t = pq.read_table(os.path.join(out, day, f)).to_pydict()
                keys = list(zip(t["channel_id"], t["ts"]))
                assert keys == sorted(keys)
    assert spark.read.parquet(out).count() == len(rows)


def test_ingest_fills_omitted_columns_and_is_idempotent(spark):
    raw = tempfile.mkdtemp(prefix="wl-raw-")
    pq.write_table(pa.table({
        "reading_id": pa.array([1, 2, 3], pa.int64()),
        "ts": pa.array([dt.datetime(2026, 3, 1, 10)] * 3, pa.timestamp("us")),
        "channel_id": pa.array([1, 7, None], pa.int64()),
        "current_a": pa.array([10.0, 1.0, 1.0]), "voltage_v": pa.array([220.0] * 3),
        "power_w": pa.array([None, None, None], pa.float64())}), os.path.join(raw, "a.parquet"))
    channels = frame(spark, "channels", [{"channel_id": 1}])
    root = tempfile.mkdtemp(prefix="wl-ingest-")
    out, quarantine = os.path.join(root, "t"), os.path.join(root, "q")
    for _ in range(2):
        stored = jobs.ingest_readings(spark, raw, channels, out, quarantine,
                                      as_of=dt.datetime(2026, 4, 1)).collect()
    assert [(r.reading_id, r.power_w, r.valid, r.created_at) for r in stored] == [
        (1, 2200.0, True, dt.datetime(2026, 4, 1))]
    assert sorted(r.reading_id for r in spark.read.parquet(quarantine).collect()) == [2, 3]


def test_stored_jobs_keep_existing_rows_on_rerun(spark):
    base = _folder(
        spark,
        readings=[reading(1, "2026-03-01 10:00:00", 1, 10.0, 100.0),
                  reading(2, "2026-03-01 12:00:00", 1, 20.0, 100.0),
                  reading(3, "2026-03-02 12:00:00", 1, 20.0, 100.0)],
        channels=[{"channel_id": 1, "device_id": 1}],
        devices=[{"device_id": 1, "device": "D", "panel_id": 1}],
        panels=[{"panel_id": 1, "panel": "P", "site_id": 1, "area_id": 1}],
        invoices=[{"invoice_id": 1, "site_id": 1, "month": dt.date(2026, 3, 1),
                   "total_amount": Decimal("50.00")}])
    root = tempfile.mkdtemp(prefix="wl-jobs-")
    first = jobs.nightly_daily_energy(spark, base, os.path.join(root, "daily")).collect()
    again = jobs.nightly_daily_energy(spark, base, os.path.join(root, "daily")).collect()
    assert sorted(first) == sorted(again)
    # 1 kW for 2 h, then 2 kW for the 24 h until the next reading.
    assert sorted((r.day.day, r.kwh) for r in first) == [(1, 50.0), (2, 0.0)]

    old = os.path.join(root, "alloc_old")
    spark.createDataFrame([(1, 1, 1.0, 100.0, 99.0)],
                          "invoice_id bigint, area_id bigint, kwh double, share_pct double, "
                          "amount double").write.parquet(old)
    kept = jobs.register_invoice_allocations(spark, base, old, os.path.join(root, "alloc_new"))
    assert [tuple(r) for r in kept.collect()] == [(1, 1, 1.0, 100.0, 99.0)]

    s1 = jobs.refresh_device_status(spark, base, "2026-03-02 12:30:00", None,
                                    os.path.join(root, "s1"))
    s2 = jobs.refresh_device_status(spark, base, "2026-03-02 12:30:00",
                                    os.path.join(root, "s1"), os.path.join(root, "s2"))
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    assert [r.status for r in s2.collect()] == ["ATRASO"]


def test_reports_read_a_stored_daily_table(spark, sf001):
    from wattline.plans import run

    daily = os.path.join(tempfile.mkdtemp(prefix="wl-daily-"), "daily")
    jobs.nightly_daily_energy(spark, sf001, daily)
    for fn in (run.allocation_report, run.weekly_energy_by_site, run.cost_vs_invoice):
        stored = sorted(map(tuple, fn(spark, sf001, daily=daily).collect()))
        fresh = sorted(map(tuple, fn(spark, sf001).collect()))
        assert stored == fresh


@pytest.mark.parametrize("column", [
    ("reading_id", pa.array([1], pa.int32())), ("current_a", pa.array([0.1], pa.float32())),
    ("ts", pa.array([dt.date(2026, 3, 1)])), ("ts", pa.array([dt.datetime(2026, 3, 1)], pa.timestamp("us", "UTC")))])
def test_read_table_refuses_types_that_would_be_converted(spark, column):
    root = tempfile.mkdtemp(prefix="wl-types-")
    pq.write_table(pa.table(dict([column])), os.path.join(root, "a.parquet"))
    with pytest.raises(ValueError, match=column[0]):
        read_table(spark, root, "readings")


def test_ingest_refuses_files_that_differ_in_defaulted_columns(spark):
    raw = tempfile.mkdtemp(prefix="wl-raw-")
    first = {"reading_id": pa.array([1]), "ts": pa.array([dt.datetime(2026, 3, 1)], pa.timestamp("us")),
             "channel_id": pa.array([1]), "current_a": pa.array([10.0]), "voltage_v": pa.array([220.0])}
    pq.write_table(pa.table(first), os.path.join(raw, "a.parquet"))
    power = {**first, "reading_id": pa.array([2]), "power_w": pa.array([1234.56789])}
    pq.write_table(pa.table(power), os.path.join(raw, "b.parquet"))
    channels = frame(spark, "channels", [{"channel_id": 1}])
    out = tempfile.mkdtemp(prefix="wl-out-")
    rows = jobs.ingest_readings(spark, raw, channels, f"{out}/a", f"{out}/b", "2026-04-01 00:00").collect()
    assert sorted((r.reading_id, r.power_w, r.valid) for r in rows) == [(1, 2200.0, True), (2, 1234.56789, True)]
    pq.write_table(pa.table({**power, "valid": pa.array([False])}), os.path.join(raw, "c.parquet"))
    with pytest.raises(ValueError, match="valid"):
        jobs.ingest_readings(spark, raw, channels, f"{out}/c", f"{out}/d", "2026-04-01 00:00")


def test_allocations_of_panels_without_area_are_stored_once(spark):
    base = _folder(
        spark, sites=[{"site_id": 1, "site": "Depot"}], areas=[], panels=[{"panel_id": 1, "panel": "P", "site_id": 1}],
        devices=[{"device_id": 1, "device": "D", "panel_id": 1}], channels=[{"channel_id": 1, "device_id": 1}],
        readings=[reading(i, f"2026-03-01 0{i}:00:00", 1, 10.0, 100.0) for i in (1, 2)],
        invoices=[{"invoice_id": 1, "site_id": 1, "month": dt.date(2026, 3, 1), "total_amount": Decimal("10.00")}],
        tariffs=[])
    out = tempfile.mkdtemp(prefix="wl-alloc-")
    first = jobs.register_invoice_allocations(spark, base, None, f"{out}/a")
    again = jobs.register_invoice_allocations(spark, base, f"{out}/a", f"{out}/b")
    assert first.count() == 1 and again.count() == 1
    jobs.monthly_billing_close(spark, base, f"{out}/close", existing_allocations=f"{out}/b")
    assert spark.read.parquet(f"{out}/close/allocations").count() == 1


def test_handled_alerts_are_resolved_and_unknown_ids_reported(spark):
    base = _folder(spark, alerts=[{"alert_id": 1, "resolved": False}, {"alert_id": 2, "resolved": None},
                                  {"alert_id": 3, "resolved": None}, {"alert_id": 4, "resolved": True}])
    spark.createDataFrame([(2,), (1,), (2,), (None,), (9,), (9,)], "alert_id long").write.parquet(
        os.path.join(base, "handled_alerts.parquet"))
    unmatched = os.path.join(base, "unmatched")
    got = jobs.resolve_handled_alerts(spark, base, os.path.join(base, "out"), unmatched)
    assert {r.alert_id: r.resolved for r in got.collect()} == {1: True, 2: True, 3: None, 4: True}
    assert [r.alert_id for r in spark.read.parquet(unmatched).collect()] == [9]


def test_append_adds_rows_and_leaves_stored_files(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="wl-append-"), "readings")
    append_rows(frame(spark, "readings", [reading(1, "2026-03-01 10:00:00", 1, 1.5)]), path, "readings")
    before = set(os.listdir(path))
    # A repeated row is stored again: appending does not look at what is there.
    more = [reading(1, "2026-03-01 10:00:00", 1, 1.5), reading(2, "2026-03-01 11:00:00", None)]
    append_rows(frame(spark, "readings", more), path, "readings")
    assert before <= set(os.listdir(path))
    rows = read_table(spark, path, "readings").collect()
    assert sorted((r.reading_id, r.channel_id, r.current_a) for r in rows) == [(1, 1, 1.5), (1, 1, 1.5), (2, None, None)]


def test_mean_rollup_keeps_stored_days_and_adds_new_ones(spark):
    base = _folder(spark, readings=[reading(1, "2026-03-01 10:00:00", 1, power=1000.0),
                                    reading(2, "2026-03-01 11:00:00", 1, power=3000.0),
                                    reading(3, "2026-03-02 10:00:00", 1, power=500.0)])
    new = jobs.daily_energy_mean_rollup(spark, base, None, f"{base}/a")
    assert sorted((r.day.day, r.kwh) for r in new.collect()) == [(1, 48.0), (2, 12.0)]
    spark.sql("SELECT 1L AS channel_id, DATE'2026-03-01' AS day, 7D AS kwh").write.parquet(f"{base}/old")
    kept = jobs.daily_energy_mean_rollup(spark, base, f"{base}/old", f"{base}/b")
    assert sorted((r.day.day, r.kwh) for r in kept.collect()) == [(1, 7.0), (2, 12.0)]


def test_raised_alerts_are_appended_once_a_run(spark):
    base = _folder(spark, readings=[reading(1, "2026-03-01 12:00:00", 1, 50.0), reading(2, "2026-03-01 13:00:00", 1, 12.0),
                                    reading(3, "2026-03-01 23:00:00", 1, 11.0), reading(4, "2026-03-01 23:10:00", 1, 9.0)])
    want = [(1, "sobrecorrente", 40.0), (2, "queda_brusca", 50.0), (3, "consumo_fora_horario", 10.0)]
    for runs in (1, 2):
        got = jobs.raise_alerts_batch(spark, base, f"{base}/raised").collect()
        assert sorted((r.reading_id, r.alert_type, r.threshold) for r in got) == sorted(want * runs)


def test_billing_close_reports_billed_and_unbilled_months(spark):
    base = _folder(
        spark, sites=[{"site_id": 1, "site": "Depot"}], areas=[{"area_id": 1, "area": "Stores", "site_id": 1}],
        panels=[{"panel_id": 1, "panel": "P", "site_id": 1, "area_id": 1}],
        devices=[{"device_id": 1, "device": "D", "panel_id": 1}], channels=[{"channel_id": 1, "device_id": 1}],
        # 1 kW for 2 h in March, 3 kW for 1 h in April.
        readings=[reading(1, "2026-03-01 10:00:00", 1, power=1000.0), reading(2, "2026-03-01 12:00:00", 1, power=0.0),
                  reading(3, "2026-04-01 10:00:00", 1, power=3000.0), reading(4, "2026-04-01 11:00:00", 1, power=0.0)],
        invoices=[{"invoice_id": 7, "site_id": 1, "month": dt.date(2026, 3, 1), "total_amount": Decimal("50.00"),
                   "billed_kwh": 2.5}],
        tariffs=[{"tariff_id": 1, "site_id": 1, "price_per_kwh": Decimal("0.5"), "valid_from": dt.date(2026, 1, 1)}])
    rows = jobs.monthly_billing_close(spark, base, f"{base}/close").orderBy("month").collect()
    assert [(r.month.month, r.metered_kwh, r.invoice_id, r.total_amount, r.billed_kwh, r.allocated, r.estimated_cost, r.billed)
            for r in rows] == [(3, 2.0, 7, 50.0, 2.5, 50.0, 1.0, True), (4, 3.0, None, None, None, None, 1.5, False)]


def test_integrity_checks_cover_stored_results(spark):
    from wattline.operators import quality
    day = dt.date(2026, 3, 1)
    tables = {
        "channels": frame(spark, "channels", [{"channel_id": 1}]),
        "daily_energy": frame(spark, "daily_energy", [{"channel_id": 1, "day": day, "kwh": 1.0}, {"channel_id": 1, "kwh": 1.0},
                                                      {"channel_id": 9, "day": day, "kwh": 1.0},
                                                      {"channel_id": 9, "day": day, "kwh": 2.0}]),
        "devices": frame(spark, "devices", [{"device_id": 1, "device": "D"}]),
        "device_status": frame(spark, "device_status", [{"device_id": 1}, {"device_id": 2, "status": "ONLINE"}]),
    }
    assert sorted(map(tuple, quality.check_foreign_keys(tables).collect())) == [
        ("daily_energy", "channel_id", 9, 9), ("daily_energy", "channel_id", 9, 9), ("device_status", "device_id", 2, 2)]
    assert sorted(map(tuple, quality.check_not_null(tables).collect())) == [
        ("daily_energy", 1, "day"), ("device_status", 1, "status")]
    # One channel has a row for each of its days, so only the repeated day counts.
    assert [tuple(r) for r in quality.check_primary_keys(tables).collect()] == [("daily_energy", 9, 2)]
