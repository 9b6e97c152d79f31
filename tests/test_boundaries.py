"""Hand-computed cases at the edges of each rule."""

import datetime as dt
from decimal import Decimal

import pytest

from tables import frame, reading, topology, ts
from wattline.operators import  energy, quality, rollups, topology as topo
from wattline.plans import reports

# One channel at 200 V with power omitted, around midnight.
NIGHT = [
    reading(1, "2026-03-02 21:30:00", current=40.0, voltage=200.0),
    reading(2, "2026-03-02 22:00:00", current=50.0, voltage=200.0),
    reading(3, "2026-03-02 23:00:00", current=15.0, voltage=200.0),
    reading(4, "2026-03-03 01:00:00", current=4.0, voltage=200.0),
    reading(5, "2026-03-03 05:00:00", current=10.0, voltage=200.0),
    reading(6, "2026-03-03 06:00:00", current=12.0, voltage=200.0),
]


@pytest.fixture(scope="module")
def night(spark):
    return frame(spark, "readings", NIGHT)


def test_power_is_filled_only_where_omitted(spark):
    r = frame(spark, "readings", [reading(1, "2026-03-01 00:00:00", current=10.0, voltage=220.0,
                                          power=1234.5),
                                  reading(2, "2026-03-01 00:30:00", current=10.0, voltage=220.0),
                                  reading(3, "2026-03-01 01:00:00", current=None, voltage=220.0)])
    got = {r.reading_id: r.power_w for r in energy.derive_power(r).collect()}
    assert got == {1: 1234.5, 2: 2200.0, 3: None}


def test_daily_energy_both_formulas(night):
    mean = {r.day.day: r.kwh for r in energy.as_daily_table(energy.daily_energy_mean(night))
            .collect()}
    integral = {r.day.day: r.kwh for r in energy.as_daily_table(
        energy.daily_energy_integral(night)).collect()}
    assert mean == {2: 168.0, 3: 41.6}
    assert integral == {2: 20.0, 3: 5.2}


def test_off_hours_energy(spark, night):
    t = topology(spark)
    row = reports.off_hours_energy(night, t["channels"], t["devices"], t["panels"],
                                   t["areas"]).collect()[0]
    assert (row.area, row.readings, row.avg_a, row.kwh) == ("Admin", 4, 19.75, 7.9)


def test_period_ending_at_midnight_drops_that_day(spark, night):
    # A period ending at midnight starting 3 March drops the rows of that day.
    t = topology(spark)
    rows = reports.peak_power_by_channel(night, t["channels"], t["devices"], t["panels"],
                                         t["areas"], ("2026-03-02", "2026-03-03")).collect()
    assert rows[0].readings == 3


@pytest.mark.parametrize("silence,expected,minutes", [
    (dt.timedelta(minutes=10), "ONLINE", 10),
    (dt.timedelta(minutes=10, seconds=1), "ATRASO", 10),
    (dt.timedelta(minutes=10, seconds=30), "ATRASO", 11),
    (dt.timedelta(minutes=60), "ATRASO", 60),
    (dt.timedelta(minutes=60, seconds=1), "OFFLINE", 60),
])
def test_liveness_boundaries(spark, silence, expected, minutes):
    as_of = ts("2026-04-01 00:00:00")
    last = as_of - silence
    r = frame(spark, "readings", [reading(1, last.isoformat(), current=1.0, voltage=220.0)])
    t = topology(spark)
    row = reports.device_liveness(r, t["channels"], t["devices"], t["panels"], t["areas"],
                                  as_of).collect()[0]
    assert (row.status, row.silent_minutes) == (expected, minutes)


def test_panel_cycle_has_no_root(spark):
    panels = frame(spark, "panels", [
        {"panel_id": 1, "panel": "A", "parent_panel_id": 2},
        {"panel_id": 2, "panel": "B", "parent_panel_id": 1},
        {"panel_id": 3, "panel": "C", "parent_panel_id": 1},
        {"panel_id": 4, "panel": "D"},
        {"panel_id": 5, "panel": "E", "parent_panel_id": 4},
        {"panel_id": 6, "panel": "F", "parent_panel_id": 99},
        {"panel_id": 7, "panel": "G", "parent_panel_id": 5}])
    got = {r.panel_id: (r.root_panel_id, r.depth, r.path)
           for r in topo.panel_hierarchy(panels).collect()}
    assert got == {1: (None, None, None), 2: (None, None, None), 3: (None, None, None),
                   4: (4, 0, "4"), 5: (4, 1, "4/5"), 6: (6, 0, "6"), 7: (4, 2, "4/5/7")}


def test_delete_panels_refuses_used_ones(spark):
    panels = frame(spark, "panels", [{"panel_id": 1, "panel": "A"},
                                     {"panel_id": 2, "panel": "B", "parent_panel_id": 1},
                                     {"panel_id": 3, "panel": "C", "parent_panel_id": 2}])
    devices = frame(spark, "devices", [{"device_id": 1, "device": "X", "panel_id": 1}])
    goals = frame(spark, "goals", [])
    req = spark.createDataFrame([(1,), (2,)], "panel_id bigint")
    result, blocked = topo.delete_panels(panels, devices, goals, req)
    assert sorted((r.panel_id, r.parent_panel_id) for r in result.collect()) == [(1, None),
                                                                                  (3, None)]
    assert [r.panel_id for r in blocked.collect()] == [1]


def test_explicit_null_is_not_replaced_by_default(spark):
    from wattline.operators.keyed import apply_defaults

    df = spark.createDataFrame([(1, None)], "device_id bigint, active boolean")
    row = apply_defaults(df, "devices").collect()[0]
    assert row.active is None
    row = apply_defaults(df.drop("active"), "devices").collect()[0]
    assert row.active is True


def test_null_resolved_is_not_open(spark):
    a = frame(spark, "alerts", [
        {"alert_id": 1, "ts": ts("2026-03-01 00:00:00"), "severity": "aviso", "resolved": False},
        {"alert_id": 2, "ts": ts("2026-03-02 00:00:00"), "severity": "critico", "resolved": None},
        {"alert_id": 3, "ts": ts("2026-03-03 00:00:00"), "severity": "Critico", "resolved": False},
        {"alert_id": 4, "ts": ts("2026-03-04 00:00:00"), "severity": "critico", "resolved": False}])
    got = [r.ts.day for r in reports.open_alerts(a).collect()]
    assert got == [4, 1, 3]


def test_integrity_checks_on_odd_values(spark):
    channels = frame(spark, "channels", [
        {"channel_id": 1, "phase": "A"}, {"channel_id": 2, "phase": "a"},
        {"channel_id": 3, "phase": " B"}, {"channel_id": 4, "phase": "N"},
        {"channel_id": 5, "phase": None}])
    found = quality.check_domain(channels, frame(spark, "device_status", []))
    assert sorted(r.row_id for r in found.collect()) == [2, 3, 4]
    invoices = frame(spark, "invoices", [
        {"invoice_id": 1, "site_id": 1, "month": dt.date(2026, 3, 1)},
        {"invoice_id": 2, "site_id": 1, "month": dt.date(2026, 3, 1)},
        {"invoice_id": 3, "site_id": None, "month": dt.date(2026, 3, 1)},
        {"invoice_id": 4, "site_id": None, "month": dt.date(2026, 3, 1)}])
    tariffs = frame(spark, "tariffs", [])
    dup = quality.check_unique({"invoices": invoices, "tariffs": tariffs}).collect()
    assert [(r.table_name, r.site_id, r.rows) for r in dup] == [("invoices", 1, 2)]
    sites = frame(spark, "sites", [{"site_id": None, "site": "X"}, {"site_id": 2, "site": None}])
    missing = {(r.row_id, r.column_name) for r in
               quality.check_not_null({"sites": sites}).collect()}
    assert missing == {(None, "site_id"), (2, "site")}
    panels = frame(spark, "panels", [{"panel_id": 1, "panel": "P", "parent_panel_id": 9},
                                     {"panel_id": 2, "panel": "Q", "parent_panel_id": None}])
    orphans = [(r.table_name, r.column_name, r.row_id, r.missing_id)
               for r in quality.check_foreign_keys({"panels": panels}).collect()]
    assert orphans == [("panels", "parent_panel_id", 1, 9)]


def test_panel_net_energy_subtracts_direct_children_only(spark):
    # Panel 1 feeds 2 and 3, panel 2 feeds 4; panel 5 names itself as parent.
    panels = [{"panel_id": 1, "panel": "P1", "site_id": 1, "area_id": 1},
              {"panel_id": 2, "panel": "P2", "site_id": 1, "area_id": 1, "parent_panel_id": 1},
              {"panel_id": 3, "panel": "P3", "site_id": 1, "area_id": 1, "parent_panel_id": 1},
              {"panel_id": 4, "panel": "P4", "site_id": 1, "area_id": 1, "parent_panel_id": 2},
              {"panel_id": 5, "panel": "P5", "site_id": 1, "area_id": 1, "parent_panel_id": 5}]
    devices = [{"device_id": d, "device": f"D{d}", "panel_id": d} for d in range(1, 6)]
    channels = [{"channel_id": d, "device_id": d, "phase": "A", "channel": f"C{d}"}
                for d in range(1, 6)]
    t = topology(spark, panels=panels, devices=devices, channels=channels)
    daily = spark.createDataFrame(
        [(1, dt.date(2026, 3, 1), Decimal("100.000")), (2, dt.date(2026, 3, 1), Decimal("30.500")),
         (3, dt.date(2026, 3, 1), Decimal("9.250")), (4, dt.date(2026, 3, 1), Decimal("20.000")),
         (5, dt.date(2026, 3, 1), Decimal("7.000")), (1, dt.date(2026, 3, 2), Decimal("50.000")),
         (3, dt.date(2026, 3, 2), Decimal("1.000"))],
        "channel_id bigint, day date, kwh_dec decimal(38,3)")
    got = sorted((r.panel_id, r.day.day, r.own_kwh, r.children_kwh, r.net_kwh)
                 for r in rollups.panel_net_energy(daily, t["channels"], t["devices"],
                                                   t["panels"]).collect())
    assert got == [(1, 1, 100.0, 39.75, 60.25), (1, 2, 50.0, 1.0, 49.0),
                   (2, 1, 30.5, 20.0, 10.5), (3, 1, 9.25, 0.0, 9.25), (3, 2, 1.0, 0.0, 1.0),
                   (4, 1, 20.0, 0.0, 20.0), (5, 1, 7.0, 0.0, 7.0)]


def test_site_peak_demand(spark):
    # Site 1 has channels 1 and 2; channel 3 belongs to site 2.
    panels = [{"panel_id": 1, "panel": "P1", "site_id": 1, "area_id": 1},
              {"panel_id": 2, "panel": "P2", "site_id": 2, "area_id": 1}]
    devices = [{"device_id": 1, "device": "D1", "panel_id": 1},
               {"device_id": 2, "device": "D2", "panel_id": 2}]
    channels = [{"channel_id": 1, "device_id": 1, "phase": "A", "channel": "A"},
                {"channel_id": 2, "device_id": 1, "phase": "B", "channel": "B"},
                {"channel_id": 3, "device_id": 2, "phase": "A", "channel": "A"}]
    t = topology(spark, panels=panels, devices=devices, channels=channels)
    r = frame(spark, "readings", [
        # 10:00-10:15: channel 1 averages 1500 W, channel 2 adds 500 W -> 2 kW.
        reading(1, "2026-03-01 10:01:00", channel=1, power=1000.0),
        reading(2, "2026-03-01 10:14:59", channel=1, power=2000.0),
        reading(3, "2026-03-01 10:05:00", channel=2, power=500.0),
        # 10:15-10:30: the same 2 kW again; the earlier interval is the peak.
        reading(4, "2026-03-01 10:15:00", channel=1, power=2000.0),
        # NULL power is skipped; a NULL-only interval gives no demand.
        reading(5, "2026-03-01 11:00:00", channel=1),
        reading(6, "2026-03-02 08:00:00", channel=2),
        reading(7, "2026-03-01 23:59:00", channel=3, current=10.0, voltage=127.0),
    ])
    got = sorted((x.site_id, x.day.day, x.peak_kw, x.peak_start) for x in energy.site_peak_demand(
        r, t["channels"], t["devices"], t["panels"]).collect())
    assert got == [(1, 1, 2.0, ts("2026-03-01 10:00:00")), (2, 1, 1.27, ts("2026-03-01 23:45:00"))]
    hourly = sorted((x.site_id, x.peak_kw, x.peak_start) for x in energy.site_peak_demand(
        r, t["channels"], t["devices"], t["panels"], interval_minutes=60).collect())
    # Over the hour channel 1 averages (1000 + 2000 + 2000) / 3 W.
    assert hourly == [(1, 2.167, ts("2026-03-01 10:00:00")), (2, 1.27, ts("2026-03-01 23:00:00"))]
    with pytest.raises(ValueError):
        energy.site_peak_demand(r, t["channels"], t["devices"], t["panels"], interval_minutes=7)


def test_phase_unbalance(spark):
    # Device 1 has phases A, B, C (two channels on A); device 2 lacks phase C.
    channels = [{"channel_id": 1, "device_id": 1, "phase": "A", "channel": "A1"},
                {"channel_id": 2, "device_id": 1, "phase": "A", "channel": "A2"},
                {"channel_id": 3, "device_id": 1, "phase": "B", "channel": "B"},
                {"channel_id": 4, "device_id": 1, "phase": "C", "channel": "C"},
                {"channel_id": 5, "device_id": 2, "phase": "A", "channel": "A"},
                {"channel_id": 6, "device_id": 2, "phase": "B", "channel": "B"},
                {"channel_id": 7, "device_id": 1, "phase": None, "channel": "N"}]
    t = topology(spark, channels=channels)
    r = frame(spark, "readings", [
        reading(1, "2026-03-01 10:00:00", channel=1, current=10.0),
        reading(2, "2026-03-01 11:00:00", channel=2, current=14.0),   # A: mean 12
        reading(3, "2026-03-01 10:00:00", channel=3, current=9.0),
        reading(4, "2026-03-01 10:00:00", channel=4, current=9.0),    # mean of all: 10
        reading(5, "2026-03-01 10:00:00", channel=7, current=100.0),  # no phase: ignored
        reading(6, "2026-03-01 12:00:00", channel=4, current=None),   # NULL current: ignored
        reading(7, "2026-03-02 10:00:00", channel=1, current=0.0),
        reading(8, "2026-03-02 10:00:00", channel=3, current=0.0),
        reading(9, "2026-03-02 10:00:00", channel=4, current=0.0),    # all zero: NULL
        reading(10, "2026-03-01 10:00:00", channel=5, current=5.0),
        reading(11, "2026-03-01 10:00:00", channel=6, current=7.0),
    ])
    got = [(x.device_id, x.day.day, x.a_amps, x.b_amps, x.c_amps, x.unbalance_pct)
           for x in reports.phase_unbalance(r, t["channels"]).collect()]
    assert got == [(1, 1, 12.0, 9.0, 9.0, 20.0), (1, 2, 0.0, 0.0, 0.0, None)]


def test_power_factor_by_channel(spark):
    r = frame(spark, "readings", [
        # A power factor of exactly 0.92 is not low.
        reading(1, "2026-03-01 10:00:00", current=10.0, voltage=100.0, power=920.0),
        reading(2, "2026-03-01 10:30:00", current=10.0, voltage=100.0, power=919.9),  # just below
        reading(3, "2026-03-01 11:00:00", current=10.0, voltage=100.0),  # power omitted: skipped
        reading(4, "2026-03-01 11:30:00", current=5.0, voltage=200.0, power=1000.0),
        reading(5, "2026-03-02 10:00:00", current=0.0, voltage=220.0, power=0.0),  # no load
    ])
    got = sorted((x.channel_id, x.day.day, x.pf, x.readings, x.low_pf_readings)
                 for x in reports.power_factor_by_channel(r).collect())
    # Day 1: (920 + 919.9 + 1000) / 3000 = 0.94663...
    assert got == [(1, 1, 0.947, 3, 1), (1, 2, None, 1, 0)]


def test_alert_codes_must_match_exactly(spark):
    base = {"channel_id": 1, "ts": ts("2026-03-01 10:00:00"), "resolved": False}
    rows = [dict(base, alert_id=1, alert_type="sobrecorrente", severity="critico"),
            dict(base, alert_id=2, alert_type="SOBRECORRENTE", severity="critico"),
            dict(base, alert_id=3, alert_type=" queda_brusca", severity="aviso"),
            dict(base, alert_id=4, alert_type="queda_brusca", severity="Critico"),
            dict(base, alert_id=5, alert_type=None, severity=None),
            dict(base, alert_id=6, alert_type="consumo_fora_horario", severity="info")]
    bad = quality.check_alert_codes(frame(spark, "alerts", rows))
    got = sorted(r.alert_id for r in bad.collect())
    assert got == [2, 3, 4]


def test_duplicate_readings(spark):
    r = frame(spark, "readings", [
        reading(1, "2026-03-01 10:00:00", current=5.0, voltage=220.0),
        reading(7, "2026-03-01 10:00:00", current=5.0, voltage=220.0),   # same values
        reading(2, "2026-03-01 10:30:00", current=5.0, voltage=220.0),
        reading(3, "2026-03-01 10:30:00", current=5.0, voltage=220.0, power=1000.0),
        reading(4, "2026-03-01 10:30:00", current=5.0, voltage=220.0),   # NULL vs a value
        reading(5, "2026-03-01 11:00:00", current=5.0, voltage=220.0),   # alone
        reading(6, "2026-03-01 11:00:00", channel=2, current=6.0, voltage=220.0),
        reading(8, "2026-03-01 11:00:00", channel=None, current=1.0),
        reading(9, "2026-03-01 11:00:00", channel=None, current=2.0),
    ])
    got = sorted((x.channel_id, x.ts, x.readings, x.first_reading_id, x.last_reading_id,
                  x.conflicting) for x in quality.duplicate_readings(r).collect())
    assert got == [(1, ts("2026-03-01 10:00:00"), 2, 1, 7, False),
                   (1, ts("2026-03-01 10:30:00"), 3, 2, 4, True)]
