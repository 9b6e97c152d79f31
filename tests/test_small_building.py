"""Reports on one small building whose expected figures follow from its layout.

Made up for the test: a workshop floor and a store floor, each with an area and a
panel.  Every channel draws the same current all day, so counts and energy can
be worked out by hand.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tables import frame, reading
from wattline.operators import  energy
from wattline.plans import reports

#: channel: (device, phase, amperes at 100 V)
LOADS = {1: (1, "A", 10.0), 2: (1, "B", 30.0), 3: (2, "A", 20.0)}
DAYS, PER_DAY = 2, 24


@pytest.fixture(scope="module")
def building(spark):
    start = dt.datetime(2026, 5, 4)
    rows = [reading(hour * 10 + c, (start + dt.timedelta(hours=hour)).isoformat(), c, amps, 100.0)
            for hour in range(DAYS * PER_DAY) for c, (_, _, amps) in LOADS.items()]
    made = {
        "sites": [{"site_id": i, "site": "Depot", "floor": i} for i in (1, 2)],
        "areas": [{"area_id": 1, "area": "Workshop", "site_id": 1}, {"area_id": 2, "area": "Store", "site_id": 2}],
        "panels": [{"panel_id": i, "panel": f"P{i}", "site_id": i, "area_id": i} for i in (1, 2)],
        "devices": [{"device_id": i, "device": f"meter {i}", "panel_id": i} for i in (1, 2)],
        "channels": [{"channel_id": c, "device_id": d, "phase": p, "channel": f"line {c}"}
                     for c, (d, p, _) in LOADS.items()],
        "readings": rows,
        "invoices": [{"invoice_id": 1, "site_id": 1, "month": dt.date(2026, 5, 1),
                      "total_amount": Decimal("96.00"), "billed_kwh": 192.0}],
    }
    tables = {name: frame(spark, name, rows) for name, rows in made.items()}
    return tables | {"daily": energy.daily_energy_mean(tables["readings"])}


def _of(tables, *names):
    return [tables[n] for n in names]


def test_daily_energy_by_area(building):
    rows = reports.daily_energy_by_area(building["daily"], *_of(building, "channels", "devices", "panels", "areas"))
    # 40 A at 100 V is 4 kW, so 96 kWh a day; 20 A is half of that.
    assert sorted((r.area, r.kwh) for r in rows.collect()) == [("Store", 48.0)] * DAYS + [("Workshop", 96.0)] * DAYS


def test_off_hours_readings_and_energy(building):
    found = reports.off_hours_energy(*_of(building, "readings", "channels", "devices", "panels", "areas"))
    # Eight night hours a day; each reading stands for half an hour.
    assert [(r.area, r.readings, r.avg_a, r.kwh) for r in found.collect()] == [
        ("Workshop", 2 * 8 * DAYS, 20.0, 32.0), ("Store", 8 * DAYS, 20.0, 16.0)]


def test_liveness_of_each_meter(building):
    tables = _of(building, "readings", "channels", "devices")
    assert reports.stale_devices(*tables, "2026-05-05 23:30:00").count() == 0
    assert reports.stale_devices(*tables, "2026-05-06 23:30:00").count() == 2
