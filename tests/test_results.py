"""Forecasts, unusual days and faults in stored results, on tables made up for the tests and on the shared ones."""

import datetime as dt
from statistics import median

import pytest

from oracle import compare, duck
from tables import frame, topology
from wattline.operators import forecast, quality, rollups
from wattline.plans import history_sql, jobs, run
from wattline.sources.tables import load_tables

DAY = dt.date(2026, 3, 2)
MARCH = ("2026-03-01", "2026-03-31")


def daily(spark, kwh: dict):
    return spark.createDataFrame([(1, DAY + dt.timedelta(days=d), str(v)) for d, v in kwh.items()], "channel_id long, day date, k string"
                                 ).selectExpr("channel_id", "day", "CAST(k AS decimal(38,3)) AS kwh_dec")


@pytest.mark.parametrize("own, change", [(15.0, None), (15.001, 50.0), (5.0, None), (4.999, -50.0), (0.0, -100.0)])
def test_days_are_judged_by_four_earlier_weeks(spark, own, change):
    t = topology(spark)
    places = [t[n] for n in ("channels", "devices", "panels")]
    weeks = {-28: 9.0, -21: 500.0, -14: 0.0, -7: 11.0, 0: own}        # the middle two are 9 and 11
    found = rollups.unusual_energy_days(daily(spark, weeks), *places).collect()
    assert [tuple(r) for r in found] == ([] if change is None else [(1, DAY, own, 10.0, change)])
    del weeks[-14]
    assert rollups.unusual_energy_days(daily(spark, weeks), *places).isEmpty()


def test_nothing_usual_has_no_change_in_percent(spark):
    t = topology(spark)
    found = rollups.unusual_energy_days(daily(spark, {-28: 0, -21: 0, -14: 0, -7: 0, 0: 1}), *[
        t[n] for n in ("channels", "devices", "panels")]).collect()
    assert [(r.kwh, r.usual_kwh, r.change_pct) for r in found] == [(1.0, 0.0, None)]


def test_faults_in_all_stored_tables_are_found(spark):
    stored = {
        "daily_energy": frame(spark, "daily_energy", [
            {"channel_id": 1, "day": DAY, "kwh": 1.0}, {"channel_id": 1, "day": DAY, "kwh": 2.0}, {"channel_id": 7, "day": DAY, "kwh": None},
            {"channel_id": None, "day": DAY, "kwh": 1.0}, {"channel_id": None, "day": DAY, "kwh": 1.0}, {"channel_id": 1, "day": None, "kwh": 1.0}]),
        "allocations": frame(spark, "allocations", [
            {"invoice_id": 1, "area_id": 1, "kwh": 1.0, "share_pct": None, "amount": None}, {"invoice_id": 2, "area_id": 8, "kwh": 1.0, "share_pct": 1.0, "amount": 1.0},
            {"invoice_id": 1, "area_id": None, "kwh": 1.0, "share_pct": 1.0, "amount": 1.0}, {"invoice_id": 1, "area_id": None, "kwh": 1.0, "share_pct": 1.0, "amount": 1.0}]),
        "device_status": frame(spark, "device_status", [{"device_id": 1}, {"device_id": 1}, {"device_id": 9}]),
    }
    parents = topology(spark) | {"invoices": frame(spark, "invoices", [{"invoice_id": 1}])}
    found = sorted(map(tuple, quality.check_stored_results(stored, parents).collect()), key=str)
    assert found == sorted([
        ("daily_energy", "not_null", "kwh", 7, DAY, None), ("daily_energy", "not_null", "day", 1, None, None),
        ("daily_energy", "unique", None, 1, DAY, None), ("daily_energy", "foreign_key", "channel_id", 7, DAY, None),
        ("allocations", "not_null", "share_pct", 1, None, 1), ("allocations", "not_null", "amount", 1, None, 1),
        ("allocations", "foreign_key", "invoice_id", 2, None, 8), ("allocations", "foreign_key", "area_id", 2, None, 8),
        ("device_status", "unique", None, 1, None, None), ("device_status", "foreign_key", "device_id", 9, None, None)], key=str)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("query, sql", [(run.unusual_energy_days, history_sql.UNUSUAL_ENERGY_DAYS),
                                        (jobs.check_stored_results, history_sql.CHECK_STORED_RESULTS)])
def test_matches_sql(spark, request, tables, query, sql):
    base = request.getfixturevalue(tables)
    extra, missing = compare(query(spark, base), duck(base), sql)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


def test_forecasts_are_near_and_know_nothing_of_the_period(spark, sf001):
    t = load_tables(spark, sf001, ["readings", "channels", "devices", "panels"])
    places = [t[n] for n in ("channels", "devices", "panels")]
    found = forecast.forecast_site_energy(t["readings"], *places, *MARCH).collect()
    assert len(found) == 31 * len({r.site_id for r in found}) and all(r.predicted_kwh is not None for r in found)

    february = forecast.forecast_site_energy(t["readings"].where("ts < '2026-03-01'"), *places, *MARCH).collect()
    assert {tuple(r[:3]) for r in february} == {tuple(r[:3]) for r in found}
    assert all(r.actual_kwh is None for r in february)

    daily = rollups.site_day_energy(run.daily_energy_table(spark, sf001), *places).where("day < '2026-03-01'").collect()
    usual = {s: median(float(r.kwh_dec) for r in daily if r.site_id == s) for s in {r.site_id for r in daily}}
    known = [r for r in found if r.actual_kwh is not None]
    error = sum(abs(r.predicted_kwh - r.actual_kwh) for r in known)
    assert known and error <= 1.2 * sum(abs(usual[r.site_id] - r.actual_kwh) for r in known)
