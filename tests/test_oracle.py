"""Each query against its DuckDB statement on the shared tables."""

import pytest

from oracle import compare, duck
from wattline.plans import expected_sql as R
from wattline.plans import run

AS_OF = R.AS_OF_DEFAULT

CASES = {
    "derive_power": (run.derive_power, R.DERIVE_POWER),
    "daily_energy_mean": (run.daily_energy_mean, R.DAILY_ENERGY_MEAN),
    "daily_energy_integral": (run.daily_energy_integral, R.DAILY_ENERGY_INTEGRAL),
    "allocate_invoices": (run.allocate_invoices, R.ALLOCATE_INVOICES),
    "allocation_report": (run.allocation_report, R.ALLOCATION_REPORT),
    "estimate_cost": (run.estimate_cost, R.ESTIMATE_COST),
    "cost_vs_invoice": (run.cost_vs_invoice, R.COST_VS_INVOICE),
    "tariff_coverage_gaps": (run.tariff_coverage_gaps, R.TARIFF_COVERAGE_GAPS),
    "invoice_reconciliation": (run.invoice_reconciliation, R.INVOICE_RECONCILIATION),
    "goal_progress": (lambda s, b: run.goal_progress(s, b, AS_OF),
                      R.with_as_of(R.GOAL_PROGRESS)),
    "detect_overcurrent": (run.detect_overcurrent, R.DETECT_OVERCURRENT),
    "detect_off_hours": (run.detect_off_hours, R.DETECT_OFF_HOURS),
    "detect_sudden_drop": (run.detect_sudden_drop, R.DETECT_SUDDEN_DROP),
    "generate_alerts": (run.generate_alerts, R.GENERATE_ALERTS),
    "device_status_snapshot": (lambda s, b: run.device_status_snapshot(s, b, AS_OF),
                               R.with_as_of(R.DEVICE_STATUS_SNAPSHOT)),
    "daily_energy_by_area": (run.daily_energy_by_area, R.DAILY_ENERGY_BY_AREA),
    "weekly_energy_by_site": (run.weekly_energy_by_site, R.WEEKLY_ENERGY_BY_SITE),
    "peak_power_by_channel": (run.peak_power_by_channel, R.PEAK_POWER_BY_CHANNEL),
    "current_by_area_phase": (run.current_by_area_phase, R.CURRENT_BY_AREA_PHASE),
    "off_hours_energy": (run.off_hours_energy, R.OFF_HOURS_ENERGY),
    "load_heatmap": (run.load_heatmap, R.LOAD_HEATMAP),
    "peak_current_by_channel": (run.peak_current_by_channel, R.PEAK_CURRENT_BY_CHANNEL),
    "avg_current_by_panel": (run.avg_current_by_panel, R.AVG_CURRENT_BY_PANEL),
    "open_alerts": (run.open_alerts, R.OPEN_ALERTS),
    "open_alerts_by_area": (run.open_alerts_by_area, R.OPEN_ALERTS_BY_AREA),
    "alert_summary": (run.alert_summary, R.ALERT_SUMMARY),
    "device_liveness": (lambda s, b: run.device_liveness(s, b, AS_OF),
                        R.with_as_of(R.DEVICE_LIVENESS)),
    "stale_devices": (lambda s, b: run.stale_devices(s, b, AS_OF), R.with_as_of(R.STALE_DEVICES)),
    "check_not_null": (run.check_not_null, R.CHECK_NOT_NULL),
    "check_domain": (lambda s, b: run.check_domain(s, b, AS_OF), R.with_as_of(R.CHECK_DOMAIN)),
    "check_alert_codes": (run.check_alert_codes, R.CHECK_ALERT_CODES),
    "duplicate_readings": (run.duplicate_readings, R.DUPLICATE_READINGS),
    "check_unique": (run.check_unique, R.CHECK_UNIQUE),
    "check_foreign_keys": (run.check_foreign_keys, R.CHECK_FOREIGN_KEYS),
    "check_primary_keys": (run.check_primary_keys, R.CHECK_PRIMARY_KEYS),
    "time_grid": (lambda s, b: run.time_grid_of_channels(s, b, "2026-01-01 00:00",
                                                         "2026-03-31 23:30"), R.TIME_GRID),
    "reading_coverage_by_day": (lambda s, b: run.reading_coverage_by_day(
        s, b, "2026-01-01", "2026-03-31"), R.READING_COVERAGE_BY_DAY),
    "panel_hierarchy": (run.panel_hierarchy, R.PANEL_HIERARCHY),
    "panel_net_energy": (run.panel_net_energy, R.PANEL_NET_ENERGY),
    "area_cost_by_month": (run.area_cost_by_month, R.AREA_COST_BY_MONTH),
    "device_outages": (lambda s, b: run.device_outages(s, b, AS_OF),
                       R.with_as_of(R.DEVICE_OUTAGES)),
    "site_peak_demand": (run.site_peak_demand, R.SITE_PEAK_DEMAND),
    "phase_unbalance": (run.phase_unbalance, R.PHASE_UNBALANCE),
    "power_factor_by_channel": (run.power_factor_by_channel, R.POWER_FACTOR_BY_CHANNEL),
}


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, con_sf001, name):
    fn, sql = CASES[name]
    extra, missing = compare(fn(spark, sf001), con_sf001, sql)
    assert not extra and not missing, (name, list(extra)[:3], list(missing)[:3])


@pytest.mark.parametrize("name", ["daily_energy_integral", "allocate_invoices",
                                  "detect_sudden_drop", "peak_power_by_channel",
                                  "device_liveness", "check_foreign_keys", "check_primary_keys",
                                  "panel_hierarchy", "panel_net_energy", "device_outages",
                                  "site_peak_demand", "phase_unbalance",
                                  "power_factor_by_channel", "check_alert_codes",
                                  "duplicate_readings", "area_cost_by_month"])
def test_matches_sql_on_dirty_tables(spark, odd, con_odd, name):
    fn, sql = CASES[name]
    extra, missing = compare(fn(spark, odd), con_odd, sql)
    assert not extra and not missing, (name, list(extra)[:3], list(missing)[:3])


@pytest.mark.parametrize("name", ["daily_energy_integral", "device_liveness", "load_heatmap",
                                  "off_hours_energy", "time_grid"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, con_sf001, name):
    # The tables span the 2026-03-08 daylight-saving change of this zone.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        fn, sql = CASES[name]
        extra, missing = compare(fn(spark, sf001), con_sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert not extra and not missing, (name, list(extra)[:3], list(missing)[:3])
