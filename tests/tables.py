"""Small tables built by the tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from wattline.schemas import SCHEMAS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frame(spark, table: str, rows: list[dict]):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def topology(spark, panels=None, devices=None, channels=None, areas=None, sites=None):
    """One site, area, panel and device by default, with channel 1."""
    return {
        "sites": frame(spark, "sites", sites or [{"site_id": 1, "site": "Office"}]),
        "areas": frame(spark, "areas", areas or [{"area_id": 1, "area": "Admin", "site_id": 1}]),
        "panels": frame(spark, "panels", panels or [
            {"panel_id": 1, "panel": "QD-1", "site_id": 1, "area_id": 1}]),
        "devices": frame(spark, "devices", devices or [
            {"device_id": 1, "device": "ESP-1", "panel_id": 1}]),
        "channels": frame(spark, "channels", channels or [
            {"channel_id": 1, "device_id": 1, "phase": "A", "channel": "Main A"}]),
    }


def reading(rid, when, channel=1, current=None, voltage=None, power=None):
    return {"reading_id": rid, "ts": ts(when), "channel_id": channel, "current_a": current,
            "voltage_v": voltage, "power_w": power, "valid": True, "created_at": ts(when)}
