"""Trusted readings, incidents and code checks on small tables made up for the tests."""

from collections import Counter

from tables import frame, reading, topology, ts
from wattline.operators import curation, quality
from wattline.plans import jobs
from wattline.sources.tables import table_path


def sent_again(row: dict, reading_id: int, **changes) -> dict:
    return row | {"reading_id": reading_id, "created_at": ts("2026-02-01 00:00")} | changes


def made_up_readings() -> list[dict]:
    first = reading(10, "2026-01-05 08:00", 1, 5.0, 220.0, None)
    no_channel = reading(20, "2026-01-05 09:00", None, None, None, None)
    return [
        first, sent_again(first, 11), sent_again(first, 9), sent_again(first, 12, power_w=7.0),
        sent_again(first, 13, valid=None), sent_again(first, 14, valid=False),
        no_channel, sent_again(no_channel, 21), no_channel, no_channel,      # whole rows repeat too
        reading(30, "2026-01-05 10:00", 1, 0.0), reading(31, "2026-01-05 10:01", 1, 1000.0),
        reading(32, "2026-01-05 10:02", 1, -1.0), reading(33, "2026-01-05 10:03", 1, 1000.01),
        reading(34, "2026-01-05 10:04", 1, float("nan")), reading(35, "2026-01-05 10:05", 99),
    ]


def test_readings_are_kept_or_set_aside_with_a_reason(spark, tmp_path):
    base, again = str(tmp_path / "tables"), str(tmp_path / "again")
    given = frame(spark, "readings", made_up_readings())
    given.write.parquet(table_path(base, "readings"))
    aside_path = str(tmp_path / "aside")
    kept = jobs.curate_readings(spark, base, table_path(again, "readings"), aside_path)
    aside = spark.read.parquet(aside_path)
    assert sorted(r.reading_id for r in kept.collect()) == [9, 12, 13, 20, 30, 31, 35]
    assert Counter((r.reading_id, r.reason) for r in aside.collect()) == Counter({
        (14, "invalid"): 1, (32, "current out of range"): 1, (33, "current out of range"): 1,
        (34, "current out of range"): 1, (10, "repeated"): 1, (11, "repeated"): 1,
        (20, "repeated"): 2, (21, "repeated"): 1})
    both = kept.unionByName(aside.drop("reason"))
    assert Counter(map(str, both.collect())) == Counter(map(str, given.collect()))

    second = str(tmp_path / "second")
    rerun = jobs.curate_readings(spark, again, str(tmp_path / "third"), second)
    assert Counter(map(str, rerun.collect())) == Counter(map(str, kept.collect()))
    assert spark.read.parquet(second).isEmpty()


def test_wrong_phases_and_statuses_are_found(spark):
    channels = topology(spark, channels=[
        {"channel_id": i, "phase": p} for i, p in enumerate(["A", "a", " B", None, "N", "C"])])["channels"]
    status = frame(spark, "device_status", [
        {"device_id": i, "status": s} for i, s in enumerate(["ONLINE", "online", None, "OFFLINE ", "ATRASO"])])
    found = quality.check_domain(channels, status).collect()
    assert sorted(map(tuple, found)) == [
        ("channels", 1, "phase", "a"), ("channels", 2, "phase", " B"), ("channels", 4, "phase", "N"),
        ("device_status", 1, "status", "online"), ("device_status", 3, "status", "OFFLINE ")]


def test_curation_of_an_empty_table(spark):
    none = frame(spark, "readings", [])
    trusted = curation.trusted_readings(none)
    assert trusted.isEmpty() and curation.set_aside_readings(none, trusted).isEmpty()
