"""Half-hour summaries of old readings.  All readings are made up for the tests."""

from tables import frame, reading, ts
from wattline.operators import energy
from wattline.operators.archive import half_hour_summaries
from wattline.plans import jobs
from wattline.sources.tables import table_path

ROWS = [
    reading(1, "2026-01-05 08:00", 1, 2.5, 220.0), reading(2, "2026-01-05 08:29:59.999999", 1, None, None, 100.0),
    reading(3, "2026-01-05 08:30", 1, 1.0), reading(4, "2026-01-05 08:30", 1, 4.0, power=40.0),
    reading(5, "2026-01-06 10:00", 1, power=7.0), reading(6, "2026-01-07 00:00", 1, power=9.0),
    reading(7, "2026-01-05 08:00", None, 1.0), reading(8, "2026-01-05 09:00", 2, None)]


def test_summaries_keep_counts_sums_peaks_and_energy(spark):
    found = {(r.channel_id, r.slot_start): tuple(r)[2:] for r in
             half_hour_summaries(frame(spark, "readings", ROWS), "2026-01-06").collect()}
    first = found.pop((1, ts("2026-01-05 08:00")))
    assert first[:7] == (2, 1, 2.5, 2.5, 2, 650.0, 550.0)
    assert abs(first[7] - (550 * 1799.999999 + 100 * 0.000001) / 3.6e6) < 1e-12
    # The last reading's power holds until the next day, which is not archived.
    assert found == {(1, ts("2026-01-05 08:30")): (2, 2, 5.0, 4.0, 1, 40.0, 40.0, 40 * 25.5 / 1000),
                     (2, ts("2026-01-05 09:00")): (1, 0, None, None, 0, None, None, 0.0)}


def test_a_later_cutoff_changes_no_slot_and_days_add_up(spark, sf001):
    readings = spark.read.parquet(table_path(sf001, "readings"))
    early, late = (half_hour_summaries(readings, day) for day in ("2026-01-20 10:10", "2026-02-10"))
    whole = early.where("slot_start < timestamp_ntz '2026-01-20 10:00'")
    assert whole.exceptAll(late).isEmpty()
    by_day = {(r.channel_id, r.day): r.kwh for r in
              late.groupBy("channel_id", late.slot_start.cast("date").alias("day")).agg({"kwh": "sum"})
              .toDF("channel_id", "day", "kwh").collect()}
    stored = {(r.channel_id, r.day): r.kwh for r in
              energy.as_daily_table(energy.daily_energy_integral(readings)).where("day < date '2026-02-10'").collect()}
    assert by_day.keys() == stored.keys()
    assert all(abs(by_day[k] - stored[k]) <= 0.00050001 for k in stored)


def test_other_readings_are_stored_unchanged(spark, tmp_path):
    base, out, kept = (str(tmp_path / name) for name in ("tables", "archive", "kept"))
    frame(spark, "readings", ROWS).write.parquet(table_path(base, "readings"))
    for _ in range(2):
        assert jobs.archive_readings(spark, base, "2026-01-06", out, kept).count() == 3
    rest = jobs.read_readings_table(spark, kept)
    assert sorted(map(str, rest.collect())) == sorted(
        map(str, frame(spark, "readings", [r for r in ROWS if r["reading_id"] in (5, 6, 7)]).collect()))
