"""Energy and bills as they looked at earlier times, against runs repeated for each time."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import numpy as np
import pytest

from oracle import compare, duck
from tables import frame, reading
from wattline.operators import energy
from wattline.operators.arrivals import energy_changes, known_before
from wattline.plans import history_sql, jobs, run

START = dt.datetime(2026, 1, 30)


def late_readings(seed: int, n: int = 150, channels: int = 3) -> list[dict]:
    """Made-up readings: shared times, missing power and arrival, clocks ahead, up to six days late."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + dt.timedelta(minutes=30 * rng.randrange(5 * 48))
        row = reading(i + 1, at.isoformat(), rng.choice([None, *range(1, channels + 1)]), None, None,
                      rng.choice([None, 0.0, 123.4, 2500.0]))
        late = rng.choice([0, 0, 0, 0, rng.randrange(6 * 48), -4])
        row["created_at"] = rng.choice([None] + 9 * [at + dt.timedelta(minutes=30 * late)])
        rows.append(row)
    return rows


def plain_energy(rows: list[dict]) -> dict:
    """kWh per channel and day of these readings alone."""
    days: dict = {}
    by_channel: dict = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["reading_id"])):
        by_channel.setdefault(r["channel_id"], []).append(r)
    for channel, own in by_channel.items():
        for r, later in zip(own, [*own[1:], None], strict=True):
            held = (later["ts"] - r["ts"]).total_seconds() if later else 0
            days.setdefault((channel, r["ts"].date()), []).append(Decimal(str(r["power_w"] or 0)) * Decimal(held))
    return {k: float((sum(v) / 3_600_000).quantize(Decimal("0.001"), ROUND_HALF_UP)) for k, v in days.items()}


def nightly_replay(rows: list[dict]) -> dict:
    """One run per midnight over the readings that had arrived."""
    rows = [r for r in rows if r["channel_id"] is not None]
    stored: dict = {}
    for night in range(-1, 20):
        now = START + dt.timedelta(days=night)
        for key, kwh in plain_energy([r for r in rows if (r["created_at"] or r["ts"]) < now]).items():
            if key not in stored:
                stored[key] = (kwh, now, kwh, None, 0)
            elif stored[key][2] != kwh:
                first, created, _, _, revisions = stored[key]
                stored[key] = (first, created, kwh, now, revisions + 1)
    return stored


@pytest.mark.parametrize("seed", [1, 2])
def test_history_equals_a_nightly_replay(spark, seed):
    rows = late_readings(seed)
    found = energy.daily_energy_history(frame(spark, "readings", rows)).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == nightly_replay(rows)
    assert len(found) == len(nightly_replay(rows))


def test_slicing_never_changes_the_versions(spark):
    readings = frame(spark, "readings", late_readings(3))
    seen = energy.F.coalesce(energy.F.dayofyear("created_at"), energy.F.lit(0))

    def versions(slices):
        sums: dict = {}
        for r in energy_changes(readings, seen, slices).collect():
            if r.wus:
                sums[r.channel_id, r.day, r.seen] = r.wus
        return sums
    assert versions(1) == versions(4) == versions(48)


def test_known_before_equals_a_plain_search():
    rng = np.random.default_rng(5)
    for high in (1, 3, 50):
        seen, first = rng.integers(0, high, 200), rng.random(200) < 0.05
        first[0] = True
        for or_equal in (True, False):
            want, start = [], 0
            for i, own in enumerate(seen):
                start = i if first[i] else start
                smaller = [j for j in range(start, i) if seen[j] < own or (or_equal and seen[j] == own)]
                want.append(smaller[-1] if smaller else -1)
            assert known_before(seen, first, or_equal).tolist() == want


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (jobs.daily_energy_history, history_sql.DAILY_ENERGY_HISTORY),
    (run.allocation_revisions, history_sql.ALLOCATION_REVISIONS),
    (run.alert_incidents, history_sql.ALERT_INCIDENTS),
    (jobs.curate_readings, history_sql.CURATE_READINGS)])
def test_matches_sql(spark, request, tables, query, sql):
    base = request.getfixturevalue(tables)
    extra, missing = compare(query(spark, base), duck(base), sql)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


def test_no_readings_give_no_history(spark):
    empty = partial(frame, spark)
    assert energy.daily_energy_history(empty("readings", [])).count() == 0
