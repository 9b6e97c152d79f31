"""Late readings against a plain walk in order of arrival.  All readings are made up for the tests."""

import datetime as dt
import random

from tables import frame, reading, topology, ts
from wattline.operators.lateness import stream_delay_losses


def test_losses_match_a_walk_in_order_of_arrival(spark):
    rnd = random.Random(5)
    devices = {1: 1, 2: 1, 3: 2, 4: None}
    rows = []
    for i in range(400):
        at = ts("2026-01-05 08:00") + dt.timedelta(seconds=rnd.randrange(4000))
        delay = dt.timedelta(seconds=rnd.choice([0, 0, 5, 600, 3600, 90_000, -700, -600]), microseconds=rnd.choice([0, 1]))
        rows.append(reading(i, at.isoformat(), rnd.choice([1, 2, 3, 4, 9, None]))
                    | {"created_at": rnd.choice([at + delay, at + delay, at + delay, None])})
    expected, latest = {}, None
    for r in sorted(rows, key=lambda r: (r["created_at"] or r["ts"], r["reading_id"])):
        late = max(0.0, (latest - r["ts"]).total_seconds()) if latest else 0.0
        latest = max(latest or r["ts"], r["ts"])
        found = expected.setdefault(devices.get(r["channel_id"]), [0, 0, 0, 0, 0, 0.0])
        ahead = r["created_at"] is not None and r["ts"] - r["created_at"] > dt.timedelta(minutes=10)
        for k, more in enumerate([True, ahead, late > 600, late > 3600, late > 86_400]):
            found[k] += more
        found[5] = max(found[5], late)
    channels = topology(spark, channels=[{"channel_id": c, "device_id": d} for c, d in devices.items()])["channels"]
    result = stream_delay_losses(frame(spark, "readings", rows).repartition(5), channels)
    assert {r.device_id: list(r)[1:] for r in result.collect()} == expected
    assert stream_delay_losses(frame(spark, "readings", []), channels).isEmpty()
