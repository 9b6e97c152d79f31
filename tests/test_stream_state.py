"""One state row serves many meters, and keeps them apart."""

import os
import tempfile

import pandas as pd
from wattline.streaming.outages import outage_state_function

MINUTE = 60_000_000


class State:
    """Stands in for the state row of one group."""

    exists, get, timeout, watermark_ms = False, None, None, 0

    def update(self, row):
        self.exists, self.get = True, row

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def setTimeoutTimestamp(self, ms):
        self.timeout = ms


def _run(step):
    """Made-up readings of meters 1 and 2, the second batch with a late one."""
    def rows(*readings):
        return pd.DataFrame(readings, columns=["meter", "ts_us", "reading_id", "value"])
    state, out = State(), []
    first = rows((1, 60 * MINUTE, 1, 50.0), (2, 61 * MINUTE, 2, 5.0), (1, 90 * MINUTE, 3, 10.0))
    second = rows((1, 80 * MINUTE, 4, 20.0), (2, 95 * MINUTE, 5, 1.0))
    for watermark, frames in [(0, [first]), (70, [second]), (200, [])]:
        state.watermark_ms = watermark * MINUTE // 1000
        out += [tuple(r) for f in step((7,), iter(frames), state) for r in f.itertuples(index=False)]
    return out, state


def test_outages_are_found_within_each_device():
    out, _ = _run(outage_state_function(15))
    assert out == [(1, 60 * MINUTE, 80 * MINUTE), (2, 61 * MINUTE, 95 * MINUTE)]
