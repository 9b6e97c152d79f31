"""Operators against brute-force versions on small generated inputs."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tables import frame, reading
from wattline.functions.numeric import round_ratio
from wattline.operators.keyed import assign_ids, insert_if_absent, upsert
from wattline.operators.rollups import panel_tree_energy
from wattline.operators.sequence import with_neighbours
from wattline.operators.topology import panel_hierarchy


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**7, 10**7)),
                min_size=60, max_size=60))
def test_round_ratio_is_exact(spark, pairs):
    pairs = [(a, b if b else 7) for a, b in pairs] + [(5, 10), (-5, 10), (15, 1000), (1, 3)]
    df = spark.createDataFrame([(Decimal(a) / 1000, Decimal(b) / 1000) for a, b in pairs],
                               "n decimal(24,3), d decimal(24,3)")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    for (a, b), g in zip(pairs, got):
        ratio = Decimal(a) / Decimal(b)
        mag = abs(ratio).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want = -mag if ratio < 0 else mag
        assert g == want, (a, b, g, want)


def _random_readings(seed: int, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for rid in range(1, n + 1):
        ch = 1 if rnd.random() < 0.4 else rnd.choice([2, 3, 4, None])
        day = rnd.choice([0, 0, 1, 3, 7])  # gaps of several days
        t = base + dt.timedelta(days=day, minutes=rnd.choice([0, 0, 5, 90, 600, 1439]),
                                seconds=rnd.choice([0, 0, 30]))
        rows.append(reading(rid, t.isoformat(), channel=ch,
                            current=rnd.choice([None, 1.0, 3.5, 12.25, 40.01]), voltage=220.0))
    return rows


@pytest.mark.parametrize("slices_per_day", [1, 24, 1440])
def test_neighbours_match_a_full_sort(spark, slices_per_day):
    # Time slices must be bridged like day boundaries.
    rows = _random_readings(3)
    df = frame(spark, "readings", rows)
    got = {r.reading_id: (r.prev_current_a, r.next_ts) for r in
           with_neighbours(df, prev_cols=["current_a"], next_cols=["ts"],
                           slices_per_day=slices_per_day).collect()}
    pdf = pd.DataFrame([r for r in rows if r["channel_id"] is not None])
    pdf = pdf.sort_values(["channel_id", "ts", "reading_id"])
    g = pdf.groupby("channel_id")
    pdf["prev"] = g["current_a"].shift(1)
    pdf["nts"] = g["ts"].shift(-1)
    for r in pdf.itertuples():
        p, n = got[r.reading_id]
        assert (p is None and pd.isna(r.prev)) or p == r.prev
        assert (n is None and pd.isna(r.nts)) or n == r.nts


def test_assign_ids_follow_the_order(spark):
    rows = _random_readings(5, 200)
    df = frame(spark, "readings", rows).repartition(7)
    got = {r.reading_id: r.new_id for r in assign_ids(df, ["ts", "reading_id"], 101).collect()}
    order = sorted(rows, key=lambda r: (r["ts"], r["reading_id"]))
    assert got == {r["reading_id"]: 101 + i for i, r in enumerate(order)}


def test_insert_if_absent_keeps_existing_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old")], "k bigint, v string")
    new = spark.createDataFrame([(2, "new"), (3, "new"), (3, "new"), (None, "n")],
                                "k bigint, v string")
    once = insert_if_absent(target, new, ["k"])
    assert sorted(map(tuple, once.where("k is not null").collect())) == [
        (1, "old"), (2, "old"), (3, "new")]
    twice = insert_if_absent(once.where("k is not null"), new.where("k is not null"), ["k"])
    assert sorted(map(tuple, twice.collect())) == sorted(
        map(tuple, once.where("k is not null").collect()))


def test_upsert_newest_wins_and_incoming_wins_ties(spark):
    target = spark.createDataFrame([(1, 5, "t"), (2, 5, "t"), (3, 9, "t")],
                                   "k bigint, o int, v string")
    incoming = spark.createDataFrame([(1, 6, "i"), (2, 5, "i"), (3, 1, "i"), (4, 1, "i")],
                                     "k bigint, o int, v string")
    once = upsert(target, incoming, ["k"], "o")
    assert sorted(map(tuple, once.collect())) == [(1, 6, "i"), (2, 5, "i"), (3, 9, "t"),
                                                  (4, 1, "i")]
    assert sorted(map(tuple, upsert(once, incoming, ["k"], "o").collect())) == sorted(
        map(tuple, once.collect()))


def test_panel_tree_energy_matches_brute_force(spark):
    parents = {1: None, 2: 1, 3: 1, 4: 2, 5: 6, 6: 5, 7: 5, 8: 99}
    panels = frame(spark, "panels", [{"panel_id": p, "panel": f"P{p}", "parent_panel_id": q}
                                     for p, q in parents.items()])
    devices = frame(spark, "devices", [{"device_id": p, "device": f"D{p}", "panel_id": p}
                                       for p in parents])
    channels = frame(spark, "channels", [{"channel_id": p, "device_id": p} for p in parents])
    own = {p: Decimal(p) for p in parents}
    daily = spark.createDataFrame([(p, dt.date(2026, 3, 1), own[p]) for p in parents],
                                  "channel_id bigint, day date, kwh_dec decimal(38,3)")
    got = {r.panel_id: r.subtree_kwh for r in
           panel_tree_energy(daily, channels, devices, panels).collect()}

    cycle = {5, 6}

    def ancestors(p):
        out, q = [], parents.get(p)
        while q is not None and q in parents and q not in cycle:
            out.append(q)
            q = parents.get(q)
        return out if p not in cycle else []

    want = {p: float(own[p]) for p in parents}
    for p in parents:
        if p in cycle:
            continue
        if parents.get(p) in cycle:
            continue
        for a in ancestors(p):
            want[a] += float(own[p])
    assert got == want


def test_shares_add_up_to_the_bill_within_half_a_cent_per_area(spark, sf001):
    from pyspark.sql import functions as F

    from wattline.plans import run
    from wattline.sources.tables import load_tables

    alloc = run.allocate_invoices(spark, sf001)
    totals = alloc.groupBy("invoice_id").agg(F.sum("amount").alias("paid"),
                                             F.sum("share_pct").alias("pct"),
                                             F.count(F.lit(1)).alias("areas"))
    inv = load_tables(spark, sf001, ["invoices"])["invoices"]
    rows = totals.join(inv, "invoice_id").collect()
    assert rows
    for r in rows:
        assert abs(r.paid - float(r.total_amount)) <= 0.005 * r.areas + 1e-9
        assert abs(r.pct - 100.0) <= 0.005 * r.areas + 1e-9


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, sf001, partitions):
    from wattline.plans import run

    queries = [run.daily_energy_integral, run.generate_alerts, run.site_peak_demand,
               lambda s, b: run.device_outages(s, b, "2026-04-01 00:00:00")]

    def results():
        return [sorted(map(tuple, q(spark, sf001).collect())) for q in queries]

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        got = results()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == results()


def test_tree_walk_keeps_its_partitions_however_deep_the_tree(spark):
    def partitions(depth):
        panels = frame(spark, "panels", [{"panel_id": p, "panel": f"P{p}", "parent_panel_id": p - 1 or None}
                                         for p in range(1, depth + 1)])
        return panel_hierarchy(panels).rdd.getNumPartitions()
    assert partitions(6) == partitions(2)
